"""Landing to staging: tagging positions with their nearest locality.

The locality dimension is pinned when a job starts: its cell index is
built (or reused, keyed by the snapshot's content) and written to a folder
of its own, so a snapshot replaced while a stream runs does not change the
answers of that stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vialake import schemas
from vialake.functions.geo import haversine_km, locality_label
from vialake.operators.events import key_to_trip_id
from vialake.operators.nearest import GridSpec, LocalityIndex, nearest_locality, nearest_locality_distance
from vialake.session import checkpoint_root, many_small_files, run_folder
from vialake.sources.layers import read_layer, read_layer_stream, write_layer_stream
from vialake.sources.localities import read_localities
from vialake.sources.tables import read_table, table_path
from vialake.sources.versions import read_if_there
from vialake.streaming.runner import AVAILABLE_NOW, run_until_caught_up, run_until_done

#: Grid of the approximate lookup: the exact grid whose leaves also drop
#: places that cannot beat the nearest-to-centre place by more than the
#: allowed error, kept just inside 0.1 % plus 10 m.
APPROX_SPEC = GridSpec(rel_tol=0.00099, abs_tol_km=0.0099)


def snapshot_fingerprint(localities: DataFrame) -> str:
    """Content hash of a snapshot (row count and order-free sum of row hashes)."""
    row = localities.agg(
        F.count(F.lit(1)).alias("n"),
        # Hashes skip nulls, so which columns are null is hashed as well.
        F.sum(F.xxhash64(*localities.columns, *[F.isnull(c) for c in localities.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{int(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def index_folder(spark: SparkSession, localities: DataFrame, spec: GridSpec = GridSpec(), root: str | None = None) -> str:
    """Where the cell index of this snapshot content and grid is kept."""
    base = root or f"{checkpoint_root(spark)}/vialake/locality_index"
    tag = f"v3-{spec.cell_deg}-{spec.max_level}-{spec.max_candidates}-{spec.rel_tol}-{spec.abs_tol_km}"
    return f"{base}/{snapshot_fingerprint(localities)}-{tag}"


def prepare_locality_index(
    spark: SparkSession,
    localities: DataFrame,
    spec: GridSpec = GridSpec(),
    root: str | None = None,
    rebuild: bool = False,
) -> LocalityIndex:
    """The cell index of a snapshot, built once per snapshot content and grid.

    Saved under ``root`` (default: the checkpoint root) in a folder named by
    the snapshot's fingerprint and the grid; later jobs on the same snapshot
    load it instead of building it again.  ``rebuild`` builds it anew.  Each
    build has a folder of its own that is listed in ``builds`` once complete,
    so running jobs keep the files that they read.
    """
    path = index_folder(spark, localities, spec, root)
    if not rebuild:
        builds = read_if_there(spark, f"{path}/builds", "build string, built_at timestamp")
        newest = builds.orderBy(F.desc("built_at"), "build").first() if builds is not None else None
        if newest:
            return LocalityIndex.load(spark, f"{path}/{newest['build']}", spec)
    build = uuid.uuid4().hex
    index = LocalityIndex.build(localities, spec).pinned(spark, f"{path}/{build}")
    done = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("built_at"))
    done.write.mode("append").parquet(f"{path}/builds")
    return index


def to_staging(landing: DataFrame, index: LocalityIndex) -> DataFrame:
    """Landing rows to staging rows: ``trip_id`` and the nearest locality label."""
    return nearest_locality(key_to_trip_id(landing), index).select(*schemas.STAGING_COLUMNS)


def start_enrichment(
    spark: SparkSession,
    landing: str,
    staging: str,
    checkpoint: str,
    localities: DataFrame,
    trigger: dict | None = None,
    spec: GridSpec = GridSpec(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the landing layer into staging with nearest-locality labels.

    Reads landing under the declared schema (``vehicle_id`` the partition
    column), pins the dimension at start, appends Parquet partitioned by
    ``vehicle_id``.  Stateless: no event shuffle, no state store.
    """
    index = prepare_locality_index(spark, localities, spec)
    stream = read_layer_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return write_layer_stream(to_staging(stream, index), staging, checkpoint, trigger, "enrich_positions")


def landed_positions_index(spark: SparkSession, folder: str, spec: GridSpec = GridSpec()) -> LocalityIndex:
    return prepare_locality_index(spark, read_localities(spark, table_path(folder, "locality_snapshot")), spec)


def nearest_locality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed position with the label of its nearest locality."""
    landed = read_table(spark, folder, "landed_positions")
    return nearest_locality(landed, landed_positions_index(spark, folder)).select(
        *schemas.LANDING_COLUMNS, "localidad_actual"
    )


def nearest_locality_distance_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed position with its nearest locality's id and distance in km."""
    landed = read_table(spark, folder, "landed_positions").select("key", "latitude", "longitude")
    out = nearest_locality_distance(landed, landed_positions_index(spark, folder))
    return out.select("key", "latitude", "longitude", "locality_id", "distance_km")


def nearest_locality_approx_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Like the exact distance lookup, with a coarser index allowed 0.1 % + 10 m of error."""
    landed = read_table(spark, folder, "landed_positions").select("key", "latitude", "longitude")
    out = nearest_locality_distance(landed, landed_positions_index(spark, folder, APPROX_SPEC))
    return out.select("key", "latitude", "longitude", "locality_id", "distance_km")


def locality_cell_index_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build the snapshot's cell index where the lookups find it, and read it back.

    The index is kept in a folder named by the snapshot's content, so every
    later job on the same snapshot reuses it.  One row per leaf cell: level,
    cell key, cell bounds and its candidate ids.
    """
    snapshot = read_localities(spark, table_path(folder, "locality_snapshot"))
    index = prepare_locality_index(spark, snapshot, rebuild=True)
    spec = index.spec
    cells = index.cells
    size = F.lit(spec.cell_deg) / F.pow(F.lit(2.0), F.col("level"))
    nlon = (F.lit(360.0) / size).cast("bigint")
    i, j = (F.col("cell") / nlon).cast("bigint"), F.col("cell") % nlon
    return cells.select(
        "level",
        "cell",
        (F.lit(-90.0) + i * size).alias("lat_min"),
        (F.lit(-180.0) + j * size).alias("lon_min"),
        size.alias("size_deg"),
        F.transform("cands", lambda q: q["locality_id"]).alias("candidate_ids"),
    )


def locality_label_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every snapshot locality."""
    snap = read_table(spark, folder, "locality_snapshot")
    return snap.select("locality_id", locality_label("name", "province").alias("label"))


def trip_crow_distance_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance between each distinct trip's start and end points."""
    trips = read_table(spark, folder, "trip_requests").dropDuplicates(["trip_id"])
    d = haversine_km("start_lat", "start_lon", "end_lat", "end_lon")
    return trips.select("trip_id", d.alias("distance_km"))


def run_enrichment_batch(
    spark: SparkSession, landing: str, staging: str, checkpoint: str, localities: DataFrame
) -> StreamingQuery:
    """One bounded move of every landing file present at start into staging, then stop.

    Shares the stream's checkpoint, so a second run with no new landing
    files adds nothing.
    """
    with many_small_files(spark):
        return run_until_done(start_enrichment(spark, landing, staging, checkpoint, localities, AVAILABLE_NOW))


def run_enrichment_continuous(
    spark: SparkSession, landing: str, staging: str, checkpoint: str, localities: DataFrame
) -> StreamingQuery:
    """Run the enrichment stream until it has caught up with the landing layer, then stop it."""
    with many_small_files(spark):
        return run_until_caught_up(start_enrichment(spark, landing, staging, checkpoint, localities))


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Batch read of a staging layer in staging column order."""
    return read_layer(spark, staging, schemas.STAGING)


def topic_to_staging_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion then enrichment, two streams linked only through the landing layer.

    Each stream keeps its own checkpoint; both layers are partitioned by
    vehicle.  Returns the staging layer.
    """
    from vialake.plans.topic import start_ingestion
    from vialake.sources.tables import stream_path
    from vialake.sources.topic import read_envelope_stream

    run = run_folder(spark, "topic_to_staging")
    records = read_envelope_stream(spark, stream_path(table_path(folder, "position_records")))
    run_until_done(start_ingestion(records, f"{run}/landing", f"{run}/checkpoints/ingest", AVAILABLE_NOW))
    localities = read_localities(spark, table_path(folder, "locality_snapshot"))
    run_enrichment_batch(spark, f"{run}/landing", f"{run}/staging", f"{run}/checkpoints/enrich", localities)
    return read_staging(spark, f"{run}/staging")
