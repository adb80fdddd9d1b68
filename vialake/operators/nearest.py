"""Exact nearest-place join by great-circle distance, safe on streams.

A cross join with a per-event ``min_by`` would need a shuffle and, on a
stream, an aggregation state.  Instead each event is joined (a broadcast
hash join) to a grid cell that carries every place that can be nearest to
any point of the cell, and the winner is picked inside the row with
``array_min(transform(...))``.  No events are shuffled and no state is kept.

Cell candidates.  Let ``c`` be a cell's centre, ``r`` an upper bound on the
distance from ``c`` to any point of the cell and ``d0`` the distance from
``c`` to its nearest place.  For a point ``p`` of the cell its nearest place
``q*`` satisfies ``d(p, q*) <= d(p, q0) <= r + d0``, so
``d(c, q*) <= d0 + 2r``: keeping every place within ``d0 + 2r`` of the
centre never loses the true nearest place.  Cells start at ``cell_deg``
degrees within one ring of some place; a cell with more than
``max_candidates`` candidates is split in four, up to ``max_level`` times,
and a child's candidates are filtered from its parent's inside the row.
Points in no indexed cell (there is no maximum radius) are compared with
the candidates of the cells on the border of the indexed region, which
contain every place that can be nearest to such a point.

Ranking.  Candidates are ranked by the squared chord between unit vectors,
which is monotone in great-circle distance, equals four times the haversine
``h`` algebraically for any finite latitude and longitude, and keeps full
precision for places metres apart.  Ties go to the lowest ``locality_id``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialake.functions.geo import EARTH_RADIUS_KM, canonical_lat_lon, haversine_km, locality_label, unit_vector
from vialake.functions.numbers import is_finite, parse_plain_number
from vialake.operators.joins import join_small

#: Label given when coordinates are unusable or no place is usable.
UNKNOWN_LOCALITY = "Desconocido"

#: Largest index (in estimated bytes) that is broadcast; beyond it the
#: lookups are planned as shuffle joins.
INDEX_BROADCAST_BYTES = 512 * 1024 * 1024

# Margin added to every radius bound to absorb rounding (kilometres).
_EPS_KM = 1e-6


@dataclass(frozen=True)
class GridSpec:
    """Grid parameters: level-0 cell size in degrees (a power of two), refinement."""

    cell_deg: float = 0.125
    max_level: int = 3
    max_candidates: int = 8
    #: Allowed error for an approximate index: the chosen place may be up
    #: to ``d * (1 + rel_tol) + abs_tol_km`` away, ``d`` the true distance.
    rel_tol: float = 0.0
    abs_tol_km: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.max_level < 16:
            raise ValueError("max_level must be between 0 and 15")
        if math.log2(self.cell_deg) != round(math.log2(self.cell_deg)):
            raise ValueError("cell_deg must be a power of two")

    def size(self, level: int) -> float:
        return self.cell_deg / (2**level)


def usable_places(localities: DataFrame) -> DataFrame:
    """Places with finite coordinates, with label, unit vector and sphere position."""
    finite = is_finite("lat") & is_finite("lon")
    x, y, z = unit_vector("lat", "lon")
    return (
        localities.where(finite)
        .select(
            F.col("locality_id").cast("bigint").alias("locality_id"),
            locality_label("name", "province").alias("label"),
            F.col("lat").cast("double").alias("lat"),
            F.col("lon").cast("double").alias("lon"),
        )
        .withColumn("x", x)
        .withColumn("y", y)
        .withColumn("z", z)
    )


def _grid_dims(g: float) -> tuple[int, int]:
    return int(round(180.0 / g)), int(round(360.0 / g))


def _cell_ij(lat: Column, lon: Column, g: float) -> tuple[Column, Column]:
    nlat, nlon = _grid_dims(g)
    i = F.least(F.greatest(F.floor((lat + 90.0) / g), F.lit(0)), F.lit(nlat - 1))
    j = F.pmod(F.floor((lon + 180.0) / g), F.lit(nlon))
    return i.cast("bigint"), j.cast("bigint")


def _cell_key(i: Column, j: Column, g: float) -> Column:
    return i * F.lit(_grid_dims(g)[1]) + j


def _centre(i: Column, j: Column, g: float) -> tuple[Column, Column]:
    return F.lit(-90.0) + (i + 0.5) * g, F.lit(-180.0) + (j + 0.5) * g


def _cell_radius_km(i: Column, g: float) -> Column:
    """Upper bound on the distance from a cell's centre to any of its points.

    Along the meridian to the point's latitude, then along its parallel:
    ``R·g/2·(1 + cos φ)`` in radians, ``φ`` the cell latitude nearest the
    equator; a path, so never shorter than the great-circle distance.
    """
    lo = F.lit(-90.0) + i * g
    hi = lo + g
    near = F.when((lo < 0) & (hi > 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))
    half = EARTH_RADIUS_KM * math.radians(g / 2.0)
    return F.lit(half) * (F.lit(1.0) + F.cos(F.radians(near))) * (1 + 1e-12) + F.lit(_EPS_KM)


def _chord_km(ax, ay, az, bx, by, bz) -> Column:
    chord = F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by) + (az - bz) * (az - bz))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(chord / 2.0, F.lit(1.0)))


def _with_centre_vector(df: DataFrame, g: float) -> DataFrame:
    clat, clon = _centre(F.col("ci"), F.col("cj"), g)
    cx, cy, cz = unit_vector(clat, clon)
    return df.withColumn("clat", clat).withColumn("clon", clon).withColumn("cx", cx).withColumn("cy", cy).withColumn(
        "cz", cz
    ).withColumn("r", _cell_radius_km(F.col("ci"), g))


def _prune(rows: DataFrame, g: float, spec: GridSpec, leaf: bool) -> DataFrame:
    """Prune candidate rows ``(ci, cj, locality_id, x, y, z)`` of cells of size ``g``.

    Exact rule: keep places within ``d0 + 2r`` of the cell centre.  An
    approximate index may, at leaf cells, also drop places with
    ``(1+rel)·(d - r) + abs > d0 + r``: the place nearest the centre, always
    kept, is then within the allowed error of any dropped one.  Adds ``n``,
    the number of candidates left in the cell.
    """
    cell = Window.partitionBy("ci", "cj")
    df = _with_centre_vector(rows, g)
    df = df.withColumn("d", _chord_km(F.col("x"), F.col("y"), F.col("z"), F.col("cx"), F.col("cy"), F.col("cz")))
    df = df.withColumn("d0", F.min("d").over(cell))
    bound = F.col("d0") + F.lit(2.0) * F.col("r") + F.lit(_EPS_KM)
    if leaf and (spec.rel_tol > 0 or spec.abs_tol_km > 0):
        relaxed = (F.col("d0") + F.col("r") - F.lit(spec.abs_tol_km)) / F.lit(1.0 + spec.rel_tol) + F.col("r")
        bound = F.least(bound, F.greatest(relaxed, F.col("d0") + F.lit(_EPS_KM)))
    kept = df.where(F.col("d") <= bound).select("ci", "cj", "locality_id", "x", "y", "z")
    return kept.withColumn("n", F.count(F.lit(1)).over(cell))


def _boundary_candidates(level0: DataFrame, nlat: int, nlon: int) -> DataFrame:
    """Places that can be nearest to a point outside every level-0 cell.

    The great-circle arc from such a point to its nearest place stays in
    that place's (convex) Voronoi cell and enters the covered region through
    a covered cell with an uncovered neighbour; the place is nearest to that
    entry point, so it is among the cell's candidates.  Cells of the polar
    rows touch every cell of their row at the pole and count as boundary.
    """
    covered = level0.select("ci", "cj").distinct()
    ring = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    around = (
        covered.withColumn("di", F.explode(ring))
        .withColumn("dj", F.explode(ring))
        .where((F.col("di") != 0) | (F.col("dj") != 0))
        .select("ci", "cj", (F.col("ci") + F.col("di")).alias("ni"), F.pmod(F.col("cj") + F.col("dj"), F.lit(nlon)).alias("nj"))
        .where((F.col("ni") >= 0) & (F.col("ni") < nlat))
    )
    present = covered.select(F.col("ci").alias("ni"), F.col("cj").alias("nj"))
    open_side = around.join(present, ["ni", "nj"], "left_anti").select("ci", "cj")
    polar = covered.where((F.col("ci") == 0) | (F.col("ci") == nlat - 1))
    edge = open_side.unionByName(polar).distinct()
    return level0.join(edge, ["ci", "cj"], "left_semi").select("locality_id", "x", "y", "z").distinct()


def build_cell_index(places: DataFrame, spec: GridSpec = GridSpec()) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Leaf cells ``(level, cell, cands)`` over usable places, the fallback candidates,
    and the intermediate frames kept in memory while the index is computed
    (release them with ``unpersist`` once it is saved).

    The fallback (one row ``(leaf, cands)``, leaf ``-1``) holds every place
    that can be nearest to a point in no cell.

    ``cands`` is an array of ``(locality_id, x, y, z)`` sorted by id.  The
    build is distributed and works on one row per (cell, candidate): places
    fan out to neighbouring cells, the candidate search is a bucketed
    equi-join, and each refinement is a window over the cell.
    """
    g0 = spec.cell_deg
    nlat, nlon = _grid_dims(g0)
    pts = places.select("locality_id", "x", "y", "z", *canonical_lat_lon(F.col("x"), F.col("y"), F.col("z")))
    pts = pts.toDF("locality_id", "x", "y", "z", "plat", "plon")
    pi, pj = _cell_ij(F.col("plat"), F.col("plon"), g0)
    pts = pts.withColumn("pi", pi).withColumn("pj", pj)

    # Cells within one ring of a place, with an upper bound u on d0.
    ring = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    gen = (
        pts.withColumn("di", F.explode(ring))
        .withColumn("dj", F.explode(ring))
        .withColumn("ci", F.col("pi") + F.col("di"))
        .withColumn("cj", F.pmod(F.col("pj") + F.col("dj"), F.lit(nlon)))
        .where((F.col("ci") >= 0) & (F.col("ci") < nlat))
    )
    gen = _with_centre_vector(gen, g0)
    gen = gen.withColumn("d", _chord_km(F.col("x"), F.col("y"), F.col("z"), F.col("cx"), F.col("cy"), F.col("cz")))
    cells = gen.groupBy("ci", "cj").agg(F.min("d").alias("u"))
    cells = _with_centre_vector(cells, g0)

    # Buckets (level-0 cells) overlapping the spherical cap of radius u + 2r.
    radius = F.col("u") + F.lit(2.0) * F.col("r") + F.lit(_EPS_KM)
    delta = radius / F.lit(EARTH_RADIUS_KM)
    delta_deg = F.degrees(delta)
    lat_lo, lat_hi = F.col("clat") - delta_deg, F.col("clat") + delta_deg
    ratio = F.sin(F.least(delta, F.lit(math.pi / 2))) / F.cos(F.radians(F.col("clat")))
    polar = (lat_hi >= 90.0) | (lat_lo <= -90.0) | (ratio >= 1.0) | (delta >= math.pi / 2)
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0))))
    bi_lo = F.greatest(F.floor((lat_lo + 90.0) / g0), F.lit(0))
    bi_hi = F.least(F.floor((lat_hi + 90.0) / g0), F.lit(nlat - 1))
    bj_lo = F.floor((F.col("clon") - dlon + 180.0) / g0)
    bj_hi = F.floor((F.col("clon") + dlon + 180.0) / g0)
    all_lon = polar | (bj_hi - bj_lo + 1 >= nlon)
    bj_lo = F.when(all_lon, F.lit(0)).otherwise(bj_lo)
    bj_hi = F.when(all_lon, F.lit(nlon - 1)).otherwise(bj_hi)
    probes = (
        cells.withColumn("bi", F.explode(F.sequence(bi_lo.cast("bigint"), bi_hi.cast("bigint"))))
        .withColumn("bj", F.explode(F.sequence(bj_lo.cast("bigint"), bj_hi.cast("bigint"))))
        .withColumn("bj", F.pmod(F.col("bj"), F.lit(nlon)))
        .withColumn("radius", radius)
        .select("ci", "cj", "bi", "bj", "cx", "cy", "cz", "radius")
    )
    buckets = pts.select(F.col("pi").alias("bi"), F.col("pj").alias("bj"), "locality_id", "x", "y", "z")
    rows = (
        probes.join(buckets, ["bi", "bj"])
        .where(_chord_km(F.col("x"), F.col("y"), F.col("z"), F.col("cx"), F.col("cy"), F.col("cz")) <= F.col("radius"))
        .select("ci", "cj", "locality_id", "x", "y", "z")
    )

    leaves = []
    held = []
    for lv in range(spec.max_level + 1):
        g = spec.size(lv)
        last = lv == spec.max_level
        pruned = _prune(rows, g, spec, leaf=False).persist()
        held.append(pruned)
        if lv == 0:
            fallback = _boundary_candidates(pruned, nlat, nlon)
        done = pruned if last else pruned.where(F.col("n") <= spec.max_candidates)
        if spec.rel_tol > 0 or spec.abs_tol_km > 0:
            done = _prune(done.drop("n"), g, spec, leaf=True)
        leaves.append(
            done.groupBy("ci", "cj")
            .agg(F.array_sort(F.collect_list(F.struct("locality_id", "x", "y", "z"))).alias("cands"))
            .select(F.lit(lv).alias("level"), _cell_key(F.col("ci"), F.col("cj"), g).alias("cell"), "cands")
        )
        if last:
            break
        quad = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (0, 1) for b in (0, 1)])
        rows = (
            pruned.where(F.col("n") > spec.max_candidates)
            .withColumn("q", F.explode(quad))
            .select(
                (F.col("ci") * 2 + F.col("q.a")).alias("ci"),
                (F.col("cj") * 2 + F.col("q.b")).alias("cj"),
                "locality_id",
                "x",
                "y",
                "z",
            )
        )
    out = leaves[0]
    for extra in leaves[1:]:
        out = out.unionByName(extra)
    return out, _candidate_list(fallback, FALLBACK_LEAF), held


#: Leaf id of the candidate list used for points in no cell.
FALLBACK_LEAF = -1


def _leaf_id(cell: Column, level: Column) -> Column:
    """A leaf's id, unique across levels (levels stay below 16)."""
    return cell * F.lit(16) + level.cast("bigint")


def _candidate_list(candidates: DataFrame, leaf: int) -> DataFrame:
    """One row ``(leaf, cands)`` holding ``candidates`` sorted by id."""
    return candidates.agg(
        F.array_sort(F.collect_list(F.struct("locality_id", "x", "y", "z"))).alias("cands")
    ).select(F.lit(leaf).cast("bigint").alias("leaf"), "cands")


@dataclass
class LocalityIndex:
    """Usable places, their cell index and fallback candidates, ready for lookups."""

    places: DataFrame
    #: Leaf cells with their candidates: ``level, cell, cands``.
    cells: DataFrame
    #: The fallback candidate list: one row ``leaf = -1, cands``.
    fallback: DataFrame
    spec: GridSpec
    levels: list[int] | None = None
    size_bytes: int | None = None
    #: Lookup tables once saved: ``level, cell, leaf`` and ``leaf, cands``.
    keys: DataFrame | None = None
    lists: DataFrame | None = None
    #: Intermediate frames cached by the build, released after saving.
    held: list[DataFrame] | None = None

    @classmethod
    def build(cls, localities: DataFrame, spec: GridSpec = GridSpec()) -> "LocalityIndex":
        places = usable_places(localities)
        cells, fallback, held = build_cell_index(places, spec)
        return cls(places, cells, fallback, spec, held=held)

    def save(self, path: str) -> None:
        """Write ``places/``, ``cells/``, ``keys/``, ``lists/`` and ``meta/``.

        ``keys`` maps each leaf cell to a leaf id and ``lists`` each leaf id
        (and the fallback, ``-1``) to its candidates, so that the per-level
        lookups carry a number and the candidates join once.
        """
        spark = self.places.sparkSession
        self.places.write.parquet(f"{path}/places")
        self.cells.write.parquet(f"{path}/cells")
        saved = LocalityIndex(self.places, spark.read.parquet(f"{path}/cells"), self.fallback, self.spec)
        saved.key_table().write.parquet(f"{path}/keys")
        saved.list_table().write.parquet(f"{path}/lists")
        meta = spark.read.parquet(f"{path}/cells").groupBy("level").agg(
            F.count(F.lit(1)).alias("cells"), F.sum(F.size("cands")).alias("candidates")
        )
        fallback = self.fallback.select(
            F.lit(FALLBACK_LEAF).alias("level"), F.lit(1).cast("bigint").alias("cells"),
            F.size("cands").cast("bigint").alias("candidates"),
        )
        meta.unionByName(fallback).coalesce(1).write.parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: GridSpec = GridSpec()) -> "LocalityIndex":
        meta = spark.read.parquet(f"{path}/meta").collect()
        levels = sorted(r["level"] for r in meta if r["level"] >= 0)
        size = sum(int(r["cells"]) * 48 + int(r["candidates"] or 0) * 48 for r in meta)
        lists = spark.read.parquet(f"{path}/lists")
        return cls(
            spark.read.parquet(f"{path}/places"),
            spark.read.parquet(f"{path}/cells"),
            lists.where(F.col("leaf") == FALLBACK_LEAF),
            spec,
            levels,
            size,
            spark.read.parquet(f"{path}/keys"),
            lists,
        )

    def pinned(self, spark: SparkSession, path: str) -> "LocalityIndex":
        """Save to ``path`` and read back: later lookups see this snapshot only."""
        self.save(path)
        for frame in self.held or []:
            frame.unpersist()
        return LocalityIndex.load(spark, path, self.spec)

    def cell_levels(self) -> list[int]:
        if self.levels is None:
            self.levels = sorted(r[0] for r in self.cells.select("level").distinct().collect())
        return self.levels

    def estimated_bytes(self) -> int:
        if self.size_bytes is None:
            row = self.cells.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("cands")).alias("c")).first()
            self.size_bytes = int((row["n"] or 0) * 48 + (row["c"] or 0) * 48)
        return self.size_bytes

    def key_table(self) -> DataFrame:
        """``level, cell, leaf`` of every leaf cell."""
        if self.keys is not None:
            return self.keys
        return self.cells.select("level", "cell", _leaf_id(F.col("cell"), F.col("level")).alias("leaf"))

    def list_table(self) -> DataFrame:
        """``leaf, cands`` of every leaf cell, plus the fallback list."""
        if self.lists is not None:
            return self.lists
        leaves = self.cells.select(_leaf_id(F.col("cell"), F.col("level")).alias("leaf"), "cands")
        return leaves.unionByName(self.fallback)

    def all_places(self) -> DataFrame:
        """One row holding every usable place as candidates (the scan strategy)."""
        return _candidate_list(self.places, FALLBACK_LEAF)


def _best_candidate(cands: Column, ex: Column, ey: Column, ez: Column) -> Column:
    ranked = F.transform(
        cands,
        lambda q: F.struct(
            ((q["x"] - ex) * (q["x"] - ex) + (q["y"] - ey) * (q["y"] - ey) + (q["z"] - ez) * (q["z"] - ez)).alias(
                "d2"
            ),
            q["locality_id"].alias("locality_id"),
        ),
    )
    return F.array_min(ranked)["locality_id"]


def nearest_place_id(
    points: DataFrame,
    index: LocalityIndex,
    lat: str = "latitude",
    lon: str = "longitude",
    out: str = "locality_id",
    strategy: str = "grid",
    broadcast_limit: int = INDEX_BROADCAST_BYTES,
    keep_parsed: bool = False,
) -> DataFrame:
    """Add the id of the nearest usable place to each row; null when coordinates are unusable.

    ``lat``/``lon`` are text columns, parsed strictly (trimmed, plain decimal
    or exponent, finite).  ``strategy="scan"`` compares every row with every
    place and serves as the executable specification.  One output row per
    input row; stateless, so it runs unchanged on a stream.  With
    ``keep_parsed`` the parsed coordinates stay as ``_plat`` and ``_plon``.
    """
    plat, plon = parse_plain_number(lat), parse_plain_number(lon)
    df = points.withColumn("_plat", plat).withColumn("_plon", plon)
    ex, ey, ez = unit_vector(F.col("_plat"), F.col("_plon"))
    df = df.withColumn("_ex", ex).withColumn("_ey", ey).withColumn("_ez", ez)
    usable = F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
    temp = ["_plat", "_plon", "_ex", "_ey", "_ez", "_leaf", "_cands"]

    if strategy == "grid":
        small = index.estimated_bytes() <= broadcast_limit
        slat, slon = canonical_lat_lon(F.col("_ex"), F.col("_ey"), F.col("_ez"))
        df = df.withColumn("_slat", slat).withColumn("_slon", slon)
        found = []
        for lv in index.cell_levels():
            g = index.spec.size(lv)
            i, j = _cell_ij(F.col("_slat"), F.col("_slon"), g)
            key = F.when(usable, _cell_key(i, j, g))
            side = index.key_table().where(F.col("level") == lv).select(
                F.col("cell").alias(f"_k{lv}"), F.col("leaf").alias(f"_l{lv}")
            )
            df = df.withColumn(f"_k{lv}", key).join(F.broadcast(side) if small else side, f"_k{lv}", "left")
            found.append(F.col(f"_l{lv}"))
            temp += [f"_k{lv}", f"_l{lv}"]
        temp += ["_slat", "_slon"]
        leaf = F.coalesce(*found, F.lit(FALLBACK_LEAF).cast("bigint"))
        lists = index.list_table()
    elif strategy == "scan":
        leaf = F.lit(FALLBACK_LEAF).cast("bigint")
        lists = index.all_places()
        small = True
    else:
        raise ValueError(f"unknown strategy {strategy!r}")

    side = lists.select(F.col("leaf").alias("_leaf"), F.col("cands").alias("_cands"))
    df = df.withColumn("_leaf", F.when(usable, leaf)).join(F.broadcast(side) if small else side, "_leaf", "left")
    best = F.when(usable, _best_candidate(F.col("_cands"), F.col("_ex"), F.col("_ey"), F.col("_ez")))
    if keep_parsed:
        temp = [c for c in temp if c not in ("_plat", "_plon")]
    return df.withColumn(out, best).drop(*temp)


def nearest_locality(
    positions: DataFrame,
    index: LocalityIndex,
    lat: str = "latitude",
    lon: str = "longitude",
    out: str = "localidad_actual",
    unknown: str = UNKNOWN_LOCALITY,
    strategy: str = "grid",
) -> DataFrame:
    """Add the label of the nearest locality; ``Desconocido`` when there is none.

    Columns of ``positions`` are kept unchanged; coordinates are parsed for
    the lookup only.  Labels come from the usable places, broadcast after a
    size check.
    """
    tagged = nearest_place_id(positions, index, lat, lon, "_nearest", strategy)
    labels = index.places.select(F.col("locality_id").alias("_nearest"), F.col("label").alias("_label"))
    joined = join_small(tagged, labels, "_nearest", "left")
    return joined.withColumn(out, F.coalesce(F.col("_label"), F.lit(unknown))).drop("_nearest", "_label")


def nearest_locality_distance(
    positions: DataFrame,
    index: LocalityIndex,
    lat: str = "latitude",
    lon: str = "longitude",
    strategy: str = "grid",
) -> DataFrame:
    """Add ``locality_id`` of the nearest place and ``distance_km`` (haversine) to it."""
    tagged = nearest_place_id(positions, index, lat, lon, "locality_id", strategy, keep_parsed=True)
    coords = index.places.select("locality_id", F.col("lat").alias("_qlat"), F.col("lon").alias("_qlon"))
    joined = join_small(tagged, coords, "locality_id", "left")
    dist = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_qlat"), F.col("_qlon"))
    out = joined.withColumn("distance_km", F.when(F.col("locality_id").isNotNull(), dist))
    return out.drop("_qlat", "_qlon", "_plat", "_plon")
