import datetime as dt

from pyspark.sql import functions as F

from vialake import schemas


def test_archive_appends_batches(spark, tmp_path, sf0001):
    from vialake.sources.archive import archive_json, read_archive

    landed = spark.read.parquet(f"{sf0001}/landed_positions.parquet")
    root = str(tmp_path / "lake")
    archive_json(landed, root, "landing", "positions", dt.datetime(2026, 3, 5, 23, 59, 58))
    archive_json(landed.limit(3), root, "landing", "positions", dt.datetime(2026, 3, 6, 0, 0, 1))
    back = read_archive(spark, root, "landing", schemas.LANDING_COLUMNS)
    batches = {r["batch"]: r["count"] for r in back.groupBy("batch").count().collect()}
    assert batches == {"positions_20260305235958": landed.count(), "positions_20260306000001": 3}
    assert {r[0] for r in back.select("date").distinct().collect()} == {"2026-03-05", "2026-03-06"}
    first = back.where(F.col("batch") == "positions_20260305235958").drop("date", "batch")
    assert first.exceptAll(landed).count() == 0 and landed.exceptAll(first).count() == 0


def test_common_layer_typed(spark, sf0001):
    from vialake.plans.common import staging_to_common_from_tables

    common = staging_to_common_from_tables(spark, sf0001)
    landed = spark.read.parquet(f"{sf0001}/landed_positions.parquet")
    assert common.count() == landed.distinct().count()
    assert dict(common.dtypes)["latitude"] == "double"


def test_cell_index_covers_usable_places(spark, sf0001):
    from vialake.plans.enrich import locality_cell_index_from_tables

    cells = locality_cell_index_from_tables(spark, sf0001)
    ids = cells.select(F.explode("candidate_ids").alias("id")).distinct().count()
    snap = spark.read.parquet(f"{sf0001}/locality_snapshot.parquet")
    usable = snap.where(~F.isnan("lat") & ~F.isnan("lon") & (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))
    assert ids <= usable.count() and cells.where(F.size("candidate_ids") == 0).count() == 0


def test_daily_activity_and_visits(spark):
    import datetime as dt

    from vialake.plans.common import locality_visits, vehicle_daily_activity

    t = dt.datetime(2026, 3, 2, 8, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        ("trip_1", "v1", t, 0, "A", 1.0),
        ("trip_1", "v1", t + s, 1, "A", 1.1),
        ("trip_1", "v1", t + 2 * s, 2, "B", 1.2),
        ("trip_1", "v1", t + 3 * s, 3, "A", 1.3),
        ("trip_2", "v1", t + dt.timedelta(days=1), 0, "B", 2.0),
    ]
    common = spark.createDataFrame(rows, "trip_id string, vehicle_id string, event_ts timestamp_ntz, progress_pct int, localidad_actual string, latitude double")
    common = common.withColumn("longitude", F.lit(0.0)).withColumn("event_date", F.to_date("event_ts"))
    visits = [(r.trip_id, r.visit, r.localidad_actual, r.positions) for r in locality_visits(common).orderBy("trip_id", "visit").collect()]
    assert visits == [("trip_1", 1, "A", 2), ("trip_1", 2, "B", 1), ("trip_1", 3, "A", 1), ("trip_2", 1, "B", 1)]
    daily = {(str(r.event_date), r.positions, r.trips, r.localities) for r in vehicle_daily_activity(common).collect()}
    assert daily == {("2026-03-02", 4, 1, 2), ("2026-03-03", 1, 1, 1)}


def test_visits_across_buckets_match_single_window(spark):
    import datetime as dt
    import random

    from pyspark.sql import Window

    from vialake.plans.common import locality_visits

    rnd = random.Random(5)
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for trip in ("hot", "b"):
        loc = "A"
        for i in range(600 if trip == "hot" else 50):
            if rnd.random() < 0.1:
                loc = rnd.choice("ABC")
            ts = t0 + dt.timedelta(seconds=37 * i)
            rows.append((trip, "v", ts, i, loc, 1.0 + i))
    common = spark.createDataFrame(rows, "trip_id string, vehicle_id string, event_ts timestamp_ntz, progress_pct int, localidad_actual string, latitude double")
    common = common.withColumn("longitude", F.lit(0.0))
    order = Window.partitionBy("trip_id").orderBy("event_ts")
    prev = F.lag("localidad_actual").over(order)
    brute = (
        common.withColumn("_n", F.when(prev.isNull() | (prev != F.col("localidad_actual")), 1).otherwise(0))
        .withColumn("visit", F.sum("_n").over(order))
        .groupBy("trip_id", "visit")
        .agg(F.first("localidad_actual").alias("l"), F.count(F.lit(1)).alias("c"))
    )
    got = locality_visits(common).select("trip_id", "visit", F.col("localidad_actual").alias("l"), F.col("positions").alias("c"))
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0
    assert common.select(F.date_trunc("hour", "event_ts")).distinct().count() > 3
