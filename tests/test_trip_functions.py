"""Trip arithmetic, filters and SQL functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelens.functions import trip as T
from farelens.functions.sql import register_sql_functions
from farelens.operators import trips as TR

BASE = dt.datetime(2019, 1, 5, 12, 0, 0)


def _durations(spark, secs):
    rows = [(BASE, BASE + dt.timedelta(seconds=s)) for s in secs]
    return spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")


def test_duration_hours_truncate_toward_zero(spark):
    secs = [-3600, -3599, -1800, 14399, 14400]
    df = _durations(spark, secs)
    got = [r.h for r in df.select(T.duration_hours(F.col("p"), F.col("d")).alias("h")).collect()]
    assert got == [-1, 0, 0, 3, 4]


def test_sql_functions_match_column_forms(spark):
    register_sql_functions(spark)
    df = _durations(spark, [-3600, -3599, 14399, 14400]).withColumn("m", F.lit(1.5)) \
        .withColumn("s", F.lit(0).cast("bigint"))
    df.createOrReplaceTempView("durations_for_test")
    sql = spark.sql("SELECT trip_hours(p, d) AS h, speed_kmh(m, s) AS v, epoch_day(p) AS e "
                    "FROM durations_for_test").collect()
    cols = df.select(T.duration_hours(F.col("p"), F.col("d")).alias("h"),
                     T.speed_kmh(F.col("m"), F.col("s")).alias("v"),
                     T.epoch_day(F.col("p")).alias("e")).collect()
    assert sql == cols
    assert sql[0].v is None and sql[0].e == 17901


def test_speed_uses_meter_seconds_and_factor(spark):
    df = spark.createDataFrame([(1.0, 382)], "m double, s bigint")
    v = df.select(T.speed_kmh(F.col("m"), F.col("s")).alias("v")).collect()[0].v
    assert abs(v - 1.60934 / (382 / 3600.0)) < 1e-12


def _trips(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("license", "string"), ("pickup_ts", "timestamp_ntz"), ("dropoff_ts", "timestamp_ntz"),
        ("pickup_lon", "double"), ("pickup_lat", "double"), ("dropoff_lon", "double"),
        ("dropoff_lat", "double"), ("distance_miles", "double"), ("trip_secs", "bigint"),
        ("pickup_hour", "bigint"), ("passengers", "bigint"), ("src_file", "string")])
    return spark.createDataFrame(rows, schema)


def _trip(secs=600, lon=-73.9, coords=None, dist=1.0, meter=600, lic="L"):
    c = coords or (lon, 40.7, lon, 40.7)
    return (lic, BASE, BASE + dt.timedelta(seconds=secs), *c, dist, meter, 12, 1, "f")


def test_duration_filter_bounds(spark):
    df = _trips(spark, [_trip(s) for s in (-3600, -3599, 14399, 14400)])
    kept = sorted(r.d for r in TR.duration_filtered_trips(df).select(
        T.duration_secs(F.col("pickup_ts"), F.col("dropoff_ts")).alias("d")).collect())
    assert kept == [-3599, 14399]
    assert TR.negative_duration_trips(df).count() == 1


def test_zero_coordinate_filter(spark):
    rows = [_trip(coords=(0.0, 40.7, -73.9, 40.7)), _trip(coords=(-73.9, 40.7, -73.9, 0.0)),
            _trip(coords=(float("nan"), 40.7, -73.9, 40.7)), _trip()]
    assert TR.nonzero_coordinate_trips(_trips(spark, rows)).count() == 2


def test_speed_cap_and_moving(spark):
    # 90 km/h exactly is dropped; negative distance is kept by the moving filter
    exact = 90.0 / 1.60934 * (600 / 3600.0)
    rows = [_trip(dist=exact), _trip(dist=-1.0), _trip(dist=0.0), _trip(meter=0),
            _trip(dist=float("nan")), _trip(dist=float("-inf"))]
    df = TR.with_speed(TR.moving_trips(_trips(spark, rows)))
    assert df.count() == 4
    capped = TR.speed_capped(df).collect()
    assert [r.distance_miles for r in capped] == [-1.0]
