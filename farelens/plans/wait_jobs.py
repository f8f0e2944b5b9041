"""Jobs on driver timelines: the wait between a drop-off and the driver's next fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import waits as W
from farelens.plans import common as C
from farelens.plans import expected_sql as RS
from farelens.session import run_folder
from farelens.sources.tables import write_table


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips, parsed once and stored: sorting them by licence reads them twice."""
    return write_table(W.cleaned_identified_trips(C.valid_trips(spark, data_dir)),
                       f"{run_folder(spark, 'driver_timelines')}/cleaned_trips")


def driver_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified driver's cleaned trips in pickup order, numbered from 1."""
    return W.driver_timelines(_cleaned(spark, data_dir)).select(
        "license", "seq", "pickup_ts", "dropoff_ts")


def _waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.driver_waits(W.driver_timelines(_cleaned(spark, data_dir)), C.zone_index(spark, data_dir))


def driver_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each drop-off to the same driver's next pickup, with the drop-off zone."""
    return _waits(spark, data_dir)


def filtered_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver waits strictly between zero and four hours."""
    return W.filtered_waits(_waits(spark, data_dir))


def fare_wait_by_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the wait for the next fare, per drop-off zone.

    The report is written as a table.
    """
    out = run_folder(spark, "fare_wait_by_zone_report")
    report = W.wait_stats_by_zone(W.filtered_waits(_waits(spark, data_dir)))
    return write_table(report, f"{out}/report")


def fare_wait_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the wait for the next fare per drop-off zone and hour of day.

    Same waits as the zone report (strictly between zero and four hours); shows when, not only
    where, drivers wait longest.
    """
    waits = W.driver_waits(W.driver_timelines(_cleaned(spark, data_dir)),
                           C.zone_index(spark, data_dir), with_dropoff_hour=True)
    return W.wait_stats_by_zone_hour(W.filtered_waits(waits))


def fare_wait_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver waits per whole-hour bucket, negative and long waits included."""
    out = run_folder(spark, "fare_wait_histogram_report")
    return write_table(W.wait_histogram(_waits(spark, data_dir)), f"{out}/report") \
        .orderBy("hours")


# --- expected-result SQL (DuckDB dialect) used by the tests ------------------------------------------

DRIVER_TIMELINES_SQL = RS.with_zoned(
    f"SELECT license, seq, pickup_ts, dropoff_ts FROM ({RS.TIMELINE_SELECT})")
DRIVER_WAITS_SQL = RS.with_zoned(
    f"SELECT license, seq, zone, wait_secs FROM ({RS.WAITS_SELECT})")
FILTERED_WAITS_SQL = RS.with_zoned(
    f"SELECT license, seq, zone, wait_secs FROM ({RS.WAITS_SELECT}) "
    f"WHERE wait_secs > 0 AND wait_secs < 14400")
FARE_WAIT_BY_ZONE_REPORT_SQL = RS.with_zoned(f"""
SELECT zone, count(*) AS waits, avg(wait_secs) AS avg_wait_secs,
       stddev_samp(wait_secs) AS stddev_wait_secs
FROM ({RS.WAITS_SELECT}) WHERE wait_secs > 0 AND wait_secs < 14400 GROUP BY zone""")
FARE_WAIT_BY_ZONE_HOUR_SQL = RS.with_zoned(f"""
SELECT zone, dropoff_hour, count(*) AS waits, avg(wait_secs) AS avg_wait_secs,
       stddev_samp(wait_secs) AS stddev_wait_secs
FROM ({RS.WAITS_SELECT}) WHERE wait_secs > 0 AND wait_secs < 14400 GROUP BY zone, dropoff_hour""")
FARE_WAIT_HISTOGRAM_REPORT_SQL = RS.with_zoned(f"""
SELECT CAST(floor(wait_secs / 3600.0e0) AS BIGINT) AS hours, count(*) AS waits
FROM ({RS.WAITS_SELECT}) GROUP BY 1 ORDER BY 1""")
