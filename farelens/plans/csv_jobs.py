"""From the text of trip CSV files to typed trips, and from those to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import drivers as D
from farelens.operators import reports as R
from farelens.operators import trips as TR
from farelens.plans import common as C
from farelens.session import run_folder
from farelens.sources.csv_text import data_lines, read_trip_csv_lines
from farelens.sources.tables import read_table, write_table


def _load(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The typed trips of all lines, written and read back.

    Lines are parsed once, into a table of two partitions: trips, and rejected lines with their raw
    values and the names of the malformed columns. ``counts`` tells how many lines were read,
    loaded and quarantined.
    """
    lines = read_table(spark, data_dir, "trip_csv_lines")
    parsed = TR.parse_trips(read_trip_csv_lines(lines), keep=["line_no", *TR.RAW_TRIP_COLUMNS])
    rejected = F.size("errors") > 0
    raw = F.when(rejected, F.struct(*TR.RAW_TRIP_COLUMNS))
    table = write_table(
        parsed.select("line_no", *TR.TRIP_COLUMNS, "errors", raw.alias("raw"),
                      rejected.alias("rejected")), f"{out}/lines", partition_by=["rejected"])
    counts = table.agg(F.count_if(~F.col("rejected")).alias("loaded"),
                       F.count_if("rejected").alias("quarantined"))
    read = data_lines(lines).agg(F.count("*").alias("read")).scalar()
    write_table(counts.withColumn("read", read), f"{out}/counts")
    return table.where(~F.col("rejected")).select(
        "src_file", "line_no", *[c for c in TR.TRIP_COLUMNS if c != "src_file"])


def load_trip_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of every CSV line without a malformed value; the other lines are set aside."""
    return _load(spark, data_dir, run_folder(spark, "load_trip_csv_files"))


def trip_reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and peak pickup hour per borough and passengers per driver and day, in one table.

    All reports read the typed trips that were written once. ``basis`` is what a value rests on:
    trips, pickups or active days. The number of distinct licences is written beside the report.
    """
    out = run_folder(spark, "trip_reports_from_csv")
    index = C.zone_index(spark, data_dir)  # first, so that a bad boundary file stops the job early
    trips = _load(spark, data_dir, out)
    write_table(D.distinct_drivers(trips), f"{out}/distinct_drivers")

    def report(name: str, rows: DataFrame, subject: str, value: str, basis: str) -> DataFrame:
        return rows.select(F.lit(name).alias("report"), F.col(subject).alias("subject"),
                           F.col(value).cast("double").alias("value"), F.col(basis).alias("basis"))

    speed = R.speed_by_zone(R.speed_capped_trips(trips, index))
    peak = R.peak_hour_by_zone(R.pickups_by_zone_hour(R.located_pickups(trips, index)))
    load = D.passenger_loads(D.identified_days(TR.identified_trips(trips)))
    return write_table(
        report("speed", speed, "zone", "avg_speed_kmh", "trips")
        .union(report("peak_hour", peak, "zone", "peak_hour", "pickups"))
        .union(report("driver_load", load, "license", "passengers_per_day", "active_days")),
        f"{out}/report")
