"""Jobs over raw trip rows: parsing, validation, time and speed columns, driver reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import geometry as G
from farelens.functions.sql import register_sql_functions
from farelens.operators import drivers as D
from farelens.operators import reports as R
from farelens.operators import trips as TR
from farelens.plans import common as C
from farelens.plans import expected_sql as RS
from farelens.session import run_folder
from farelens.sources.tables import write_table


def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip row as typed values plus the list of malformed columns."""
    return C.parsed_trips(spark, data_dir)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be parsed, with their raw values and every reason."""
    return TR.quarantine_trips(C.raw_trips(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trips with no malformed value and a licence other than the empty string."""
    return C.valid_trips(spark, data_dir)


def parse_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that parse and rows that are rejected."""
    return TR.parse_outcome_counts(C.raw_trips(spark, data_dir))


def parse_error_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed values per raw column and source file: where the feed's data quality slips.

    One row per (src_file, raw_column) with at least one malformed value, with the count.
    """
    bad = TR.quarantine_trips(C.raw_trips(spark, data_dir))
    return (bad.select("src_file", F.explode("errors").alias("raw_column"))
            .groupBy("src_file", "raw_column").agg(F.count(F.lit(1)).alias("rows")))


def trip_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hour, calendar date and epoch day of each valid trip."""
    return TR.with_time_parts(C.valid_trips(spark, data_dir)).select(
        "license", "pickup_ts", "hour", "pickup_date", "epoch_day")


def trip_duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration of each valid trip in seconds and in whole hours truncated toward zero."""
    return TR.with_duration(C.valid_trips(spark, data_dir)).select(
        "license", "pickup_ts", "dropoff_ts", "duration_secs", "duration_hours")


def trip_speed_kmh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in km and speed in km/h from the meter distance and meter seconds."""
    return TR.with_speed(C.valid_trips(spark, data_dir)).select(
        "license", "pickup_ts", "distance_miles", "trip_secs", "distance_km", "speed_kmh")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per whole-hour duration, negative buckets included."""
    return R.duration_histogram(C.valid_trips(spark, data_dir))


def duration_filtered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips lasting 0 to 3 whole (truncated) hours."""
    return TR.duration_filtered_trips(C.valid_trips(spark, data_dir))


def negative_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips whose drop-off is at least an hour before pickup."""
    return TR.negative_duration_trips(C.valid_trips(spark, data_dir))


def nonzero_coordinate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-filtered trips with no coordinate equal to zero."""
    return TR.nonzero_coordinate_trips(TR.duration_filtered_trips(C.valid_trips(spark, data_dir)))


def moving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with non-zero meter distance and seconds."""
    return TR.moving_trips(C.valid_trips(spark, data_dir))


def identified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with a known licence: licence, passengers and pickup epoch day."""
    return D.identified_days(TR.identified_trips(C.valid_trips(spark, data_dir)))


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.identified_days(TR.identified_trips(C.valid_trips(spark, data_dir)))


def distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct licence values among valid trips; null and 'null' each count once."""
    return D.distinct_drivers(C.valid_trips(spark, data_dir))


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the distinct licence count, with the exact valid row count."""
    return D.approx_distinct_drivers(C.valid_trips(spark, data_dir))


def active_days_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.active_days_by_driver(_days(spark, data_dir))


def passengers_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.passengers_by_driver(_days(spark, data_dir))


def driver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.driver_activity(_days(spark, data_dir))


def passengers_per_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.passengers_per_calendar_day(_days(spark, data_dir))


def daily_avg_driver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_avg_driver_load(_days(spark, data_dir))


def driver_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.driver_daily_loads(_days(spark, data_dir))


def driver_passenger_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per active day for each licence; also writes the distinct licence count.

    Outputs, under a fresh run folder: ``report`` (one row per licence) and ``drivers`` (the
    distinct licence count over all valid trips). Returns the written report.
    """
    out = run_folder(spark, "driver_passenger_load_report")
    valid = C.valid_trips(spark, data_dir)
    write_table(D.distinct_drivers(valid), f"{out}/drivers")
    report = D.passenger_load_report(D.identified_days(TR.identified_trips(valid)))
    return write_table(report, f"{out}/report").orderBy("license")


def driver_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, mean, exact median and minimum of passengers per active day across drivers."""
    # stored per licence, so that the summary's passes don't parse the trips again
    loads = write_table(D.passenger_loads(_days(spark, data_dir)), f"{run_folder(spark, 'driver_loads')}/loads")
    return D.driver_load_summary(loads)


def parallel_trips_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences used for several trips at once, such as shared or placeholder licences.

    Rows that repeat a trip, also in another file, count once.
    """
    trips = TR.identified_trips(TR.duration_filtered_trips(C.valid_trips(spark, data_dir)))
    return D.parallel_trips(trips.drop("src_file").distinct())


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup month differs from the month in their file name."""
    raw = C.raw_trips(spark, data_dir)
    parsed = TR.parse_trips(raw.where(F.col("pickup_datetime").isNotNull()))
    ok = parsed.where(~F.array_contains("errors", "pickup_datetime"))
    file_month = F.regexp_replace(F.regexp_extract("src_file", r"trips_(\d{4})_(\d{2})", 0),
                                  r"trips_(\d{4})_(\d{2})", "$1-$2")
    month = F.date_format("pickup_ts", "yyyy-MM")
    return (ok.select("src_file", month.alias("pickup_month"), file_month.alias("_fm"))
            .where(F.col("pickup_month") != F.col("_fm"))
            .groupBy("src_file", "pickup_month").agg(F.count(F.lit(1)).alias("rows")))


def sql_trip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register trip_hours, speed_kmh and epoch_day, then apply them in SQL to valid trips."""
    register_sql_functions(spark)
    view = "farelens_valid_trips"
    C.valid_trips(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT license, pickup_ts, trip_hours(pickup_ts, dropoff_ts) AS trip_hours, "
        f"speed_kmh(distance_miles, trip_secs) AS speed_kmh, epoch_day(pickup_ts) AS epoch_day "
        f"FROM {view}")


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off points of each valid trip, as coordinates and GeoJSON text."""
    v = C.valid_trips(spark, data_dir)
    return v.select(
        "license", "pickup_ts",
        F.col("pickup_lon").alias("pickup_x"), F.col("pickup_lat").alias("pickup_y"),
        F.col("dropoff_lon").alias("dropoff_x"), F.col("dropoff_lat").alias("dropoff_y"),
        F.lit(G.DEFAULT_SRID).alias("srid"),
        G.point_geojson(F.col("pickup_lon"), F.col("pickup_lat")).alias("pickup_geojson"),
        G.point_geojson(F.col("dropoff_lon"), F.col("dropoff_lat")).alias("dropoff_geojson"))


def deduplicate_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw trip (all columns but the file), with copy and file counts."""
    raw = C.raw_trips(spark, data_dir)
    return raw.groupBy(*TR.RAW_TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("src_file").alias("first_file"),
        F.countDistinct("src_file").alias("files"))



# --- expected-result SQL (DuckDB dialect) used by the tests ------------------------------------------

PARSE_TRIPS_SQL = RS.PARSED_TRIPS_SQL
VALID_TRIPS_SQL = RS.VALID_TRIPS_SQL
QUARANTINE_TRIPS_SQL = f"""
SELECT * FROM (SELECT *, {RS.ERRORS_SQL} AS errors FROM trip_records) WHERE len(errors) > 0"""
PARSE_OUTCOME_COUNTS_SQL = f"""
SELECT len(errors) = 0 AS parsed, count(*) AS rows FROM ({RS.PARSED_TRIPS_SQL}) GROUP BY 1"""
TRIP_TIME_PARTS_SQL = RS.with_valid(f"""
SELECT license, pickup_ts, CAST(hour(pickup_ts) AS BIGINT) AS hour,
       CAST(pickup_ts AS DATE) AS pickup_date, {RS.EPOCH_DAY_EXPR} AS epoch_day FROM valid""")
TRIP_DURATION_HOURS_SQL = RS.with_valid(f"""
SELECT license, pickup_ts, dropoff_ts, {RS.DURATION_SECS_EXPR} AS duration_secs,
       {RS.DURATION_HOURS_EXPR} AS duration_hours FROM valid""")
TRIP_SPEED_KMH_SQL = RS.with_valid(f"""
SELECT license, pickup_ts, distance_miles, trip_secs, distance_miles * 1.60934e0 AS distance_km,
       {RS.SPEED_EXPR} AS speed_kmh FROM valid""")
DURATION_HISTOGRAM_SQL = RS.with_valid(f"""
SELECT {RS.DURATION_HOURS_EXPR} AS duration_hours, count(*) AS trips FROM valid
GROUP BY 1 ORDER BY 1""")
DURATION_FILTERED_TRIPS_SQL = RS.with_valid(f"""
SELECT * FROM valid WHERE {RS.DURATION_HOURS_EXPR} BETWEEN 0 AND 3""")
NEGATIVE_DURATION_TRIPS_SQL = RS.with_valid(f"""
SELECT * FROM valid WHERE {RS.DURATION_HOURS_EXPR} < 0""")
NONZERO_COORDINATE_TRIPS_SQL = RS.with_valid(f"""
SELECT * FROM valid WHERE {RS.DURATION_HOURS_EXPR} BETWEEN 0 AND 3
  AND pickup_lon <> 0 AND pickup_lat <> 0 AND dropoff_lon <> 0 AND dropoff_lat <> 0""")
MOVING_TRIPS_SQL = RS.with_valid("""
SELECT * FROM valid WHERE distance_miles <> 0 AND trip_secs <> 0""")
_IDENTIFIED = (f"SELECT license, passengers, {RS.EPOCH_DAY_EXPR} AS epoch_day FROM valid "
               "WHERE license IS NOT NULL AND license <> 'null'")
IDENTIFIED_TRIPS_SQL = RS.with_valid(_IDENTIFIED)
DISTINCT_DRIVERS_SQL = RS.with_valid("""
SELECT count(DISTINCT license) + max(CASE WHEN license IS NULL THEN 1 ELSE 0 END) AS drivers
FROM valid""")
ACTIVE_DAYS_BY_DRIVER_SQL = RS.with_valid(f"""
SELECT license, count(DISTINCT epoch_day) AS active_days FROM ({_IDENTIFIED}) GROUP BY license""")
PASSENGERS_BY_DRIVER_SQL = RS.with_valid(f"""
SELECT license, CAST(sum(passengers) AS BIGINT) AS passengers FROM ({_IDENTIFIED})
GROUP BY license""")
DRIVER_ACTIVITY_SQL = RS.with_valid(f"""
SELECT license, count(DISTINCT epoch_day) AS active_days,
       CAST(sum(passengers) AS BIGINT) AS passengers FROM ({_IDENTIFIED}) GROUP BY license""")
PASSENGERS_PER_CALENDAR_DAY_SQL = RS.with_valid(f"""
SELECT license, CAST(sum(passengers) AS BIGINT) AS passengers,
       sum(passengers) / 31.0e0 AS avg_per_day FROM ({_IDENTIFIED}) GROUP BY license
ORDER BY avg_per_day DESC, license""")
DRIVER_DAILY_LOADS_SQL = RS.with_valid(f"""
SELECT license, epoch_day, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM ({_IDENTIFIED}) GROUP BY license, epoch_day""")
DAILY_AVG_DRIVER_LOAD_SQL = RS.with_valid(f"""
SELECT epoch_day, count(*) AS drivers, avg(p) AS avg_passengers FROM (
  SELECT license, epoch_day, sum(passengers) AS p FROM ({_IDENTIFIED})
  GROUP BY license, epoch_day) GROUP BY epoch_day ORDER BY avg_passengers DESC, epoch_day""")
DRIVER_PASSENGER_LOAD_REPORT_SQL = RS.with_valid(f"""
SELECT license, count(DISTINCT epoch_day) AS active_days,
       CAST(sum(passengers) AS BIGINT) AS passengers,
       sum(passengers) / count(DISTINCT epoch_day) AS passengers_per_day
FROM ({_IDENTIFIED}) GROUP BY license ORDER BY license""")
DRIVER_LOAD_SUMMARY_SQL = RS.with_valid(f"""
SELECT count(*) AS drivers, max(l) AS max_load, avg(l) AS mean_load, median(l) AS median_load,
       min(l) AS min_load FROM (
  SELECT license, sum(passengers) / count(DISTINCT epoch_day) AS l FROM ({_IDENTIFIED})
  GROUP BY license)""")
LATE_TRIP_ROWS_SQL = rf"""
SELECT src_file, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS rows
FROM ({RS.PARSED_TRIPS_SQL.replace("FROM trip_records",
                                   "FROM trip_records WHERE pickup_datetime IS NOT NULL")})
WHERE NOT list_contains(errors, 'pickup_datetime')
  AND strftime(pickup_ts, '%Y-%m') <> regexp_extract(src_file, 'trips_(\d{{4}})_(\d{{2}})', 1)
      || '-' || regexp_extract(src_file, 'trips_(\d{{4}})_(\d{{2}})', 2)
GROUP BY src_file, pickup_month"""
PARSE_ERROR_COLUMNS_SQL = f"""
SELECT src_file, raw_column, count(*) AS rows FROM (
  SELECT src_file, unnest(errors) AS raw_column FROM ({RS.PARSED_TRIPS_SQL}))
GROUP BY src_file, raw_column"""
SQL_TRIP_FUNCTIONS_SQL = RS.with_valid(f"""
SELECT license, pickup_ts, {RS.DURATION_HOURS_EXPR} AS trip_hours, {RS.SPEED_EXPR} AS speed_kmh,
       {RS.EPOCH_DAY_EXPR} AS epoch_day FROM valid""")
DEDUPLICATE_TRIP_RECORDS_SQL = f"""
SELECT {", ".join(TR.RAW_TRIP_COLUMNS)}, count(*) AS copies, min(src_file) AS first_file,
       count(DISTINCT src_file) AS files
FROM trip_records GROUP BY ALL"""
