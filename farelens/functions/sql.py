"""SQL functions for trip arithmetic.

They are SQL-bodied temporary functions, so Catalyst inlines their bodies into the plan: no
Python runs per row and the expressions stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farelens.functions.trip import KM_PER_MILE

SQL_FUNCTIONS = {
    "trip_hours": (
        "CREATE OR REPLACE TEMPORARY FUNCTION trip_hours("
        "pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ) RETURNS BIGINT "
        "RETURN CAST(dropoff_ts - pickup_ts AS BIGINT) DIV 3600"),
    "speed_kmh": (
        "CREATE OR REPLACE TEMPORARY FUNCTION speed_kmh("
        "distance_miles DOUBLE, trip_secs BIGINT) RETURNS DOUBLE "
        f"RETURN CASE WHEN trip_secs <> 0 THEN distance_miles * {KM_PER_MILE}D "
        "/ (trip_secs / 3600.0D) END"),
    "epoch_day": (
        "CREATE OR REPLACE TEMPORARY FUNCTION epoch_day(ts TIMESTAMP_NTZ) RETURNS BIGINT "
        "RETURN CAST(unix_date(CAST(ts AS DATE)) AS BIGINT)"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create ``trip_hours``, ``speed_kmh`` and ``epoch_day`` in the session."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)
