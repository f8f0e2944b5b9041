"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[4]")
               .appName("farelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.local.dir", str(scratch / "local"))
               .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


RAW_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "src_file",
]


def raw_row(**values) -> tuple:
    """A raw trip row of well-formed text with the given columns replaced."""
    base = {
        "medallion": "M1", "hack_license": "L1", "vendor_id": "CMT", "rate_code": "1",
        "store_and_fwd_flag": "N", "pickup_datetime": "2019-01-05 10:00:00",
        "dropoff_datetime": "2019-01-05 10:10:00", "passenger_count": "1",
        "trip_time_in_secs": "600", "trip_distance": "2.00", "pickup_longitude": "-73.95",
        "pickup_latitude": "40.70", "dropoff_longitude": "-73.96",
        "dropoff_latitude": "40.71", "src_file": "trips_2019_01_t0000.csv",
    }
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)
