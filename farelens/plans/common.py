"""Shared inputs of the jobs: raw trips, valid trips and zone indexes from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import trips as TR
from farelens.operators import zones as Z
from farelens.sources.tables import read_table

BOROUGH_DOC = "zones_borough.geojson"
NEIGHBORHOOD_DOC = "zones_neighborhood.geojson"
SERVICE_AREA_DOC = "service_areas.geojson"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records", spread=True)


def parsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.parse_trips(raw_trips(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.valid_trips(parsed_trips(spark, data_dir))


def boundary_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundary_docs")


def zone_table(spark: SparkSession, data_dir: str, doc: str = BOROUGH_DOC) -> DataFrame:
    return Z.zone_table(boundary_docs(spark, data_dir), doc)


def zone_index(spark: SparkSession, data_dir: str, doc: str = BOROUGH_DOC) -> Z.ZoneIndex:
    return Z.ZoneIndex(zone_table(spark, data_dir, doc))


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_features", spread=True)
