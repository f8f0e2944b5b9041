"""Jobs that place trips in zones: zone tables, speed, pickup and cleaning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import geometry as G
from farelens.functions.sql import register_sql_functions
from farelens.operators import reports as R
from farelens.operators import trips as TR
from farelens.operators import zones as Z
from farelens.plans import common as C
from farelens.plans import expected_sql as RS
from farelens.session import run_folder
from farelens.sources import geojson as GJ
from farelens.sources.tables import write_table

ZONE_DOCS = [C.BOROUGH_DOC, C.NEIGHBORHOOD_DOC]


def load_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough zones with name, id, area and lookup rank, written for reuse by trip reports.

    The load is strict: a missing ``features`` array or a feature without a usable geometry
    fails it with a message naming the problem.
    """
    zones = C.zone_table(spark, data_dir)
    out = run_folder(spark, "load_zone_table")
    written = write_table(zones, f"{out}/zones")
    return written.select("position", "id_json", "name", "cartodb_id", "geometry_type", "area",
                          "rank")


def rank_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough features in lookup order: id ascending, larger area first, file order last."""
    return C.zone_table(spark, data_dir).select("position", "name", "cartodb_id", "area", "rank")


ZONE_PROPERTY_TYPES = {"name": "string", "cartodb_id": "int", "code": "string",
                       "meta.source": "string"}


def zone_properties(spark: SparkSession, data_dir: str,
                    required: tuple[str, ...] = ()) -> DataFrame:
    """Chosen properties of every borough and neighbourhood feature as typed columns.

    With ``required=("name", "cartodb_id")`` a feature missing either fails the query.
    """
    feats = GJ.parse_feature_documents(C.boundary_docs(spark, data_dir), ZONE_DOCS)
    typed = GJ.select_properties(feats, ZONE_PROPERTY_TYPES, required=required)
    return typed.select("doc_name", "position", "name", "cartodb_id", "code", "meta_source")


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area in square degrees of every borough and neighbourhood feature."""
    feats = GJ.parse_feature_documents(C.boundary_docs(spark, data_dir), ZONE_DOCS)
    return feats.select("doc_name", "position",
                        F.coalesce(G.area(F.col("geometry")), F.lit(0.0)).alias("area"))


def assign_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with the borough zone of their pickup and drop-off, ``NA`` outside all."""
    return Z.assign_trip_zones(C.valid_trips(spark, data_dir), C.zone_index(spark, data_dir))


def intra_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving trips that start and end in the same named zone."""
    return R.intra_zone_trips(C.valid_trips(spark, data_dir), C.zone_index(spark, data_dir))


def speed_capped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intra-zone moving trips below 90 km/h, with their speed."""
    return R.speed_capped_trips(C.valid_trips(spark, data_dir),
                                C.zone_index(spark, data_dir)).drop("pickup_hour")


def _capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.speed_capped_trips(C.valid_trips(spark, data_dir), C.zone_index(spark, data_dir))


def located_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and hour of each valid trip picked up inside a zone."""
    return R.located_pickups(C.valid_trips(spark, data_dir), C.zone_index(spark, data_dir))


def unlocated_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-filtered trips whose drop-off lies in no zone."""
    return R.unlocated_dropoffs(TR.duration_filtered_trips(C.valid_trips(spark, data_dir)),
                                C.zone_index(spark, data_dir))


def overall_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.overall_avg_speed(_capped(spark, data_dir))


def median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.median_speed(_capped(spark, data_dir))


def pickups_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pickups_by_zone_hour(
        R.located_pickups(C.valid_trips(spark, data_dir), C.zone_index(spark, data_dir)))


def speed_by_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows and borough boundaries to mean trip speed per borough, fastest first.

    Steps: parse and validate the raw rows, writing rejected rows with their reasons; load and
    write the zone table; register the SQL trip functions; keep moving, same-zone trips under
    the speed cap; average per zone and write the report. Returns the written report.
    """
    out = run_folder(spark, "speed_by_zone_report")
    raw = C.raw_trips(spark, data_dir)
    write_table(TR.rejected_trips(raw), f"{out}/quarantine")
    zones = write_table(C.zone_table(spark, data_dir), f"{out}/zones")
    register_sql_functions(spark)
    capped = R.speed_capped_trips(TR.valid_trips(TR.parse_trips(raw)), Z.ZoneIndex(zones))
    report = R.speed_by_zone(capped)
    return write_table(report, f"{out}/report").orderBy(F.desc("avg_speed_kmh"), "zone")


def fastest_zones_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest zones of the speed report with their position."""
    return R.top_zones(R.speed_by_zone(_capped(spark, data_dir)), 10)


def speed_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.speed_by_zone_hour(_capped(spark, data_dir))


def speed_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.speed_percentiles_by_zone(_capped(spark, data_dir))


def peak_pickup_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day with the most pickups in each borough, written as a table."""
    out = run_folder(spark, "peak_pickup_hour_report")
    valid = C.valid_trips(spark, data_dir)
    counts = R.pickups_by_zone_hour(R.located_pickups(valid, C.zone_index(spark, data_dir)))
    return write_table(R.peak_hour_by_zone(counts), f"{out}/report")


def zone_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and passengers per (pickup zone, drop-off zone), unlocated ends included."""
    zoned = Z.assign_trip_zones(
        C.valid_trips(spark, data_dir).select("pickup_lon", "pickup_lat", "dropoff_lon",
                                              "dropoff_lat", "passengers"),
        C.zone_index(spark, data_dir))
    return R.zone_trip_matrix(zoned)


def trip_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per borough after the duration filter and after the zero-coordinate filter.

    Also writes the negative-duration trips and the unlocated drop-offs for inspection.
    """
    out = run_folder(spark, "trip_cleaning_report")
    valid = C.valid_trips(spark, data_dir)
    index = C.zone_index(spark, data_dir)
    write_table(TR.negative_duration_trips(valid), f"{out}/negative_duration")
    write_table(R.unlocated_dropoffs(TR.duration_filtered_trips(valid), index),
                f"{out}/unlocated_dropoffs")
    return write_table(R.cleaning_audit(valid, index), f"{out}/report")


def pickups_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trip pickups per neighbourhood of the fine zone file."""
    nb = C.zone_table(spark, data_dir, C.NEIGHBORHOOD_DOC)
    index = Z.ZoneIndex(nb.withColumn("zone_key", F.col("rank").cast("string")),
                        name_col="zone_key")
    pts = C.valid_trips(spark, data_dir).select("pickup_lon", "pickup_lat")
    located = index.assign(pts, "pickup_lon", "pickup_lat", "zone_key", unknown=None) \
        .where(F.col("zone_key").isNotNull())
    counts = located.groupBy("zone_key").agg(F.count(F.lit(1)).alias("pickups"))
    names = nb.select(F.col("rank").cast("string").alias("zone_key"), "cartodb_id", "name")
    return (counts.join(F.broadcast(names), on="zone_key")
            .groupBy("cartodb_id").agg(F.first("name").alias("name"),
                                       F.sum("pickups").alias("pickups"))
            .select("cartodb_id", "name", F.col("pickups").cast("bigint").alias("pickups")))


def trips_outside_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips whose pickup lies in the interior of no polygon of the service areas."""
    areas = GJ.collection_members(C.boundary_docs(spark, data_dir), C.SERVICE_AREA_DOC)
    index = Z.ZoneIndex(areas.withColumn("name", F.lit("area")), id_col="position")
    return index.assign(C.valid_trips(spark, data_dir), "pickup_lon", "pickup_lat", "area") \
        .where(F.col("area") == F.lit(Z.UNKNOWN_ZONE)).drop("area")


def trip_balance_by_area(spark: SparkSession, data_dir: str, doc: str = C.NEIGHBORHOOD_DOC,
                         label: str = "borough_id", rank_by: str = "cartodb_id") -> DataFrame:
    """Pickups and drop-offs per area, where the property ``label`` names the area of a zone.

    Zones are tried in the order of the property ``rank_by``. The load fails if a zone lacks either.
    """
    zones = Z.zone_table(C.boundary_docs(spark, data_dir), doc, label, rank_by, complete=True)
    zoned = Z.assign_trip_zones(C.valid_trips(spark, data_dir), Z.ZoneIndex(zones))
    trips = zoned.groupBy("pickup_zone", "dropoff_zone").agg(F.count("*").alias("trips"))
    none = F.lit(0).cast("bigint")
    ends = trips.select(F.stack(F.lit(2), "pickup_zone", "trips", none, "dropoff_zone", none, "trips")
                        .alias("area", "pickups", "dropoffs"))
    return ends.groupBy("area").agg(F.sum("pickups").alias("pickups"),
                                    F.sum("dropoffs").alias("dropoffs"))


def trip_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ends inside the boroughs per map cell of a thousandth of a degree.

    ``feature`` is the cell's centre as a GeoJSON point; these are also written as text, one a line.
    """
    out = run_folder(spark, "trip_heatmap")
    ends = C.valid_trips(spark, data_dir).select(F.inline(F.array(*[
        F.struct(F.lit(end).alias("trip_end"), F.col(f"{end}_lon").alias("lon"),
                 F.col(f"{end}_lat").alias("lat")) for end in ("pickup", "dropoff")])))
    located = C.zone_index(spark, data_dir).assign(ends, "lon", "lat", "zone") \
        .where(F.col("zone") != F.lit(Z.UNKNOWN_ZONE))
    heat = write_table(R.heatmap(located), f"{out}/cells")
    heat.select("feature").write.text(f"{out}/features")
    return heat


def export_zone_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough and neighbourhood features written back out as FeatureCollection documents."""
    feats = GJ.parse_feature_documents(C.boundary_docs(spark, data_dir), ZONE_DOCS)
    texts = feats.select("doc_name", "position",
                         GJ.feature_json(F.col("has_id"), F.col("id"), F.col("properties"),
                                         F.col("geometry")).alias("feature_json"))
    docs = GJ.feature_collection_json(texts)
    out = run_folder(spark, "export_zone_collection")
    docs.select("body").write.text(f"{out}/collections")
    return docs.select("doc_name", "features_out", "body")


# --- expected-result SQL (DuckDB dialect) used by the tests ------------------------------------------

ASSIGN_TRIP_ZONES_SQL = RS.with_zoned("SELECT * FROM zoned")
INTRA_ZONE_TRIPS_SQL = RS.with_zoned(f"""
SELECT {RS.TRIP_COLUMNS_SQL}, pickup_zone AS zone FROM zoned
WHERE distance_miles <> 0 AND trip_secs <> 0 AND pickup_zone = dropoff_zone
  AND pickup_zone <> 'NA'""")
SPEED_CAPPED_TRIPS_SQL = RS.with_zoned(
    f"SELECT license, pickup_ts, zone, distance_miles, trip_secs, speed_kmh "
    f"FROM ({RS.SPEED_CAPPED_SELECT})")
LOCATED_PICKUPS_SQL = RS.with_zoned(
    "SELECT pickup_zone AS zone, pickup_hour FROM zoned WHERE pickup_zone <> 'NA'")
UNLOCATED_DROPOFFS_SQL = RS.with_zoned(f"""
SELECT {RS.TRIP_COLUMNS_SQL} FROM zoned
WHERE {RS.DURATION_HOURS_EXPR} BETWEEN 0 AND 3 AND dropoff_zone = 'NA'""")
OVERALL_AVG_SPEED_SQL = RS.with_zoned(
    f"SELECT avg(speed_kmh) AS avg_speed_kmh, count(*) AS trips FROM ({RS.SPEED_CAPPED_SELECT})")
PICKUPS_BY_ZONE_HOUR_SQL = RS.with_zoned("""
SELECT pickup_zone AS zone, pickup_hour, count(*) AS pickups FROM zoned
WHERE pickup_zone <> 'NA' GROUP BY 1, 2""")
SPEED_BY_ZONE_REPORT_SQL = RS.with_zoned(f"""
SELECT zone, avg(speed_kmh) AS avg_speed_kmh, count(*) AS trips FROM ({RS.SPEED_CAPPED_SELECT})
GROUP BY zone ORDER BY avg_speed_kmh DESC, zone""")
FASTEST_ZONES_TOP10_SQL = RS.with_zoned(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_speed_kmh DESC, zone) AS INTEGER) AS position,
       zone, avg_speed_kmh FROM (
  SELECT zone, avg(speed_kmh) AS avg_speed_kmh FROM ({RS.SPEED_CAPPED_SELECT}) GROUP BY zone)
ORDER BY position LIMIT 10""")
SPEED_BY_ZONE_HOUR_SQL = RS.with_zoned(f"""
SELECT zone, pickup_hour, count(*) AS trips, avg(speed_kmh) AS avg_speed_kmh
FROM ({RS.SPEED_CAPPED_SELECT}) GROUP BY zone, pickup_hour""")
PEAK_PICKUP_HOUR_REPORT_SQL = RS.with_zoned("""
SELECT zone, pickup_hour AS peak_hour, pickups FROM (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY pickups DESC, pickup_hour) AS rn
  FROM (SELECT pickup_zone AS zone, pickup_hour, count(*) AS pickups FROM zoned
        WHERE pickup_zone <> 'NA' GROUP BY 1, 2)) WHERE rn = 1""")
ZONE_TRIP_MATRIX_SQL = RS.with_zoned("""
SELECT pickup_zone, dropoff_zone, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM zoned GROUP BY 1, 2""")
TRIP_CLEANING_REPORT_SQL = RS.with_zoned(f"""
SELECT 'duration' AS stage, dropoff_zone AS zone, count(*) AS trips FROM zoned
WHERE {RS.DURATION_HOURS_EXPR} BETWEEN 0 AND 3 GROUP BY 2
UNION ALL
SELECT 'coordinates', dropoff_zone, count(*) FROM zoned
WHERE {RS.DURATION_HOURS_EXPR} BETWEEN 0 AND 3
  AND pickup_lon <> 0 AND pickup_lat <> 0 AND dropoff_lon <> 0 AND dropoff_lat <> 0
GROUP BY 2""")
