"""Zone-level trip reports: speed, pickups, peak hours and cleaning audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators import trips as TR
from farelens.operators.zones import UNKNOWN_ZONE, ZoneIndex

# Rank error of the approximate quantiles is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def speed_capped_trips(valid: DataFrame, index: ZoneIndex,
                       cap_kmh: float = TR.DEFAULT_SPEED_CAP_KMH) -> DataFrame:
    """Moving trips that start and end in the same named zone, below the speed cap.

    The cheap filters (moving, speed cap) run before the zone lookups, and the drop-off is only
    looked up for trips whose pickup lies in a zone.
    """
    fast = TR.speed_capped(TR.with_speed(TR.moving_trips(valid)), cap_kmh)
    picked = index.assign(fast, "pickup_lon", "pickup_lat", "pickup_zone") \
        .where(F.col("pickup_zone") != F.lit(UNKNOWN_ZONE))
    both = index.assign(picked, "dropoff_lon", "dropoff_lat", "dropoff_zone")
    return both.where(F.col("pickup_zone") == F.col("dropoff_zone")).select(
        "license", "pickup_ts", F.col("pickup_zone").alias("zone"), "distance_miles",
        "trip_secs", "speed_kmh", "pickup_hour")


def intra_zone_trips(valid: DataFrame, index: ZoneIndex) -> DataFrame:
    """Moving trips whose pickup and drop-off zone names are equal and not ``NA``."""
    moving = TR.moving_trips(valid)
    picked = index.assign(moving, "pickup_lon", "pickup_lat", "pickup_zone") \
        .where(F.col("pickup_zone") != F.lit(UNKNOWN_ZONE))
    both = index.assign(picked, "dropoff_lon", "dropoff_lat", "dropoff_zone")
    return both.where(F.col("pickup_zone") == F.col("dropoff_zone")) \
        .select(*TR.TRIP_COLUMNS, F.col("pickup_zone").alias("zone"))


def speed_by_zone(capped: DataFrame) -> DataFrame:
    """Unweighted mean of per-trip speeds per zone, fastest first."""
    return (capped.groupBy("zone")
            .agg(F.avg("speed_kmh").alias("avg_speed_kmh"), F.count(F.lit(1)).alias("trips"))
            .orderBy(F.desc("avg_speed_kmh"), F.asc("zone")))


def top_zones(report: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the speed report with their 1-based position."""
    top = report.orderBy(F.desc("avg_speed_kmh"), F.asc("zone")).limit(n)
    w = Window.orderBy(F.desc("avg_speed_kmh"), F.asc("zone"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "zone",
                      "avg_speed_kmh")


def speed_by_zone_hour(capped: DataFrame) -> DataFrame:
    return capped.groupBy("zone", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("speed_kmh").alias("avg_speed_kmh"))


def overall_avg_speed(capped: DataFrame) -> DataFrame:
    return capped.agg(F.avg("speed_kmh").alias("avg_speed_kmh"),
                      F.count(F.lit(1)).alias("trips"))


def median_speed(capped: DataFrame) -> DataFrame:
    """An occurring speed whose rank is within n / accuracy of the middle (no interpolation)."""
    return capped.agg(
        F.percentile_approx("speed_kmh", 0.5, QUANTILE_ACCURACY).alias("median_speed_kmh"),
        F.count(F.lit(1)).alias("trips"))


def speed_percentiles_by_zone(capped: DataFrame) -> DataFrame:
    q = F.percentile_approx("speed_kmh", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (capped.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("zone", "trips", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def located_pickups(valid: DataFrame, index: ZoneIndex) -> DataFrame:
    """Pickup zone and hour of each trip whose pickup lies in a zone."""
    z = index.assign(valid.select("pickup_lon", "pickup_lat", "pickup_hour"),
                     "pickup_lon", "pickup_lat", "zone")
    return z.where(F.col("zone") != F.lit(UNKNOWN_ZONE)).select("zone", "pickup_hour")


def pickups_by_zone_hour(located: DataFrame) -> DataFrame:
    return located.groupBy("zone", "pickup_hour").agg(F.count(F.lit(1)).alias("pickups"))


def peak_hour_by_zone(counts: DataFrame) -> DataFrame:
    """The hour with the most pickups in each zone; the earliest hour wins a tie.

    Each zone has at most 24 rows, so the per-zone window is small.
    """
    w = Window.partitionBy("zone").orderBy(F.desc("pickups"), F.asc("pickup_hour"))
    return (counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("zone", F.col("pickup_hour").alias("peak_hour"), "pickups"))


def zone_trip_matrix(zoned: DataFrame) -> DataFrame:
    return zoned.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passengers").cast("bigint").alias("passengers"))


def heatmap(ends: DataFrame) -> DataFrame:
    """Trip ends (trip_end, lon, lat) per cell of a thousandth of a degree, with a GeoJSON point.

    Coordinates count as written, to six decimals, so that -73.978 lies in cell -73978.
    """
    def cell(c: str):
        return F.floor(F.col(c).cast("decimal(12,6)") * 1000).cast("int")

    counts = ends.groupBy("trip_end", cell("lon").alias("cell_x"), cell("lat").alias("cell_y")) \
        .agg(F.count("*").alias("trips"))
    centre = F.array((F.col("cell_x") + 0.5) / 1000, (F.col("cell_y") + 0.5) / 1000)
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), centre.alias("coordinates")).alias("geometry"),
        F.struct("trip_end", "trips").alias("properties"))
    return counts.withColumn("feature", F.to_json(feature))


def dropoffs_by_zone(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    z = index.assign(trips.select("dropoff_lon", "dropoff_lat"), "dropoff_lon", "dropoff_lat",
                     "zone")
    return z.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"))


def unlocated_dropoffs(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    z = index.assign(trips, "dropoff_lon", "dropoff_lat", "_dz")
    return z.where(F.col("_dz") == F.lit(UNKNOWN_ZONE)).drop("_dz")


def cleaning_audit(valid: DataFrame, index: ZoneIndex) -> DataFrame:
    """Drop-offs per zone after the duration filter and again after the zero-coordinate filter.

    The drop-off zone is looked up once; the second stage is a filter of the first.
    """
    dur = TR.duration_filtered_trips(valid)
    zoned = index.assign(dur.select("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"),
                         "dropoff_lon", "dropoff_lat", "zone")
    nonzero = TR.nonzero_coordinate_trips(zoned).select("zone")
    stages = zoned.select(F.lit("duration").alias("stage"), "zone") \
        .unionByName(nonzero.select(F.lit("coordinates").alias("stage"), "zone"))
    return stages.groupBy("stage", "zone").agg(F.count(F.lit(1)).alias("trips"))


def duration_histogram(valid: DataFrame) -> DataFrame:
    d = TR.with_duration(valid)
    return (d.groupBy("duration_hours").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("duration_hours"))
