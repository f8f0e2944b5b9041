"""Driver timelines and the wait between a drop-off and the same driver's next pickup.

A timeline is a driver's whole cleaned history in pickup order, with no gap limit. Numbering
uses ``sequence.number_within_groups`` so a licence with a large share of all trips is spread
over many tasks; that also brings each trip the pickup time of the licence's next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators import trips as TR
from farelens.operators.sequence import number_within_groups
from farelens.operators.zones import ZoneIndex

DEFAULT_MAX_WAIT_SECS = 14_400
_TIE_BREAK = [c for c in TR.TRIP_COLUMNS if c not in ("license", "pickup_ts", "dropoff_ts")]


def cleaned_identified_trips(valid: DataFrame) -> DataFrame:
    """Valid trips after the duration and zero-coordinate filters, with a known licence."""
    return TR.identified_trips(TR.nonzero_coordinate_trips(TR.duration_filtered_trips(valid)))


def driver_timelines(cleaned: DataFrame) -> DataFrame:
    """Every cleaned trip with ``seq``, its 1-based place in the licence's pickup order.

    ``next_pickup_ts`` is the pickup time of the licence's next trip, null for the last. Order: pickup time, then drop-off time, then the remaining trip columns.
    """
    return number_within_groups(cleaned, "license", ["pickup_ts", "dropoff_ts", *_TIE_BREAK],
                                out="seq", following="pickup_ts")


def driver_waits(timelines: DataFrame, index: ZoneIndex,
                 with_dropoff_hour: bool = False) -> DataFrame:
    """For each trip but a licence's last: zone of its drop-off and seconds to the next pickup.

    With ``with_dropoff_hour`` the wall-clock hour of the drop-off is kept as ``dropoff_hour``.
    """
    pairs = index.assign(
        timelines.where("next_pickup_ts is not null")
        .select("license", "seq", "dropoff_ts", "next_pickup_ts", "dropoff_lon", "dropoff_lat"),
        "dropoff_lon", "dropoff_lat", "zone")
    extra = [F.hour("dropoff_ts").cast("bigint").alias("dropoff_hour")] \
        if with_dropoff_hour else []
    return pairs.select(
        "license", "seq", "zone",
        (F.col("next_pickup_ts") - F.col("dropoff_ts")).cast("bigint").alias("wait_secs"),
        *extra)


def filtered_waits(waits: DataFrame, max_secs: int = DEFAULT_MAX_WAIT_SECS) -> DataFrame:
    return waits.where((F.col("wait_secs") > 0) & (F.col("wait_secs") < F.lit(max_secs)))


def wait_stats_by_zone(waits: DataFrame) -> DataFrame:
    return waits.groupBy("zone").agg(
        F.count(F.lit(1)).alias("waits"), F.avg("wait_secs").alias("avg_wait_secs"),
        F.stddev_samp("wait_secs").alias("stddev_wait_secs"))


def wait_stats_by_zone_hour(waits: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of waits per drop-off zone and drop-off hour."""
    return waits.groupBy("zone", "dropoff_hour").agg(
        F.count(F.lit(1)).alias("waits"), F.avg("wait_secs").alias("avg_wait_secs"),
        F.stddev_samp("wait_secs").alias("stddev_wait_secs"))


def wait_histogram(waits: DataFrame) -> DataFrame:
    """Waits per whole hour, a true floor (-1 s is hour -1), ascending."""
    return (waits.groupBy(F.floor(F.col("wait_secs") / F.lit(3600)).cast("bigint").alias("hours"))
            .agg(F.count(F.lit(1)).alias("waits")).orderBy("hours"))
