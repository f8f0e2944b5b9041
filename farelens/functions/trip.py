"""Trip arithmetic as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per mile used by the speed reports (this factor, not 1.609344).
KM_PER_MILE = 1.60934
SECONDS_PER_HOUR = 3600


def duration_secs(pickup_ts: Column, dropoff_ts: Column) -> Column:
    """Drop-off minus pickup in whole seconds, possibly negative.

    Computed on ``timestamp_ntz`` values as a plain difference, so no session time zone or
    daylight-saving rule can shift it.
    """
    return (dropoff_ts - pickup_ts).cast("bigint")


def duration_hours(pickup_ts: Column, dropoff_ts: Column) -> Column:
    """Whole hours of the trip, truncated toward zero (-3599 s gives 0, -3600 s gives -1)."""
    # Integer division truncates toward zero.
    return F.try_divide(duration_secs(pickup_ts, dropoff_ts), F.lit(SECONDS_PER_HOUR)).cast("bigint")


def miles_to_km(miles: Column) -> Column:
    return miles * F.lit(KM_PER_MILE)


def speed_kmh(distance_miles: Column, trip_secs: Column) -> Column:
    """Kilometres per hour from meter miles and meter seconds; null when the seconds are 0."""
    hours = trip_secs.cast("double") / F.lit(float(SECONDS_PER_HOUR))
    return F.when(trip_secs != 0, miles_to_km(distance_miles) / hours)


def epoch_day(ts: Column) -> Column:
    """Whole days from 1970-01-01 to the calendar date of ``ts``."""
    return F.unix_date(ts.cast("date")).cast("bigint")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("bigint")
