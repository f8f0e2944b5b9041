"""Parse, validate and clean raw trip rows.

Raw rows carry the fourteen trip columns as text. ``parse_trips`` turns them into the typed trip
table, parsing each text once and naming every malformed column in ``errors``; the filters below all
work on that table. Everything is a native expression, so Catalyst pushes the filters down and
whole-stage code generation covers the parsing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import trip as T
from farelens.functions.parse import parse_double, parse_long, parse_timestamp

# The fourteen trip columns of a raw trip file, in file order.
RAW_TRIP_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude",
]

# Typed trip table columns (without the ``errors`` column).
TRIP_COLUMNS = [
    "license", "pickup_ts", "dropoff_ts", "pickup_lon", "pickup_lat", "dropoff_lon",
    "dropoff_lat", "distance_miles", "trip_secs", "pickup_hour", "passengers", "src_file",
]

# Raw columns that are parsed, in file order, with the parser used for each.
_PARSED = [
    ("pickup_datetime", parse_timestamp),
    ("dropoff_datetime", parse_timestamp),
    ("passenger_count", parse_long),
    ("trip_time_in_secs", parse_long),
    ("trip_distance", parse_double),
    ("pickup_longitude", parse_double),
    ("pickup_latitude", parse_double),
    ("dropoff_longitude", parse_double),
    ("dropoff_latitude", parse_double),
]

# The typed columns that come from a parsed one.
_CHECKED = [c for c in TRIP_COLUMNS if c not in ("license", "pickup_hour", "src_file")]

DEFAULT_MIN_HOURS = 0
DEFAULT_MAX_HOURS = 3
DEFAULT_SPEED_CAP_KMH = 90.0
UNKNOWN_LICENSE_TEXT = "null"


def _typed(raw: DataFrame) -> DataFrame:
    """The raw rows with a column ``typed_<name>`` per parsed column, null where the text is malformed.

    The values come as generated rows, so each text is parsed once: an ordinary projection may be merged
    into the filters that follow, which then parse it again. One row per parser keeps the generated
    methods small enough to be compiled.
    """
    missing = [c for c, _ in _PARSED if c not in raw.columns]
    if missing:
        raise ValueError(f"raw trip rows lack columns {missing}")
    typed = raw
    for parser in dict.fromkeys(parser for _, parser in _PARSED):
        values = [parser(F.col(name))[0].alias(f"typed_{name}") for name, p in _PARSED if p is parser]
        typed = typed.select("*", F.inline(F.array(F.struct(*values))))
    return typed


def _errors() -> Column:
    """The malformed columns of a row of ``_typed``, in file order."""
    # concat of conditional one-element arrays keeps the expression inside generated code
    return F.concat(*[F.when(F.col(f"typed_{name}").isNull(), F.array(F.lit(name)))
                      .otherwise(F.array().cast("array<string>")) for name, _ in _PARSED])


def parse_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trip rows plus ``errors``, the malformed raw column names in file order.

    One output row per input row. Missing values take defaults (0, 0.0, the epoch); malformed
    values are null. The licence is passed through unchanged and never checked. The raw columns in
    ``keep`` follow as they are.
    """
    src = F.col("src_file") if "src_file" in raw.columns else F.lit(None).cast("string")
    return _typed(raw).select(
        F.col("hack_license").alias("license"),
        F.col("typed_pickup_datetime").alias("pickup_ts"),
        F.col("typed_dropoff_datetime").alias("dropoff_ts"),
        F.col("typed_pickup_longitude").alias("pickup_lon"),
        F.col("typed_pickup_latitude").alias("pickup_lat"),
        F.col("typed_dropoff_longitude").alias("dropoff_lon"),
        F.col("typed_dropoff_latitude").alias("dropoff_lat"),
        F.col("typed_trip_distance").alias("distance_miles"),
        F.col("typed_trip_time_in_secs").alias("trip_secs"),
        T.hour_of_day(F.col("typed_pickup_datetime")).alias("pickup_hour"),
        F.col("typed_passenger_count").alias("passengers"),
        src.alias("src_file"),
        _errors().alias("errors"),
        *keep,
    )


def _with_errors(typed: DataFrame) -> DataFrame:
    return typed.withColumn("errors", _errors()).drop(*[f"typed_{name}" for name, _ in _PARSED])


def _malformed() -> Column:
    """Whether a row of ``_typed`` has a malformed value, without building the list of them."""
    return reduce(Column.__or__, [F.col(f"typed_{name}").isNull() for name, _ in _PARSED])


def with_parse_errors(raw: DataFrame) -> DataFrame:
    """The raw rows unchanged plus their ``errors`` list."""
    return _with_errors(_typed(raw))


def quarantine_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that have at least one malformed value, with every reason."""
    return _with_errors(_typed(raw).where(_malformed()))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows refused by ``valid_trips``: malformed values or an empty-string licence.

    An empty licence is recorded as the reason ``hack_license``.
    """
    unlicensed = F.col("hack_license").eqNullSafe(F.lit(""))
    return _with_errors(_typed(raw).where(_malformed() | unlicensed)).withColumn(
        "errors", F.when(unlicensed, F.concat(F.array(F.lit("hack_license")), F.col("errors")))
        .otherwise(F.col("errors")))


def valid_trips(parsed: DataFrame) -> DataFrame:
    """Parsed trips with no malformed value and a licence other than the empty string.

    A null licence and the text ``null`` both pass: only the empty string is refused.
    """
    well_formed = F.lit(True)
    for value in _CHECKED:  # a malformed value is null, and so cheaper to find than in ``errors``
        well_formed = well_formed & F.col(value).isNotNull()
    return (parsed
            .where(well_formed & ~F.col("license").eqNullSafe(F.lit("")))
            .select(*TRIP_COLUMNS))


def parse_outcome_counts(raw: DataFrame) -> DataFrame:
    """Rows that parse (``parsed = true``) and rows that are rejected, counted."""
    return (_typed(raw).select((F.size(_errors()) == 0).alias("parsed"))
            .groupBy("parsed").agg(F.count(F.lit(1)).alias("rows")))


# --- derived columns -----------------------------------------------------------------------

def with_time_parts(trips: DataFrame) -> DataFrame:
    return (trips
            .withColumn("hour", T.hour_of_day(F.col("pickup_ts")))
            .withColumn("pickup_date", F.col("pickup_ts").cast("date"))
            .withColumn("epoch_day", T.epoch_day(F.col("pickup_ts"))))


def with_duration(trips: DataFrame) -> DataFrame:
    return (trips
            .withColumn("duration_secs", T.duration_secs(F.col("pickup_ts"), F.col("dropoff_ts")))
            .withColumn("duration_hours",
                        T.duration_hours(F.col("pickup_ts"), F.col("dropoff_ts"))))


def with_speed(trips: DataFrame) -> DataFrame:
    return (trips
            .withColumn("distance_km", T.miles_to_km(F.col("distance_miles")))
            .withColumn("speed_kmh", T.speed_kmh(F.col("distance_miles"), F.col("trip_secs"))))


# --- filters ---------------------------------------------------------------------------------

def duration_filtered_trips(trips: DataFrame, min_hours: int = DEFAULT_MIN_HOURS,
                            max_hours: int = DEFAULT_MAX_HOURS) -> DataFrame:
    """Trips whose truncated duration in hours lies in ``[min_hours, max_hours]``."""
    hours = T.duration_hours(F.col("pickup_ts"), F.col("dropoff_ts"))
    return trips.where(hours.between(min_hours, max_hours))


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    """Trips whose truncated duration is below zero: drop-off at least an hour before pickup."""
    return trips.where(T.duration_hours(F.col("pickup_ts"), F.col("dropoff_ts")) < 0)


def nonzero_coordinate_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with any coordinate equal to 0 (a missing coordinate was filled with 0)."""
    cond = F.lit(True)
    for c in ("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"):
        cond = cond & (F.col(c) != 0)
    return trips.where(cond)


def moving_trips(trips: DataFrame) -> DataFrame:
    """Trips with non-zero meter distance and non-zero meter seconds (negatives pass)."""
    return trips.where((F.col("distance_miles") != 0) & (F.col("trip_secs") != 0))


def identified_trips(trips: DataFrame) -> DataFrame:
    """Trips with a known licence: not null and not exactly the text ``null``."""
    return trips.where(F.col("license").isNotNull()
                       & (F.col("license") != F.lit(UNKNOWN_LICENSE_TEXT)))


def speed_capped(trips: DataFrame, cap_kmh: float = DEFAULT_SPEED_CAP_KMH) -> DataFrame:
    """Trips with a speed strictly below ``cap_kmh``; null, NaN and infinite speeds drop."""
    speed = F.col("speed_kmh")
    finite = ~F.isnan(speed) & (F.abs(speed) != F.lit(float("inf")))
    return trips.where(speed.isNotNull() & finite & (speed < F.lit(cap_kmh)))
