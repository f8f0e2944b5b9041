"""Strict text parsers for raw trip values.

Each parser returns a pair ``(value, malformed)`` of Columns. A null or empty text is *missing*:
it takes the default value and is not malformed. Any other text that does not follow the
grammar is malformed and its value is null. All work stays in JVM expressions (one regular
expression test and one cast per value).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-time prefix: year-month-day hour:minute:second, one or two digits per field after the
# year; anything after the seconds is ignored.
TIMESTAMP_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
# Decimal number: optional sign, digits with an optional point, optional exponent, or the exact
# words NaN and Infinity; spaces around are allowed.
DOUBLE_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"
# Whole number: optional sign and digits; spaces around are allowed.
LONG_TEXT = r"^\s*[+-]?[0-9]+\s*$"

EPOCH = _dt.datetime(1970, 1, 1)


def _missing(raw: Column) -> Column:
    return raw.isNull() | (raw == F.lit(""))


def parse_timestamp(raw: Column) -> tuple[Column, Column]:
    """Wall-clock ``timestamp_ntz`` from ``yyyy-M-d H:m:s`` text; a missing value is the epoch.

    No time zone is applied, so a time inside a daylight-saving gap stays as written.
    Impossible calendar values (day 30 of February, hour 25) are malformed.
    """
    prefix = F.regexp_extract(raw, TIMESTAMP_PREFIX, 1)
    parsed = prefix.try_cast("timestamp_ntz")
    value = F.when(_missing(raw), F.lit(EPOCH).cast("timestamp_ntz")).otherwise(parsed)
    malformed = ~_missing(raw) & parsed.isNull()
    return value, malformed


def parse_double(raw: Column) -> tuple[Column, Column]:
    """Double from decimal text (``.70``, ``1e3``, ``NaN``); a missing value is 0.0."""
    ok = raw.rlike(DOUBLE_TEXT)
    value = (F.when(_missing(raw), F.lit(0.0))
             .when(ok, F.trim(raw).try_cast("double")))
    malformed = ~_missing(raw) & (~ok | value.isNull())
    return value, malformed


def parse_long(raw: Column) -> tuple[Column, Column]:
    """Whole number from integer text (`` 2`` is fine, ``4.0`` is not); a missing value is 0."""
    ok = raw.rlike(LONG_TEXT)
    value = (F.when(_missing(raw), F.lit(0).cast("bigint"))
             .when(ok, F.trim(raw).try_cast("bigint")))
    malformed = ~_missing(raw) & (~ok | value.isNull())
    return value, malformed
