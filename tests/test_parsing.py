"""Parsing raw trip text: defaults, malformed values, licences and the quarantine law."""

from __future__ import annotations

import datetime as dt

from conftest import raw_frame, raw_row

from farelens.operators import trips as TR


def _parse_one(spark, **values):
    return TR.parse_trips(raw_frame(spark, [raw_row(**values)])).collect()[0]


def test_well_formed_row(spark):
    r = _parse_one(spark)
    assert r.errors == []
    assert r.pickup_ts == dt.datetime(2019, 1, 5, 10, 0, 0)
    assert r.pickup_hour == 10
    assert r.trip_secs == 600 and r.passengers == 1 and r.distance_miles == 2.0


def test_missing_values_take_defaults_without_error(spark):
    r = _parse_one(spark, pickup_datetime=None, trip_distance="", passenger_count=None,
                   pickup_longitude="")
    assert r.errors == []
    assert r.pickup_ts == dt.datetime(1970, 1, 1)
    assert r.pickup_hour == 0
    assert r.distance_miles == 0.0 and r.passengers == 0 and r.pickup_lon == 0.0


def test_spaces_only_is_malformed(spark):
    r = _parse_one(spark, trip_distance="   ")
    assert r.errors == ["trip_distance"]
    assert r.distance_miles is None


def test_time_forms(spark):
    assert _parse_one(spark, pickup_datetime="2019-1-5 1:2:3").pickup_ts == \
        dt.datetime(2019, 1, 5, 1, 2, 3)
    assert _parse_one(spark, pickup_datetime="2019-01-05 01:02:03.0 junk").pickup_ts == \
        dt.datetime(2019, 1, 5, 1, 2, 3)
    for bad in ("2019-01-05", "2019-02-30 00:00:00", "2019-01-01 25:00:00", "abc",
                " 2019-01-05 01:02:03"):
        assert _parse_one(spark, pickup_datetime=bad).errors == ["pickup_datetime"], bad


def test_spring_gap_time_stays_as_written(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = _parse_one(spark, pickup_datetime="2019-03-10 02:30:00",
                       dropoff_datetime="2019-03-10 03:10:00")
        assert r.pickup_ts == dt.datetime(2019, 3, 10, 2, 30)
        assert r.pickup_hour == 2
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_number_grammar(spark):
    good_doubles = {".70": 0.7, "1e3": 1000.0, "-1.5": -1.5, " 2.5 ": 2.5, "1.": 1.0}
    for text, value in good_doubles.items():
        r = _parse_one(spark, trip_distance=text)
        assert r.errors == [] and r.distance_miles == value, text
    r = _parse_one(spark, trip_distance="NaN")
    assert r.errors == [] and r.distance_miles != r.distance_miles
    assert _parse_one(spark, trip_distance="Infinity").distance_miles == float("inf")
    for bad in ("1,20", "abc", "1d", "nan", "0x10"):
        assert _parse_one(spark, trip_distance=bad).errors == ["trip_distance"], bad
    assert _parse_one(spark, passenger_count=" 2").passengers == 2
    for bad in ("4.0", "two", "382.0"):
        assert _parse_one(spark, passenger_count=bad).errors == ["passenger_count"], bad
    assert _parse_one(spark, trip_time_in_secs="-45").trip_secs == -45


def test_errors_listed_in_file_order(spark):
    r = _parse_one(spark, dropoff_latitude="x", pickup_datetime="x", trip_distance="x")
    assert r.errors == ["pickup_datetime", "trip_distance", "dropoff_latitude"]


def test_licences_in_valid_trips(spark):
    rows = [raw_row(hack_license=v) for v in (None, "null", "", "  ", "L2")]
    valid = TR.valid_trips(TR.parse_trips(raw_frame(spark, rows)))
    assert sorted(valid.select("license").collect(), key=str) == sorted(
        [(None,), ("null",), ("  ",), ("L2",)], key=str)


def test_quarantine_law_with_repeats(spark):
    # made-up rows for the test: repeats and malformed values
    rows = [raw_row(), raw_row(), raw_row(trip_distance="abc"), raw_row(trip_distance="abc"),
            raw_row(hack_license="")]
    raw = raw_frame(spark, rows)
    parsed_ok = TR.parse_trips(raw).where("size(errors) = 0").count()
    assert parsed_ok + TR.quarantine_trips(raw).count() == len(rows)
    assert TR.quarantine_trips(raw).count() == 2
    rejected = TR.rejected_trips(raw).collect()
    assert len(rejected) == 3
    assert TR.valid_trips(TR.parse_trips(raw)).count() + len(rejected) == len(rows)
    counts = {r.parsed: r.rows for r in TR.parse_outcome_counts(raw).collect()}
    assert counts == {True: 3, False: 2}
