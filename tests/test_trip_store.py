"""The trip store against a fresh load of the same files."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import raw_frame, raw_row
from farelens.operators import trips as TR
from farelens.operators.trip_store import StaleTripStore, TripStore


def rows_of(df) -> Counter:
    return Counter(map(str, df.collect()))


def test_refresh_follows_the_files(spark, tmp_path):
    first = [raw_row(src_file="a", medallion=m) for m in "112"] + [
        raw_row(src_file="b"), raw_row(src_file="b", trip_distance="junk"), raw_row(src_file="b", hack_license=""),
        raw_row(src_file="c", vendor_id=None, rate_code="1"), raw_row(src_file="d")]
    later = [*reversed(first[:3]), raw_row(src_file="b"), raw_row(src_file="b", hack_license=""),
             raw_row(src_file="c", vendor_id="1", rate_code=None), raw_row(src_file="e", passenger_count="two")]
    store = TripStore(spark, str(tmp_path / "store"))
    assert store.files().count() == 0
    added = {tuple(row) for row in store.refresh(raw_frame(spark, first)).collect()}
    assert added == {("a", "added", 3, 0), ("b", "added", 1, 2), ("c", "added", 1, 0), ("d", "added", 1, 0)}

    raw = raw_frame(spark, later)
    with pytest.raises(StaleTripStore):
        store.current_trips(raw)
    changed = {tuple(row) for row in store.refresh(raw).collect()}
    assert changed == {("a", "unchanged", 3, 0), ("b", "replaced", 1, 1), ("c", "replaced", 1, 0),
                       ("d", "removed", 0, 0), ("e", "added", 0, 1)}
    assert rows_of(store.current_trips(raw)) == rows_of(TR.valid_trips(TR.parse_trips(raw)))
    rejected = TR.rejected_trips(raw)
    assert rows_of(store.quarantine().select(*rejected.columns)) == rows_of(rejected)

    again = {(row.src_file, row.change) for row in store.refresh(raw).collect()}
    assert again == {(name, "unchanged") for name in "abce"}
    assert store.files().select("load").distinct().count() == 2  # the unchanged file kept its first load
    plan = store.trips()._jdf.queryExecution().executedPlan().toString()
    assert "try_to_timestamp" not in plan and "regexp" not in plan.lower()
