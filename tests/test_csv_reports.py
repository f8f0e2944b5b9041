"""Loading CSV text, the reports made from it, and further trip reports, against plain Python."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from farelens.plans import csv_jobs, ingest_jobs, trip_jobs, zone_jobs
from farelens.sources.csv_text import read_trip_csv_files


def test_csv_lines_are_loaded_or_set_aside(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = ingest_jobs.read_trips_csv(spark, folder)
    loaded = csv_jobs.load_trip_csv_files(spark, folder)
    out = loaded.inputFiles()[0].rsplit("/lines/", 1)[0]
    counts = spark.read.parquet(f"{out}/counts").first()
    assert counts.read == lines.count() == counts.loaded + counts.quarantined
    assert loaded.count() == counts.loaded and counts.quarantined > 0
    aside = spark.read.parquet(f"{out}/lines").where("rejected = 'true'")
    assert aside.where("raw.medallion is null or size(errors) = 0").count() == 0


def test_reports_from_csv_agree_with_its_trips(spark, small_dir):
    trips = csv_jobs.load_trip_csv_files(spark, small_dir).collect()
    days, passengers = defaultdict(set), Counter()
    for t in trips:
        if t.license not in (None, "null"):
            days[t.license].add(t.pickup_ts.date())
            passengers[t.license] += t.passengers
    report = csv_jobs.trip_reports_from_csv(spark, small_dir).collect()
    loads = {r.subject: (r.value, r.basis) for r in report if r.report == "driver_load"}
    assert loads == {who: (passengers[who] / len(d), len(d)) for who, d in days.items()}
    hours = [r for r in report if r.report == "peak_hour"]
    assert hours and all(0 <= r.value < 24 for r in hours)
    assert {r.subject for r in report if r.report == "speed"} <= {r.subject for r in hours}


def test_heatmap_adds_up_to_the_located_pickups(spark, small_dir):
    cells = zone_jobs.trip_heatmap(spark, small_dir).collect()
    pickups = sum(r.trips for r in cells if r.trip_end == "pickup")
    assert pickups == zone_jobs.located_pickups(spark, small_dir).count()
    for r in cells[:50]:
        x, y = json.loads(r.feature)["geometry"]["coordinates"]
        assert (math.floor(x * 1000), math.floor(y * 1000)) == (r.cell_x, r.cell_y)


def test_balance_counts_every_trip_once_at_each_end(spark, small_dir):
    areas = zone_jobs.trip_balance_by_area(spark, small_dir).collect()
    trips = trip_jobs.valid_trips(spark, small_dir).count()
    assert sum(r.pickups for r in areas) == sum(r.dropoffs for r in areas) == trips
    assert {"NA", "3"} <= {r.area for r in areas}


def test_trips_outside_service_areas_by_ray_casting(spark, small_dir):
    body = spark.read.parquet(f"{small_dir}/boundary_docs.parquet").where(
        "doc_name = 'service_areas.geojson'").first().body
    members = json.loads(body)["geometries"]
    polygons = [m["coordinates"] for m in members if m["type"] == "Polygon"]
    polygons += [p for m in members if m["type"] == "MultiPolygon" for p in m["coordinates"]]

    def inside(x, y, rings):
        odd = False
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                odd ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        return odd

    points = trip_jobs.valid_trips(spark, small_dir).select("pickup_lon", "pickup_lat").collect()
    want = sum(not any(inside(x, y, p) for p in polygons) for x, y in points)
    assert zone_jobs.trips_outside_service_areas(spark, small_dir).count() == want < len(points)


@pytest.mark.parametrize("columns", [["medallion", "dropoff_latitude"],
                                     ["dropoff_latitude", "other", "medallion"]])
def test_csv_files_may_order_their_columns_differently(spark, tmp_path, columns):
    (tmp_path / "a.csv").write_text("medallion,dropoff_latitude\nM1,40.5\n")
    values = {"medallion": "M2", "dropoff_latitude": "40.6", "other": "x"}
    (tmp_path / "b.csv").write_text(
        ",".join(columns) + "\n" + ",".join(values[c] for c in columns) + "\n")
    rows = read_trip_csv_files(spark, str(tmp_path)).collect()
    assert {(r.src_file, r.medallion, r.dropoff_latitude) for r in rows} == {
        ("a.csv", "M1", "40.5"), ("b.csv", "M2", "40.6")}
