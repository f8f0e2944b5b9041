"""Laws of jobs whose result is stated as a property rather than by SQL."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from farelens.plans import ( trip_jobs, zone_jobs)
from farelens.sources import geojson as GJ


def test_zone_collection_export_preserves_features(spark, small_dir):
    out = {r.doc_name: r for r in zone_jobs.export_zone_collection(spark, small_dir).collect()}
    docs = {r.doc_name: json.loads(r.body) for r in spark.read.parquet(
        f"{small_dir}/boundary_docs.parquet").collect() if r.doc_name in out}
    for name, row in out.items():
        got = json.loads(row.body)["features"]
        want = docs[name]["features"]
        assert row.features_out == len(want) == len(got)
        for g, w in zip(got, want):
            assert ("id" in g) == ("id" in w)
            if "id" in w:
                assert g["id"] == w["id"]
            assert g["properties"] == (w.get("properties") or {})
            assert g["geometry"] == w["geometry"]
    texts = spark.createDataFrame([(n, r.body) for n, r in out.items()],
                                  "doc_name string, body string")
    feats = GJ.parse_feature_documents(texts).select(
        "doc_name", "position", GJ.feature_json(F.col("has_id"), F.col("id"),
                                                F.col("properties"),
                                                F.col("geometry")).alias("feature_json"))
    again = {r.doc_name: r.body for r in GJ.feature_collection_json(feats).collect()}
    assert again == {n: r.body for n, r in out.items()}


def test_quantiles_are_occurring_values_within_rank_error(spark, small_dir):
    speeds = sorted(r.speed_kmh for r in
                    zone_jobs.speed_capped_trips(spark, small_dir).collect())
    n = len(speeds)
    m = zone_jobs.median_speed(spark, small_dir).collect()[0]
    assert m.trips == n and m.median_speed_kmh in speeds
    lo = speeds.index(m.median_speed_kmh)
    hi = n - 1 - speeds[::-1].index(m.median_speed_kmh)
    assert lo - 0.001 * n - 1 <= n / 2 <= hi + 0.001 * n + 1
    for r in zone_jobs.speed_percentiles_by_zone(spark, small_dir).collect():
        assert r.p25 <= r.p50 <= r.p75


def test_speed_by_hour_weights_to_the_zone_report(spark, small_dir):
    report = {r.zone: r for r in zone_jobs.speed_by_zone_report(spark, small_dir).collect()}
    sums: dict[str, list[float]] = {}
    for r in zone_jobs.speed_by_zone_hour(spark, small_dir).collect():
        s = sums.setdefault(r.zone, [0.0, 0])
        s[0] += r.avg_speed_kmh * r.trips
        s[1] += r.trips
    assert set(sums) == set(report)
    for z, (total, trips) in sums.items():
        assert trips == report[z].trips
        assert abs(total / trips - report[z].avg_speed_kmh) < 1e-9


def test_distinct_driver_estimate(spark, small_dir):
    exact = trip_jobs.distinct_drivers(spark, small_dir).collect()[0].drivers
    est = trip_jobs.approx_distinct_drivers(spark, small_dir).collect()[0]
    assert abs(est.drivers_estimate - exact) <= 0.05 * exact
    assert est.rows == trip_jobs.valid_trips(spark, small_dir).count()


def test_neighbourhood_areas_tile_the_box(spark, small_dir):
    areas = zone_jobs.zone_areas(spark, small_dir).where(
        "doc_name = 'zones_neighborhood.geojson'").agg(F.sum("area")).collect()[0][0]
    assert abs(areas - 0.32 * 0.30) < 1e-9


def test_merge_matches_latest_file_per_key(spark, small_dir):
    from farelens.plans import ingest_jobs
    merged = ingest_jobs.merge_trip_batch(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    key = ["medallion", "hack_license", "pickup_datetime"]
    want = {tuple(r[:3]): (r.latest, r.versions) for r in raw.groupBy(*key).agg(
        F.max("src_file").alias("latest"), F.count(F.lit(1)).alias("versions")).collect()}
    got = {tuple(r[:3]): (r.src_file, r.versions) for r in merged.collect()}
    assert got == want


def test_incremental_ingest_equals_one_shot(spark, small_dir):
    from farelens.plans import ingest_jobs

    def rows(df):
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                       for r in df.collect()), key=str)

    once = rows(ingest_jobs.ingest_trip_files(spark, small_dir))
    assert once == rows(ingest_jobs.ingest_trip_files_incremental(spark, small_dir))
    assert once == rows(trip_jobs.valid_trips(spark, small_dir))


def test_trip_points_read_back(spark, small_dir):
    for r in trip_jobs.trip_points(spark, small_dir).limit(500).collect():
        if r.pickup_x != r.pickup_x or abs(r.pickup_x) == float("inf"):
            continue
        assert json.loads(r.pickup_geojson) == {"type": "Point",
                                                "coordinates": [r.pickup_x, r.pickup_y]}
        assert r.srid == 4326


def test_csv_lines_row_count(spark, small_dir):
    from farelens.plans import ingest_jobs
    lines = spark.read.parquet(f"{small_dir}/trip_csv_lines.parquet")
    data = lines.where("line_no > 1").where(
        F.trim(F.regexp_replace("line", "\\r$", "")) != "").count()
    assert ingest_jobs.read_trips_csv(spark, small_dir).count() == data
