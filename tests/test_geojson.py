"""GeoJSON tables: parsing, validation, export round trips and collections."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from farelens.functions import geometry as G
from farelens.sources import geojson as GJ

FEATURES = [
    (1, '{"type":"Feature","properties":{"a":1,"nested":{"b":[1,2]}},'
        '"geometry":{"type":"Point","coordinates":[-73.9,40.7]},"id":7}'),
    (2, '{"type":"Feature","properties":null,"geometry":{"type":"Polygon","coordinates":'
        '[[[0,0],[2,0],[2,2],[0,2]]]},"id":"x-2","extra":true}'),
    (3, '{"type":"Feature","properties":{},"geometry":null}'),
    (4, '{"type":"Feature","properties":{},"geometry":{"type":"LineString","coordinates":'
        '[["1","2"],[3,4]]}}'),
    (5, '{"type":"Feature","properties":{"n":1e3},"geometry":{"type":"MultiLineString",'
        '"coordinates":[[[0,0],[1,1]],[[2,2],[3,3],[4,4]]]},"id":7.0}'),
    (6, '{"type":"Feature","properties":{},"geometry":{"type":"Polygon","coordinates":'
        '[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[1,2],[2,2],[2,1],[1,1]]]}}'),
    (7, 'not json'),
    (8, '{"type":"Feature","properties":{},"geometry":{"type":"MultiPoint",'
        '"coordinates":[[1,2],[3,4,5]]}}'),
]


def _parsed(spark):
    df = spark.createDataFrame(FEATURES, "record_id long, body string")
    return GJ.parse_feature_lines(df)


def test_members_and_errors(spark):
    rows = {r.record_id: r for r in _parsed(spark).collect()}
    assert rows[1].id_json == "7" and rows[1].error is None
    assert json.loads(rows[1].properties_json) == {"a": 1, "nested": {"b": [1, 2]}}
    assert rows[2].id_json == '"x-2"' and rows[2].properties_json == "{}"
    assert rows[3].error == "geometry" and rows[3].geometry_type is None
    assert rows[4].error == "geometry"
    assert rows[5].geometry_type == "MultiLineString" and rows[5].has_id
    assert not rows[6].has_id and rows[6].id_json is None
    assert rows[7].error == "json"
    assert rows[8].error is None


def test_geometry_summary_and_area(spark):
    p = _parsed(spark)
    s = {r.record_id: r for r in GJ.geometry_summary(p).collect()}
    assert (s[5].parts, s[5].rings, s[5].vertices) == (2, 2, 5)
    assert (s[6].parts, s[6].rings, s[6].vertices) == (1, 2, 10)
    assert (s[8].parts, s[8].rings, s[8].vertices) == (2, 0, 2)
    assert (s[2].min_x, s[2].max_y) == (0.0, 2.0)
    areas = {r.record_id: r.a for r in p.where("error IS NULL")
             .select("record_id", G.area(F.col("geometry")).alias("a")).collect()}
    assert areas[6] == 15.0 and areas[2] == 4.0 and areas[1] == 0.0 and areas[5] == 0.0


def test_export_is_a_fixed_point(spark):
    p = _parsed(spark).where("error IS NULL")
    out = p.select("record_id", GJ.feature_json(F.col("has_id"), F.col("id"),
                                                 F.col("properties"),
                                                 F.col("geometry")).alias("body"))
    first = {r.record_id: r.body for r in out.collect()}
    again = GJ.parse_feature_lines(out).select(
        "record_id", GJ.feature_json(F.col("has_id"), F.col("id"), F.col("properties"),
                                     F.col("geometry")).alias("body"))
    assert {r.record_id: r.body for r in again.collect()} == first
    assert "id" not in json.loads(first[6])
    assert json.loads(first[1])["id"] == 7
    assert json.loads(first[2])["properties"] == {}
    assert json.loads(first[5])["properties"] == {"n": 1000}


def _flat_xy(coords):
    """All positions of nested coordinates as (x, y) pairs, extra values dropped."""
    if coords and isinstance(coords[0], (int, float)):
        return [(float(coords[0]), float(coords[1]))]
    return [p for c in coords for p in _flat_xy(c)]


def test_geometry_export_round_trip(spark):
    p = _parsed(spark).where("error IS NULL")
    out = p.select("record_id", G.to_geojson(F.col("geometry")).alias("t"))
    texts = {r.record_id: r.t for r in out.collect()}
    src = {k: json.loads(b)["geometry"] for k, b in FEATURES if k in texts}
    for k, t in texts.items():
        got = json.loads(t)
        assert got["type"] == src[k]["type"]
        assert _flat_xy(got["coordinates"]) == _flat_xy(src[k]["coordinates"])
    again = GJ.parse_feature_lines(out.select(
        "record_id", F.concat(F.lit('{"geometry":'), F.col("t"), F.lit("}")).alias("body")))
    second = {r.record_id: r.t for r in again.select(
        "record_id", G.to_geojson(F.col("geometry")).alias("t")).collect()}
    assert second == texts


def test_collections(spark):
    collection = {"type": "FeatureCollection", "features": [
        json.loads(b) for k, b in FEATURES if k in (1, 2, 6)]}
    gc = {"type": "GeometryCollection", "geometries": [
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "LineString", "coordinates": [[0, 0], [1, 1.5]]}]}
    docs = spark.createDataFrame(
        [("a.geojson", json.dumps(collection, indent=2)), ("gc.geojson", json.dumps(gc)),
         ("bad.geojson", '{"type": "FeatureCollection", "features": [')],
        "doc_name string, body string")
    rows = GJ.read_feature_collections(docs).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2]
    assert [r.geometry_type for r in rows] == ["Point", "Polygon", "Polygon"]
    errors = {r.doc_name: r.reason for r in GJ.collection_load_errors(docs).collect()}
    assert set(errors) == {"gc.geojson", "bad.geojson"}
    members = GJ.explode_geometry_collections(docs).orderBy("position").collect()
    assert [(m.position, m.geometry_type, m.vertices) for m in members] == \
        [(0, "Point", 1), (1, "LineString", 2)]
    texts = GJ.explode_geometry_collections(docs).select(
        "doc_name", "position", G.to_geojson(F.col("geometry")).alias("geojson"))
    body = GJ.geometry_collection_json(texts).collect()[0].body
    assert json.loads(body) == {"type": "GeometryCollection", "geometries": [
        {"type": "Point", "coordinates": [1.0, 2.0]},
        {"type": "LineString", "coordinates": [[0.0, 0.0], [1.0, 1.5]]}]}


def test_select_properties_required_mode(spark):
    import pytest
    df = spark.createDataFrame([(1, '{"properties":{"name":"A","cartodb_id":3,'
                                    '"meta":{"source":"s"}}}'),
                                (2, '{"properties":{"cartodb_id":"x"}}')],
                               "record_id long, body string")
    p = GJ.parse_feature_lines(df)
    fields = {"name": "string", "cartodb_id": "int", "meta.source": "string"}
    rows = {r.record_id: r for r in GJ.select_properties(p, fields).collect()}
    assert (rows[1].name, rows[1].cartodb_id, rows[1].meta_source) == ("A", 3, "s")
    assert (rows[2].name, rows[2].cartodb_id, rows[2].meta_source) == (None, None, None)
    with pytest.raises(Exception, match="name"):
        GJ.select_properties(p, fields, required=("name",)).collect()
