"""Geometry values as Spark structs, and native expressions over them.

A geometry is ``struct<type, srid, parts>`` where ``parts`` nests part -> ring or path ->
vertex ``struct<x, y>``. A point is one part holding one path of one vertex; a MultiPoint has one
part per point; in a polygon part the first ring is the shell and the others are holes. x is
longitude and y is latitude; coordinates are never reprojected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

DEFAULT_SRID = 4326

VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
PARTS = ArrayType(ArrayType(ArrayType(VERTEX)))
GEOMETRY = StructType([
    StructField("type", StringType()),
    StructField("srid", IntegerType()),
    StructField("parts", PARTS),
])

# Nesting depth of GeoJSON ``coordinates`` for each geometry type.
COORDINATE_DEPTH = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
POINT_TYPES = ("Point", "MultiPoint")
LINE_TYPES = ("LineString", "MultiLineString")
AREA_TYPES = ("Polygon", "MultiPolygon")

# Leaf types that ``schema_of_variant`` reports for JSON numbers.
_NUMBER_LEAF = r"(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"


def _vertex(position: Column) -> Column:
    return F.struct(F.get(position, 0).alias("x"), F.get(position, 1).alias("y"))


def _coords(coords: Column, depth: int) -> Column:
    return F.try_variant_get(coords, "$", "array<" * depth + "double" + ">" * depth)


def _shape_check(gtype: Column, coords: Column) -> Column:
    schema = F.schema_of_variant(coords)
    shape_ok = F.lit(False)
    for name, depth in COORDINATE_DEPTH.items():
        regex = "^" + "ARRAY<" * depth + _NUMBER_LEAF + ">" * depth + "$"
        shape_ok = F.when(gtype == name, schema.rlike(regex)).otherwise(shape_ok)
    return shape_ok


def _parts(gtype: Column, coords: Column) -> Column:
    c1, c2, c3, c4 = (_coords(coords, d) for d in (1, 2, 3, 4))
    return (
        F.when(gtype == "Point", F.array(F.array(F.array(_vertex(c1)))))
        .when(gtype == "MultiPoint", F.transform(c2, lambda p: F.array(F.array(_vertex(p)))))
        .when(gtype == "LineString", F.array(F.array(F.transform(c2, _vertex))))
        .when(gtype == "MultiLineString",
              F.transform(c3, lambda path: F.array(F.transform(path, _vertex))))
        .when(gtype == "Polygon",
              F.array(F.transform(c3, lambda ring: F.transform(ring, _vertex))))
        .when(gtype == "MultiPolygon",
              F.transform(c4, lambda poly: F.transform(
                  poly, lambda ring: F.transform(ring, _vertex))))
    )


def _complete(parts: Column) -> Column:
    return F.forall(all_vertices(parts), lambda v: v["x"].isNotNull() & v["y"].isNotNull())


def geometry_from_variant(geometry: Column, srid: int = DEFAULT_SRID) -> tuple[Column, Column]:
    """Parse a GeoJSON geometry held as a variant.

    Returns ``(geometry_struct, ok)``. ``ok`` is false when the member is absent or null, the
    type is unknown, or the coordinates are not nested number arrays of the depth the type
    needs (numbers written as text are refused). Unclosed rings are kept as written.
    ``with_geometry`` computes the same columns in stages, evaluating each step once.
    """
    gtype = F.try_variant_get(geometry, "$.type", "string")
    coords = F.variant_get(geometry, "$.coordinates", "variant")
    parts = _parts(gtype, coords)
    ok = F.coalesce(_shape_check(gtype, coords) & _complete(parts), F.lit(False))
    value = F.when(ok, F.struct(gtype.alias("type"), F.lit(srid).alias("srid"),
                                parts.alias("parts")))
    return value, ok


def with_geometry(df, geometry: str, out: str = "geometry", ok_col: str = "geometry_ok",
                  srid: int = DEFAULT_SRID):
    """Add the parsed geometry struct ``out`` and its validity ``ok_col`` from variant column
    ``geometry``, one projection per step so that no step is evaluated twice."""
    staged = df.withColumn("_gtype", F.try_variant_get(F.col(geometry), "$.type", "string")) \
        .withColumn("_coords", F.variant_get(F.col(geometry), "$.coordinates", "variant"))
    staged = staged.withColumn("_shape_ok", _shape_check(F.col("_gtype"), F.col("_coords"))) \
        .withColumn("_parts", F.when(F.col("_shape_ok"),
                                     _parts(F.col("_gtype"), F.col("_coords"))))
    ok = F.coalesce(F.col("_shape_ok") & _complete(F.col("_parts")), F.lit(False))
    staged = staged.withColumn(ok_col, ok)
    value = F.when(F.col(ok_col), F.struct(F.col("_gtype").alias("type"),
                                           F.lit(srid).alias("srid"),
                                           F.col("_parts").alias("parts")))
    return staged.withColumn(out, value).drop("_gtype", "_coords", "_shape_ok", "_parts")


def all_vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def vertex_count(geom: Column) -> Column:
    return F.size(all_vertices(geom["parts"])).cast("bigint")


def part_count(geom: Column) -> Column:
    return F.size(geom["parts"])


def ring_count(geom: Column) -> Column:
    """Rings of polygons or paths of lines over all parts; 0 for points."""
    total = F.aggregate(geom["parts"], F.lit(0), lambda acc, p: acc + F.size(p))
    return F.when(geom["type"].isin(*POINT_TYPES), F.lit(0)).otherwise(total)


def extent(geom: Column) -> dict[str, Column]:
    verts = all_vertices(geom["parts"])
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys),
            "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def signed_ring_area(ring: Column) -> Column:
    """Shoelace area of one ring, positive if it runs counter-clockwise.

    An unclosed ring is closed implicitly. Coordinates are taken relative to the first vertex to keep precision far from the origin.
    """
    n = F.size(ring)
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]

    def term(acc, i):
        a = F.get(ring, i)
        b = F.get(ring, (i + 1) % n)
        return acc + ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n >= 3, twice / 2.0).otherwise(F.lit(0.0))


def area(geom: Column) -> Column:
    """Planar area in square coordinate units: shells minus holes, parts added.

    Ring direction does not matter; points and lines have area 0.
    """
    def part_area(part):
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))),
                            F.lit(0.0), lambda acc, r: acc + F.abs(signed_ring_area(r)))
        return F.when(F.size(part) > 0, F.abs(signed_ring_area(F.get(part, 0))) - holes).otherwise(0.0)

    total = F.aggregate(geom["parts"], F.lit(0.0), lambda acc, p: acc + part_area(p))
    return F.when(geom["type"].isin(*AREA_TYPES), total).otherwise(F.lit(0.0))


def make_point(x: Column, y: Column, srid: int = DEFAULT_SRID) -> Column:
    """Point geometry from longitude and latitude columns."""
    vertex = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    return F.struct(F.lit("Point").alias("type"), F.lit(srid).alias("srid"),
                    F.array(F.array(F.array(vertex))).alias("parts"))


def _xy(v: Column) -> Column:
    return F.array(v["x"], v["y"])


def _path(path: Column) -> Column:
    return F.transform(path, _xy)


def to_geojson(geom: Column) -> Column:
    """GeoJSON geometry text with the same type and coordinates in the same order."""
    parts = geom["parts"]

    def doc(name: str, coords: Column) -> Column:
        return F.to_json(F.struct(F.lit(name).alias("type"), coords.alias("coordinates")))

    first_part = F.get(parts, 0)
    return (
        F.when(geom["type"] == "Point", doc("Point", _xy(F.get(F.get(first_part, 0), 0))))
        .when(geom["type"] == "MultiPoint",
              doc("MultiPoint", F.transform(parts, lambda p: _xy(F.get(F.get(p, 0), 0)))))
        .when(geom["type"] == "LineString", doc("LineString", _path(F.get(first_part, 0))))
        .when(geom["type"] == "MultiLineString",
              doc("MultiLineString", F.transform(parts, lambda p: _path(F.get(p, 0)))))
        .when(geom["type"] == "Polygon",
              doc("Polygon", F.transform(first_part, _path)))
        .when(geom["type"] == "MultiPolygon",
              doc("MultiPolygon",
                  F.transform(parts, lambda p: F.transform(p, _path))))
    )


def point_geojson(x: Column, y: Column) -> Column:
    return F.to_json(F.struct(F.lit("Point").alias("type"), F.array(x, y).alias("coordinates")))
