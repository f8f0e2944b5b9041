"""GeoJSON documents as tables.

* FeatureCollection documents (one per row, any size) split into one row per feature with its
  0-based position, so file order is kept.
* One-per-line Feature documents parse into id, properties and geometry, flagging bad features
  instead of failing the load.
* GeometryCollection documents split into one row per member geometry.
* The reverse direction writes geometries, features and collections back out as GeoJSON text.

JSON is parsed once per row into a variant; members are read from it with native expressions.
Dynamic values (ids, properties) keep their JSON type and are written back as canonical JSON
text: parsing and writing that text again gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import geometry as G

GEOMETRY_ERROR = "geometry"
JSON_ERROR = "json"


class GeoJsonLoadError(ValueError):
    """A document could not be loaded in strict mode."""


def canonical_json(value: Column) -> Column:
    """Canonical JSON text of a variant: number spelling settles after one re-parse."""
    return F.to_json(F.parse_json(F.to_json(value)))


def canonical_json_doubles(value: Column, fallback: Column) -> Column:
    """Canonical text of a parsed JSON value, for comparing documents as JSON values.

    Keys are sorted and numbers normalised (``7.0``, ``7`` and ``7e0`` give the same text); an
    unparsable document falls back to its raw text.
    """
    return F.coalesce(canonical_json(value), fallback)


def _member(doc: Column, path: str) -> Column:
    return F.variant_get(doc, path, "variant")


def feature_members(feature: Column, srid: int = G.DEFAULT_SRID) -> dict[str, Column]:
    """Columns of one Feature held as a variant.

    ``has_id`` tells whether an ``id`` member exists; ``id`` keeps its JSON value. Null or absent
    properties become ``{}``. ``error`` is null for a good feature and ``geometry`` when the
    geometry is absent, null or not well formed. The ``type`` member is not checked.
    """
    fid = _member(feature, "$.id")
    props = _member(feature, "$.properties")
    props = F.when(props.isNull() | F.is_variant_null(props), F.parse_json(F.lit("{}"))) \
        .otherwise(props)
    gvar = _member(feature, "$.geometry")
    geom, ok = G.geometry_from_variant(gvar, srid)
    has_geometry = gvar.isNotNull() & ~F.coalesce(F.is_variant_null(gvar), F.lit(True))
    error = (F.when(feature.isNull(), F.lit(JSON_ERROR))
             .when(~ok, F.lit(GEOMETRY_ERROR)))
    return {
        "has_id": fid.isNotNull(),
        "id": fid,
        "id_json": F.when(fid.isNotNull(), F.to_json(fid)),
        "properties": props,
        "properties_json": canonical_json(props),
        "has_geometry": F.coalesce(has_geometry, F.lit(False)),
        "geometry_type_raw": F.try_variant_get(gvar, "$.type", "string"),
        "geometry": geom,
        "geometry_json": F.when(ok, F.to_json(gvar)),
        "geometry_type": F.when(ok, geom["type"]),
        "error": error,
    }


_PARSED_MEMBERS = ["has_id", "id", "id_json", "properties", "properties_json", "geometry",
                   "geometry_json", "geometry_type", "error"]


def _parse_members(df: DataFrame, feature: str, keep: list[str]) -> DataFrame:
    """``keep`` plus the parsed members of the Feature variant column ``feature``.

    The geometry is parsed in stages (``geometry.with_geometry``), each step once. The members
    then come out of a one-row ``inline`` generator, so a later filter on them
    (``error IS NULL``) stays above the parse instead of being pushed below it and parsing the
    document twice.
    """
    f = F.col(feature)
    staged = G.with_geometry(df.withColumn("_g", F.variant_get(f, "$.geometry", "variant")),
                             "_g", out="_geom", ok_col="_ok")
    fid = F.variant_get(f, "$.id", "variant")
    props = F.variant_get(f, "$.properties", "variant")
    props = F.when(props.isNull() | F.is_variant_null(props), F.parse_json(F.lit("{}"))) \
        .otherwise(props)
    members = {
        "has_id": fid.isNotNull(),
        "id": fid,
        "id_json": F.when(fid.isNotNull(), F.to_json(fid)),
        "properties": props,
        "properties_json": canonical_json(props),
        "geometry": F.col("_geom"),
        "geometry_json": F.when(F.col("_ok"), F.to_json(F.col("_g"))),
        "geometry_type": F.when(F.col("_ok"), F.col("_geom")["type"]),
        "error": F.when(f.isNull(), F.lit(JSON_ERROR))
                  .when(~F.col("_ok"), F.lit(GEOMETRY_ERROR)),
    }
    return staged.select(*keep, F.inline(F.array(F.struct(
        *[members[k].alias(k) for k in _PARSED_MEMBERS]))))


def select_properties(df: DataFrame, fields: dict[str, str], properties: str = "properties",
                      required: tuple[str, ...] = ()) -> DataFrame:
    """Add typed columns read from a feature's properties (a variant column).

    ``fields`` maps a dotted property path (``meta.source``) to a Spark SQL type. A missing or
    null member, or one that cannot be read as the type, gives null; a path listed in
    ``required`` instead fails the query with a message naming the property.
    """
    out = df
    for path, sql_type in fields.items():
        json_path = "$" + "".join(f"['{part}']" for part in path.split("."))
        value = F.try_variant_get(F.col(properties), json_path, sql_type)
        if path in required:
            value = F.when(value.isNotNull(), value).otherwise(F.raise_error(F.lit(
                f"feature property '{path}' is missing or not of type {sql_type}"))
                .cast(sql_type))
        out = out.withColumn(path.replace(".", "_"), value)
    return out


# --- FeatureCollection documents --------------------------------------------------------------

def _documents(docs: DataFrame, body: str = "body") -> DataFrame:
    return docs.withColumn("_doc", F.try_parse_json(F.col(body)))


def load_error(doc: Column) -> Column:
    """Why a parsed document (a variant) is not a readable FeatureCollection, else null."""
    return (F.when(doc.isNull(), F.lit("not valid JSON"))
            .when(F.try_variant_get(doc, "$.features", "array<variant>").isNull(),
                  F.lit("no features array")))


def collection_load_errors(docs: DataFrame, name: str = "doc_name",
                           body: str = "body") -> DataFrame:
    """Documents that are not readable FeatureCollections, with the reason."""
    d = _documents(docs, body)
    return d.select(F.col(name).alias("doc_name"), load_error(F.col("_doc")).alias("reason")) \
        .where(F.col("reason").isNotNull())


def feature_rows(docs: DataFrame, name: str = "doc_name", body: str = "body",
                 strict: bool = False) -> DataFrame:
    """One row per element of each document's ``features`` array: doc_name, position, feature.

    Unreadable documents give no rows; in strict mode they fail the load, naming them.
    """
    if strict:
        bad = collection_load_errors(docs, name, body).collect()
        if bad:
            listed = ", ".join(f"{r.doc_name} ({r.reason})" for r in bad)
            raise GeoJsonLoadError(f"unreadable feature collections: {listed}")
    d = _documents(docs, body)
    features = F.try_variant_get(F.col("_doc"), "$.features", "array<variant>")
    return d.select(F.col(name).alias("doc_name"),
                    F.posexplode(features).alias("position", "feature"))


def read_feature_collections(docs: DataFrame, strict: bool = False) -> DataFrame:
    """Features of every FeatureCollection document, in file order."""
    rows = feature_rows(docs, strict=strict)
    m = feature_members(F.col("feature"))
    props = F.variant_get(F.col("feature"), "$.properties", "variant")
    props_json = F.when(props.isNotNull() & ~F.is_variant_null(props), canonical_json(props))
    return rows.select(
        "doc_name", F.col("position").cast("int").alias("position"),
        m["has_geometry"].alias("has_geometry"),
        F.when(m["has_geometry"], m["geometry_type_raw"]).alias("geometry_type"),
        props_json.alias("properties_json"),
    )


def parse_feature_documents(docs: DataFrame, doc_names: list[str] | None = None,
                            strict: bool = False) -> DataFrame:
    """Features of the named collection documents with parsed members.

    Columns: doc_name, position, has_id, id, id_json, properties (variant), properties_json,
    geometry (struct), geometry_json (the geometry as canonical JSON text), geometry_type,
    error.
    """
    if doc_names is not None:
        docs = docs.where(F.col("doc_name").isin(*doc_names))
    rows = feature_rows(docs, strict=strict) \
        .withColumn("position", F.col("position").cast("int"))
    return _parse_members(rows, "feature", ["doc_name", "position"])


# --- one Feature per line -----------------------------------------------------------------------

def parse_feature_lines(records: DataFrame, body: str = "body") -> DataFrame:
    """Parse one Feature document per row, keeping the other input columns.

    Adds has_id, id, id_json, properties, properties_json, geometry, geometry_json,
    geometry_type and error (null, ``geometry`` or ``json`` for a body that is not JSON).
    """
    keep = [c for c in records.columns if c != body]
    parsed = records.select(*keep, F.try_parse_json(F.col(body)).alias("_feature"))
    return _parse_members(parsed, "_feature", keep)


def geometry_summary(parsed: DataFrame, key: str = "record_id") -> DataFrame:
    """Type, SRID, part, ring and vertex counts and extent of each good geometry."""
    g = F.col("geometry")
    ext = G.extent(g)
    return parsed.where(F.col("error").isNull()).select(
        key, g["type"].alias("geometry_type"), g["srid"].alias("srid"),
        G.part_count(g).alias("parts"), G.ring_count(g).alias("rings"),
        G.vertex_count(g).alias("vertices"),
        ext["min_x"].alias("min_x"), ext["min_y"].alias("min_y"),
        ext["max_x"].alias("max_x"), ext["max_y"].alias("max_y"),
    )


# --- GeometryCollection documents --------------------------------------------------------------

def explode_geometry_collections(docs: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """One row per member of each document's ``geometries`` array, with its position.

    Columns: doc_name, position, member (variant), geometry (struct, null if malformed),
    geometry_type (as written), vertices (positions as written).
    """
    d = _documents(docs)
    members = F.try_variant_get(F.col("_doc"), "$.geometries", "array<variant>")
    rows = d.select("doc_name", F.posexplode(members).alias("position", "member"))
    geom, ok = G.geometry_from_variant(F.col("member"), srid)
    return rows.select(
        "doc_name", F.col("position").cast("int").alias("position"), "member",
        geom.alias("geometry"),
        F.try_variant_get(F.col("member"), "$.type", "string").alias("geometry_type"),
        F.when(ok, G.vertex_count(geom)).alias("vertices"),
    )


def collection_members(docs: DataFrame, doc_name: str) -> DataFrame:
    """The members of one GeometryCollection; fails if it is absent or has no geometries."""
    one = docs.where(F.col("doc_name") == doc_name)
    members = F.try_variant_get(F.try_parse_json("body"), "$.geometries", "array<variant>")
    found = one.select(members.isNotNull().alias("readable")).collect()
    if not found or not found[0].readable:
        problem = "no geometries array" if found else "no such document"
        raise GeoJsonLoadError(f"{doc_name}: {problem}")
    return explode_geometry_collections(one)


# --- writing GeoJSON ------------------------------------------------------------------------------

def feature_json(has_id: Column, fid: Column, properties: Column, geometry: Column) -> Column:
    """One-line Feature text; the ``id`` member appears only when ``has_id``."""
    id_part = F.when(has_id, F.concat(F.lit('"id":'), F.coalesce(F.to_json(fid), F.lit("null")),
                                      F.lit(","))).otherwise(F.lit(""))
    return F.concat(F.lit('{"type":"Feature",'), id_part,
                    F.lit('"properties":'), canonical_json(properties),
                    F.lit(',"geometry":'), G.to_geojson(geometry), F.lit("}"))


def _ordered_concat(df: DataFrame, group: str, order: str, text: str) -> DataFrame:
    """Comma-join ``text`` per ``group`` in ``order``; one row per group."""
    return (df.groupBy(group)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"),
                                                      F.col(text).alias("t")))).alias("_items"),
                 F.count(F.lit(1)).cast("int").alias("_n"))
            .select(group, "_n",
                    F.array_join(F.transform("_items", lambda s: s["t"]), ",").alias("_joined")))


def feature_collection_json(features: DataFrame, group: str = "doc_name",
                            order: str = "position", text: str = "feature_json") -> DataFrame:
    """One FeatureCollection text per group, features in ``order``.

    A collection is one row, so its size is bounded by the document it came from.
    """
    agg = _ordered_concat(features, group, order, text)
    return agg.select(group, F.col("_n").alias("features_out"),
                      F.concat(F.lit('{"type":"FeatureCollection","features":['),
                               F.col("_joined"), F.lit("]}")).alias("body"))


def geometry_collection_json(members: DataFrame, group: str = "doc_name",
                             order: str = "position", text: str = "geojson") -> DataFrame:
    """One GeometryCollection text per group, members in ``order``."""
    agg = _ordered_concat(members, group, order, text)
    return agg.select(group, F.col("_n").alias("geometries"),
                      F.concat(F.lit('{"type":"GeometryCollection","geometries":['),
                               F.col("_joined"), F.lit("]}")).alias("body"))
