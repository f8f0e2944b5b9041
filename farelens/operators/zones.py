"""Zone tables and point-in-zone lookup.

A zone table holds the features of one boundary document with their name, id, area and lookup
rank: ``cartodb_id`` ascending, then larger area first, then file order. A point belongs to the
first zone, in rank order, whose *interior* contains it; a point on a boundary edge or vertex,
inside a hole or on a hole's edge is not in that zone. A point in no zone is labelled ``NA``.

Lookup uses a band index instead of testing every zone: the zones' extent is cut into horizontal
bands of equal height, whatever the coordinates' unit, and each band's row lists the edges that
span it. A point joins the single row of its own band (an equi-join, broadcast when
the index is small enough) and runs an even-odd ray cast over that band's edges only, so each
trip is neither duplicated nor shuffled. Bands are cut into cells, and where no edge comes near a cell,
all its points share one zone: it is looked up once for the cell, and such points need no ray cast. The sign of each edge test is exact for coordinates below
10,000: a floating-point result too close to zero is recomputed in decimal arithmetic (12 decimal
places, so that a product of two coordinate differences still fits Spark's 38 digits exactly), and
points written exactly on an edge are treated as on it. Larger coordinates, such as metres, keep
the floating-point sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import geometry as G
from farelens.sources import geojson as GJ

UNKNOWN_ZONE = "NA"
LEAST_BANDS, MOST_BANDS = 256, 1024
BANDS_PER_EDGE = 32  # for each edge that a line across the zones meets on average
LEAST_CELLS = 65_536  # in all bands together
# Largest index, in edge entries, that is broadcast to every executor (about 64 bytes each).
DEFAULT_BROADCAST_EDGE_LIMIT = 2_000_000
_EXACT = "decimal(16,12)"


class ZoneLoadError(ValueError):
    """The boundary document cannot serve as a zone table."""


def zone_features(docs: DataFrame, doc_name: str) -> DataFrame:
    """Parsed features of one boundary document (see ``geojson.parse_feature_documents``).

    A document that is absent or unreadable, or that has a feature without a usable geometry,
    raises ``ZoneLoadError``.
    """
    one = docs.where(F.col("doc_name") == doc_name)
    found = one.select(GJ.load_error(F.try_parse_json("body")).alias("reason")).collect()
    if not found:
        raise ZoneLoadError(f"{doc_name}: no such boundary document")
    if found[0].reason:
        raise ZoneLoadError(f"{doc_name}: {found[0].reason}")
    feats = GJ.parse_feature_documents(one)
    _refuse(feats.where(F.col("error").isNotNull()), f"{doc_name}: no usable geometry in")
    return feats


def _refuse(bad: DataFrame, problem: str) -> None:
    positions = [r.position for r in bad.select("position").limit(5).collect()]
    if positions:
        raise ZoneLoadError(f"{problem} the features at positions {positions}")


def zone_table(docs: DataFrame, doc_name: str, label: str = "name", rank_by: str = "cartodb_id",
               complete: bool = False) -> DataFrame:
    """One row per feature: position, id_json, name, cartodb_id, geometry_type, area, rank,
    geometry.

    ``name`` is the property ``label`` as text, and ``cartodb_id`` the whole number in the property
    ``rank_by``. With ``complete``, a feature that lacks either raises ``ZoneLoadError``.
    ``rank`` is the 1-based lookup order. The window runs over one document, whose size is
    bounded by the document itself.
    """
    props = F.col("properties")
    table = zone_features(docs, doc_name).select(
        "position", "id_json",
        F.try_variant_get(props, f"$['{label}']", "string").alias("name"),
        F.try_variant_get(props, f"$['{rank_by}']", "int").alias("cartodb_id"),
        "geometry_type",
        G.area(F.col("geometry")).alias("area"),
        "geometry",
    )
    if complete:
        for column, name in (("name", label), ("cartodb_id", rank_by)):
            _refuse(table.where(F.col(column).isNull()), f"{doc_name}: no property '{name}' in")
    order = Window.partitionBy(F.lit(doc_name)).orderBy(
        F.col("cartodb_id").asc_nulls_last(), F.col("area").desc_nulls_last(),
        F.col("position").asc())
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


def zone_edges(zones: DataFrame, id_col: str = "rank", name_col: str = "name") -> DataFrame:
    """Every ring edge of every area zone: zid, name, x1, y1, x2, y2.

    Rings are closed implicitly; zero-length edges are dropped.
    """
    polys = zones.where(F.col("geometry.type").isin(*G.AREA_TYPES))
    rings = polys.select(F.col(id_col).cast("int").alias("zid"), F.col(name_col).alias("name"),
                         F.explode(F.flatten(F.col("geometry.parts"))).alias("ring"))
    n = F.size("ring")
    seg = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.get(F.col("ring"), i)["x"].alias("x1"),
                           F.get(F.col("ring"), i)["y"].alias("y1"),
                           F.get(F.col("ring"), (i + 1) % n)["x"].alias("x2"),
                           F.get(F.col("ring"), (i + 1) % n)["y"].alias("y2")))
    edges = rings.where(n >= 2).select("zid", "name", F.explode(seg).alias("e")) \
        .select("zid", "name", "e.*")
    return edges.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


class Bands:
    """Equal horizontal bands over the vertical extent of some edges; for axis ``x``, vertical ones.

    Without a ``count``, the more edges a line across the zones meets, the more bands there are: then the
    strips near edges, where points need a ray cast, are thinner.
    """

    def __init__(self, edges: DataFrame, count: int | None = None, axis: str = "y"):
        ends = (f"{axis}1", f"{axis}2")
        low, high, length = edges.agg(F.min(F.least(*ends)), F.max(F.greatest(*ends)),
                                      F.sum(F.abs(F.col(ends[1]) - F.col(ends[0])))).first()
        self.low, self.high = low, high
        extent = high - low if low is not None else 0.0
        met = length / extent if extent > 0 else 0.0
        self.count = count or int(min(MOST_BANDS, max(LEAST_BANDS, met * BANDS_PER_EDGE)))
        self.per_unit = self.count / extent if extent > 0 else 0.0

    def of(self, y: Column) -> Column:
        """The band that holds ``y``; null above and below all edges, where no zone can be."""
        if self.low is None:
            return F.lit(None).cast("bigint")
        return F.when(y.between(self.low, self.high),
                      F.floor((y - F.lit(self.low)) * F.lit(self.per_unit)).cast("bigint"))


def build_zone_index(edges: DataFrame, bands: Bands) -> DataFrame:
    """Band index: one row per band with the edges that span it, ordered by zone rank."""
    banded = edges.select(
        F.explode(F.sequence(bands.of(F.least("y1", "y2")), bands.of(F.greatest("y1", "y2"))))
        .alias("band"), F.struct("zid", "name", "x1", "y1", "x2", "y2").alias("edge"))
    return banded.groupBy("band").agg(F.sort_array(F.collect_list("edge")).alias("edges"))


def open_cells(index: DataFrame, bands: Bands, columns: Bands) -> DataFrame:
    """``band, column, name`` of the cells that no edge comes near, with the zone they lie in, or null.

    An edge closes the cells it passes in its band and one more on either side, so rounding cannot put
    a point into an open cell beyond an edge. Neighbouring open cells are looked up as one.
    """
    def column_at(edge: Column, y: Column) -> Column:
        height = edge["y2"] - edge["y1"]
        t = F.when(height != 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (y - edge["y1"]) / height)))
        return F.floor((edge["x1"] + t * (edge["x2"] - edge["x1"]) - columns.low) * columns.per_unit)

    def closed(edge: Column) -> Column:
        level = edge["y1"] == edge["y2"]
        ends = [F.when(level, F.floor((edge[x] - columns.low) * columns.per_unit)).otherwise(
            column_at(edge, bands.low + (F.col("band") + beyond) / bands.per_unit))
            for x, beyond in (("x1", -0.01), ("x2", 1.01))]
        return F.sequence(F.least(*ends) - 1, F.greatest(*ends) + 1)

    every = F.sequence(F.lit(0).cast("bigint"), F.lit(columns.count - 1).cast("bigint"))
    free = index.select("band", "edges", F.posexplode(F.array_except(
        every, F.flatten(F.transform("edges", closed)))).alias("place", "column"))
    runs = free.groupBy("band", (F.col("column") - F.col("place")).alias("run")).agg(
        F.min("column").alias("first"), F.max("column").alias("last"), F.first("edges").alias("edges"))
    name = locate(columns.low + (F.col("first") + 0.5) / columns.per_unit,
                  bands.low + (F.col("band") + 0.5) / bands.per_unit, F.col("edges"))
    return runs.select("band", "first", "last", name.alias("name")).select(
        "band", F.explode(F.sequence("first", "last")).alias("column"), "name")


def orientation_sign(px, py, x1, y1, x2, y2) -> Column:
    """Sign of the cross product (p2 - p1) x (p - p1), exact for decimal inputs."""
    dx, dy, qx, qy = x2 - x1, y2 - y1, px - x1, py - y1
    approx = dx * qy - dy * qx
    scale = (F.abs(dx) + F.abs(dy) + F.abs(qx) + F.abs(qy)) \
        * (F.lit(1.0) + F.abs(px) + F.abs(py) + F.abs(x1) + F.abs(y1))
    d = {k: v.try_cast(_EXACT) for k, v in
         {"px": px, "py": py, "x1": x1, "y1": y1, "x2": x2, "y2": y2}.items()}
    exact = (d["x2"] - d["x1"]) * (d["py"] - d["y1"]) - (d["y2"] - d["y1"]) * (d["px"] - d["x1"])
    return F.when(F.abs(approx) > scale * F.lit(1e-12), F.signum(approx)) \
        .otherwise(F.coalesce(F.signum(exact), F.signum(approx)))


def locate(px: Column, py: Column, edges: Column) -> Column:
    """Name of the first zone (lowest zid) whose interior contains (px, py), else null.

    ``edges`` must be ordered by zid. Only edges whose y-range holds py and that reach px or
    beyond can be crossed by a ray towards +x or hold the point, so the rest are skipped. One
    pass over the remaining edges keeps, per zone, the parity of ray crossings and whether the
    point lies on one of its edges.
    """
    near = F.filter(edges, lambda e: (F.greatest(e["x1"], e["x2"]) >= px)
                    & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))
    signed = F.transform(near, lambda e: F.struct(
        e["zid"].alias("zid"), e["name"].alias("name"), e["x1"].alias("x1"),
        e["x2"].alias("x2"), e["y1"].alias("y1"), e["y2"].alias("y2"),
        orientation_sign(px, py, e["x1"], e["y1"], e["x2"], e["y2"]).alias("s")))

    def crosses(t):
        # the ray towards +x crosses the edge: it spans py half-open and p is on its inner side
        return F.coalesce(((t["y1"] > py) != (t["y2"] > py)) & (t["s"] != 0)
                          & ((t["s"] > 0) == (t["y2"] > t["y1"])), F.lit(False))

    def on_edge(t):
        return F.coalesce((t["s"] == 0) & (px >= F.least(t["x1"], t["x2"]))
                          & (px <= F.greatest(t["x1"], t["x2"])), F.lit(False))

    def settled(acc):
        return F.coalesce(acc["best"], F.when(acc["odd"] & ~acc["bnd"], acc["name"]))

    start = F.struct(F.lit(-1).alias("zid"), F.lit(False).alias("odd"),
                     F.lit(False).alias("bnd"), F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("best"))

    def step(acc, t):
        same = F.struct(acc["zid"].alias("zid"), (acc["odd"] != crosses(t)).alias("odd"),
                        (acc["bnd"] | on_edge(t)).alias("bnd"), acc["name"].alias("name"),
                        acc["best"].alias("best"))
        nxt = F.struct(t["zid"].alias("zid"), crosses(t).alias("odd"), on_edge(t).alias("bnd"),
                       t["name"].alias("name"), settled(acc).alias("best"))
        return F.when(t["zid"] == acc["zid"], same).otherwise(nxt)

    return F.aggregate(signed, start, step, settled)


def index_edge_entries(index: DataFrame) -> int:
    """Edge entries in an index: the measured size used to decide on broadcasting.

    The index is built from zone documents, whose number of bands is bounded by their extent,
    so the sum is one small aggregation.
    """
    row = index.agg(F.sum(F.size("edges")).alias("n")).collect()[0]
    return int(row.n or 0)


class ZoneIndex:
    """A band index plus the decision whether to broadcast it, made once from its size."""

    def __init__(self, zones: DataFrame, id_col: str = "rank", name_col: str = "name",
                 bands: int | None = None,
                 broadcast_edge_limit: int = DEFAULT_BROADCAST_EDGE_LIMIT):
        edges = zone_edges(zones, id_col, name_col)
        self.bands = Bands(edges, bands)
        # The index is small and bounded by the zone document; keeping it cached means the
        # size measurement and the broadcast read the document once. A lost cache block is
        # rebuilt from its lineage.
        self.index = build_zone_index(edges, self.bands).cache()
        self.entries = index_edge_entries(self.index)
        self.broadcast = self.entries <= broadcast_edge_limit
        self.columns = Bands(edges, max(LEAST_CELLS // self.bands.count, self.bands.count), "x")
        self.cells = None
        if self.broadcast and self.bands.per_unit and self.columns.per_unit:
            self.cells = open_cells(self.index, self.bands, self.columns).cache()

    def assign(self, df: DataFrame, x: str, y: str, out: str,
               unknown: str | None = UNKNOWN_ZONE) -> DataFrame:
        """Add column ``out``: the zone containing point (x, y), or ``unknown``.

        Left joins on the cell and, outside the open cells, on the band: one output row per input row,
        order of columns kept.
        """
        tag, known = f"_band_{out}", f"_cell_{out}"
        idx = self.index.select(F.col("band").alias(tag), F.col("edges").alias(f"{tag}_e"))
        if self.broadcast:
            idx = F.broadcast(idx)
        banded = df.withColumn(tag, self.bands.of(F.col(y)))
        name = locate(F.col(x), F.col(y), F.col(f"{tag}_e"))
        if self.cells is not None:
            width = self.columns.count + 1
            cells = self.cells.select((F.col("band") * width + F.col("column")).alias(known),
                                      F.struct("name").alias(f"{known}_z"))
            banded = banded.withColumn(known, F.col(tag) * width + self.columns.of(F.col(x))) \
                .join(F.broadcast(cells), on=known, how="left") \
                .withColumn(tag, F.when(F.col(f"{known}_z").isNull(), F.col(tag)))
            name = F.coalesce(F.col(f"{known}_z.name"), name)
        joined = banded.join(idx, on=tag, how="left")
        if unknown is not None:
            name = F.coalesce(name, F.lit(unknown))
        # The one-element explode makes the label a generated column: a later filter on it
        # stays above the lookup instead of being pushed below it and evaluating it twice.
        return joined.select(*df.columns, F.explode(F.array(name)).alias(out))


def assign_trip_zones(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Valid trips plus ``pickup_zone`` and ``dropoff_zone`` (``NA`` outside every zone)."""
    out = index.assign(trips, "pickup_lon", "pickup_lat", "pickup_zone")
    return index.assign(out, "dropoff_lon", "dropoff_lat", "dropoff_zone")
