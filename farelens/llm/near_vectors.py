"""Groups of nearly equal vectors, by product quantisation.

Vectors lie in coarse inverted lists, one for each label and nearest centre, as codes: what is left
after the centre is cut into subspaces, and each part is replaced by the nearest of up to 256 learned
ones. A vector is compared with a list through a table of its distances to the learned parts, so the
distance to a coded vector is a sum of looked-up numbers. Pairs that may be close enough are decided
by the exact cosine.

Nothing is missed. A vector probes every list that can hold a vector as near as the threshold asks:
those whose border with its own list is near enough. And as every code carries its own error, a
looked-up distance rules out only pairs that are too far apart for certain.

Lists are dealt into tiles of bounded size. A tile returns a count and a connection for each vector,
never its pairs. Equal vectors of a label are one member that counts as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.near_duplicates import components
from farelens.session import run_folder
from farelens.sources.tables import write_table

TRAINING = 20_000  # vectors that centres and parts are learned from
LIST = 20_000  # vectors for each centre, up to the largest number of centres
CENTRES = 1024
PARTS = 256  # learned parts of each subspace, so that a code takes one byte
SUBSPACES = 8
TILE = 4096  # vectors of a list that are compared with as many others in one task
SLACK = 1e-4  # more than single precision can be off in a squared distance of unit vectors
PAIRS = 1 << 16  # pairs whose exact cosines are computed at once

_CODED = ("name bigint, label string, copies bigint, unit binary, cell int, code binary, "
          "error float, probes array<int>")


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ centres.T
                      + (centres ** 2).sum(1))


def _means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means; fewer than ``count`` if there are fewer points."""
    centres = points[np.random.default_rng(5).permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def unit_vectors(vectors: list, width: int) -> np.ndarray:
    """The vectors at length 1 as rows in double precision, with zeros up to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Quantiser:
    """Coarse centres and, for each subspace, the learned parts of what a centre leaves."""

    def __init__(self, sample: np.ndarray, centres: int):
        width = -(-sample.shape[1] // SUBSPACES)
        self.borders = list(range(0, sample.shape[1], width))
        self.centres = _means(sample, centres)
        rest = sample - self.centres[_squares(sample, self.centres).argmin(1)]
        self.parts = [_means(rest[:, b:b + width], PARTS) for b in self.borders]
        self.width = width

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centre, the code and the length of the code's error, of every vector."""
        cells = _squares(units, self.centres).argmin(1)
        rest = units - self.centres[cells]
        codes = np.empty((len(units), len(self.parts)), np.uint8)
        error = np.zeros(len(units))
        for s, (border, parts) in enumerate(zip(self.borders, self.parts)):
            squares = _squares(rest[:, border:border + self.width], parts)
            codes[:, s] = squares.argmin(1)
            error += squares.min(1)
        return cells, codes, np.sqrt(error)

    def probes(self, units: np.ndarray, cells: np.ndarray, reach: float) -> list[np.ndarray]:
        """The lists that can hold a vector within ``reach`` of each vector.

        Vectors of another list lie beyond the plane half-way between the two centres.
        """
        squares = _squares(units, self.centres)
        own = np.take_along_axis(squares, cells[:, None], 1)
        apart = np.sqrt(_squares(self.centres, self.centres))[cells]
        return [np.flatnonzero(row) for row in squares - own <= 2 * apart * reach + SLACK]

    def distances(self, units: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every code of a list, by table lookup."""
        rest = units - self.centres[cell]
        found = np.zeros((len(units), len(codes)), np.float32)
        for s, (border, parts) in enumerate(zip(self.borders, self.parts)):
            table = _squares(rest[:, border:border + self.width], parts).astype(np.float32)
            found += table[:, codes[:, s]]
        return found


def _connected(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that links between ``a`` and ``b`` reach."""
    labels = np.arange(count)
    while True:
        low = labels.copy()
        np.minimum.at(low, a, labels[b])
        np.minimum.at(low, b, labels[a])
        low = low[low]
        if (low == labels).all():
            return labels
        labels = low


def _tiles(coded: DataFrame) -> DataFrame:
    """Members and askers of every list, dealt into tiles of at most about 4096 of each.

    A row has ``asks`` if it is to be compared with the members of its tile.
    """
    keys = ["label", "cell"]
    askers = coded.withColumn("cell", F.explode("probes")).drop("probes")
    sizes = [side.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).cast("int").alias(name))
             for side, name in ((coded, "member_tiles"), (askers, "asker_tiles"))]
    lists = sizes[0].join(sizes[1], keys)

    def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        tile = F.pmod(F.xxhash64("name", F.lit(3)), F.col(f"{own}_tiles")).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.col(f"{other}_tiles") - 1))
        return side.join(lists, keys).withColumn(own, tile).withColumn(other, others).select(
            *keys, "member", "asker", F.lit(asks).alias("asks"), "name", "copies", "unit", "code",
            "error")

    return dealt(coded.drop("probes"), "member", "asker", False).union(
        dealt(askers, "asker", "member", True))


def _links(coded: DataFrame, quantiser: Quantiser, least: float) -> DataFrame:
    """``name, links, other``: linked vectors found in one tile, and a member of the same group."""
    reach = np.sqrt(2 - 2 * least)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        asks = tile["asks"].to_numpy()
        askers, members = tile[asks], tile[~asks]
        mine, theirs = (np.frombuffer(b"".join(side["unit"])).reshape(len(side), -1)
                        for side in (askers, members))
        codes = np.frombuffer(b"".join(members["code"]), np.uint8).reshape(len(members), -1)
        limits = ((reach + members["error"].to_numpy()) ** 2 + SLACK).astype(np.float32)
        names = np.concatenate([askers["name"], members["name"]])
        found = [np.empty((2, 0), np.int64)]
        for start in range(0, len(askers), 256):
            block = mine[start:start + 256]
            near = quantiser.distances(block, tile["cell"].iat[0], codes) <= limits
            a, b = np.nonzero(near)
            for first in range(0, len(a), PAIRS):
                i, j = a[first:first + PAIRS] + start, b[first:first + PAIRS]
                linked = np.einsum("ij,ij->i", mine[i], theirs[j]) >= least
                linked &= names[i] != names[len(askers) + j]
                found.append(np.stack([i[linked], j[linked]]))
        a, b = np.concatenate(found, axis=1)
        links = np.bincount(a, members["copies"].to_numpy()[b], len(names)).astype(np.int64)
        nodes, ends = np.unique(names, return_inverse=True)
        other = nodes[_connected(ends[a], ends[len(askers) + b], len(nodes))][ends]
        rows = pd.DataFrame({"name": names, "links": links, "other": other})
        return rows[(rows["links"] > 0) | (rows["name"] != rows["other"])]

    return _tiles(coded).groupBy("label", "cell", "member", "asker").applyInPandas(
        compare, "name bigint, links bigint, other bigint")


def near_vector_groups(df: DataFrame, vector_id: str, vector: str, label: str,
                       least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``df``.

    Two rows are linked if their labels are equal and the cosine of their vectors is at least
    ``least``. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id
    that links reach, and the row with that id is kept. Rows with a null label, and vectors that are
    null, empty, zero or hold null or non-finite values, are linked with nothing; so are vectors of
    different lengths. Rows that repeat an id count as rows of their own. An empty table gives none.
    """
    folder = run_folder(df.sparkSession, "near_vectors")
    values = F.col(vector).cast("array<double>")
    usable = (F.col(label).isNotNull() & F.exists(values, lambda v: v != 0)
              & F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    # vectors of another length are kept apart like those of another label
    group = F.to_json(F.struct(F.size(values), F.col(label)))
    rows = write_table(
        df.select(F.col(vector_id).alias("vec_id"), values.alias("vector"), group.alias("label"),
                  F.coalesce(usable, F.lit(False)).alias("usable"))
        .withColumn("name", F.when(F.col("usable"), F.xxhash64("label", "vector"))), f"{folder}/rows")
    members = write_table(
        rows.where("usable").groupBy("name").agg(
            F.first("label").alias("label"), F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"), F.first("vector").alias("vector")),
        f"{folder}/members")
    count, width = members.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    if not count:
        return alone

    sample = members.orderBy(F.xxhash64("name"), "name").limit(TRAINING).select("vector").collect()
    quantiser = Quantiser(unit_vectors([row.vector for row in sample], width),
                          min(CENTRES, 1 + count // LIST))
    reach = np.sqrt(2 - 2 * least)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit_vectors(batch["vector"].tolist(), width)
            cells, codes, errors = quantiser.encode(units)
            yield batch[["name", "label", "copies"]].assign(
                unit=[u.tobytes() for u in units], cell=cells, code=[c.tobytes() for c in codes],
                error=errors, probes=quantiser.probes(units, cells, reach))

    coded = write_table(members.select("name", "label", "copies", "vector").mapInPandas(
        encode, _CODED), f"{folder}/coded")
    links = write_table(_links(coded, quantiser, least), f"{folder}/links")
    groups = components(links.where("name <> other").select(
        F.col("name").alias("a"), F.col("other").alias("b")), f"{folder}/groups")
    counted = (members.select("name", "copies", "least_id")
               .join(links.groupBy("name").agg(F.sum("links").alias("links")), "name", "left")
               .join(groups.withColumnRenamed("id", "name").withColumnRenamed("label", "root"),
                     "name", "left").withColumn("root", F.coalesce("root", "name")))
    smallest = counted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = counted.join(smallest, "root").select(
        "name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where("usable").join(found, "name").select(
        "vec_id", "n_links", "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    return linked.unionByName(alone)
