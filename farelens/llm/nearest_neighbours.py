"""Approximate nearest neighbours by cosine: a neighbour graph by NN-descent, and greedy search.

The graph starts from blocks of vectors that fall on the same sides of random planes. Each round
of NN-descent brings a sample of every vector's neighbours and of those that have it as a neighbour
together, compares them with each other, and offers each its best finds; a vector keeps its nearest.
A search starts at a vector's own neighbours and keeps going on from the nearest ones found so far.

Rounds are joins and aggregations on vector ids, stored one after the other. For the search, every
vector is stored with its neighbours' vectors, and all that a query has found is one row, so that a
step is one join and one grouping. Rounds use unit vectors in half precision; the nearest finds are
compared again in double precision on the given vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import run_folder
from farelens.sources.tables import write_table

NEIGHBOURS = 32  # of every vector in the graph
ROUNDS = 5
ORDERS = 4  # times that the vectors are put in order by random planes
PLANES = 24
BLOCK = 256  # vectors of an order that are compared with each other
SAMPLE = 10  # neighbours in each direction that a round brings together
OFFERS = 5  # finds that a round offers to each of them

BEAM = 512  # vectors that a search keeps, and goes on from
SEARCH_ROUNDS = 12

HALF = np.dtype("<f2")
GRADES = 1e5  # steps of a score up to 1; half precision tells no finer differences apart
PIECE = 500  # rows with the vectors around one that a task holds as numbers at a time
# Two cosines in half precision are in their true order if they differ by more than this.
ROUNDING = 0.0025
_PAIRS = "id bigint, other bigint, score float"


def usable_vectors(df: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id, vector, unit``: vectors without null or non-finite components that are not all 0.

    ``unit`` is the vector at length 1 in half precision, as bytes.
    """
    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        found = []
        for values in vectors:
            values = None if values is None else np.array(values, np.float64)
            good = values is not None and np.isfinite(values).all() and values.any()
            scaled = values / np.abs(values).max() if good else None
            found.append((scaled / np.linalg.norm(scaled)).astype(HALF).tobytes() if good else None)
        return pd.Series(found, dtype=object)

    rows = df.select(F.col(vector_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return (rows.where("id is not null").withColumn("unit", unit("vector"))
            .where("unit is not null").dropDuplicates(["id"]))


def _matrix(units: pa.Array) -> np.ndarray:
    """The vectors of a column of ``unit``, one a row."""
    units = units.cast(pa.binary())
    ends = np.frombuffer(units.buffers()[1], "<i4")[units.offset:][:len(units) + 1] // HALF.itemsize
    values = np.frombuffer(units.buffers()[2], HALF)[ends[0]:ends[-1]]
    return values.reshape(len(units), -1).astype(np.float32)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, since each holds many vectors."""
    for batch in batches:
        for start in range(0, len(batch), PIECE):
            yield batch.slice(start, PIECE)


def _best(ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """For each vector, the ids and scores of the nearest others; ties go to the smaller id."""
    by_id = np.argsort(ids)
    ids, vectors = ids[by_id], vectors[by_id]
    grades = np.rint(vectors @ vectors.T * GRADES)
    np.fill_diagonal(grades, -2 * GRADES)
    count = min(count, len(ids) - 1)
    places = np.arange(len(ids)) - grades.astype("i8") * len(ids)
    near = np.argpartition(places, count - 1, axis=1)[:, :count]
    scores = np.take_along_axis(grades, near, 1) / GRADES
    return np.repeat(ids, count), ids[near].ravel(), scores.ravel()


def _as_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i8", "f4"))],
        ["id", "other", "score"])


def _nearest(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` best pairs of every ``id``; ties go to the smaller ``other``.

    Ranks let every task leave out its worse pairs before they are brought together, so a vector
    that is offered to very many others costs little more than one that is not.
    """
    best = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return (pairs.withColumn("place", F.dense_rank().over(best)).where(F.col("place") <= count)
            .drop("place").dropDuplicates(["id", "other"]))


def _first_pairs(vectors: DataFrame) -> DataFrame:
    """Near vectors inside the blocks of several random orders."""
    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                units = _matrix(batch.column("unit"))
                planes = np.random.default_rng(7).normal(size=(ORDERS, units.shape[1], PLANES))
                for order in range(ORDERS):
                    sides = units @ planes[order] > 0
                    codes = sides @ (1 << np.arange(PLANES)[::-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(units), order, "i4")), pa.array(codes.astype("i8")),
                         *batch.columns], ["order", "code", "id", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            orders = batch.column("order").to_numpy()
            # a block stays inside one order, where every id occurs once
            borders = [0, *(np.flatnonzero(np.diff(orders)) + 1), len(batch)]
            for first, end in zip(borders, borders[1:]):
                for start in range(first, end, BLOCK):
                    block = batch.slice(start, min(BLOCK, end - start))
                    if len(block) > 1:
                        found.append(_best(block.column("id").to_numpy(),
                                           _matrix(block.column("unit")), NEIGHBOURS))
            yield _as_batch(found)

    # vectors with the same code meet others of them in every order
    order = ["order", "code", F.xxhash64("id", "order")]
    return (vectors.select("id", "unit")
            .mapInArrow(with_codes, "order int, code bigint, id bigint, unit binary")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("order", "id", "unit").mapInArrow(compare, _PAIRS))


def _meetings(graph: DataFrame, vectors: DataFrame, turn: int) -> DataFrame:
    """Pairs found by comparing a sample of the neighbours around every vector."""
    links = reduce(DataFrame.union, [
        graph.select(F.col(a).alias("centre"), F.col(b).alias("id"), F.lit(a).alias("way"))
        for a, b in (("id", "other"), ("other", "id"))])
    drawn = Window.partitionBy("centre", "way").orderBy("draw", "id")
    sampled = (links.withColumn("draw", F.xxhash64("centre", "id", F.lit(turn)))
               .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= SAMPLE))
    around = (sampled.select("centre", "id").join(vectors.select("id", "unit"), "id")
              .groupBy("centre").agg(F.collect_set(F.struct("id", "unit")).alias("met"))
              .select(F.col("met.id").alias("ids"), F.col("met.unit").alias("units")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            ids = batch.column("ids").flatten().to_numpy()
            units = _matrix(batch.column("units").flatten())
            ends = np.cumsum(batch.column("ids").value_lengths().to_numpy())
            yield _as_batch([_best(ids[start:end], units[start:end], OFFERS)
                             for start, end in zip([0, *ends], ends) if end - start > 1])

    return around.mapInArrow(compare, _PAIRS)


def neighbour_graph(vectors: DataFrame, folder: str) -> DataFrame:
    """``id, other, score``: about 32 near neighbours of every vector of ``usable_vectors``."""
    graph = write_table(_nearest(_first_pairs(vectors), NEIGHBOURS), f"{folder}/graph_0")
    for turn in range(1, ROUNDS + 1):
        offers = _meetings(graph, vectors, turn)
        graph = write_table(_nearest(graph.union(offers), NEIGHBOURS), f"{folder}/graph_{turn}")
    return graph


def _look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare queries with the neighbours of a vector that each has found."""
    for batch in _pieces(batches):
        count = batch.column("others").value_lengths().to_numpy()
        row = np.repeat(np.arange(len(batch)), count)
        near = _matrix(batch.column("units").flatten())
        scores = np.einsum("ij,ij->i", near, _matrix(batch.column("wanted"))[row])
        scores = np.rint(scores * GRADES) / GRADES
        # what is farther than all that a full search keeps cannot get in
        good = scores >= batch.column("least").to_numpy()[row]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[good], minlength=len(batch)))])
        ends = pa.array(ends.astype("i4"))
        others = batch.column("others").flatten().to_numpy()[good]
        yield pa.RecordBatch.from_arrays(
            [batch.column("query"), pa.ListArray.from_arrays(ends, pa.array(others)),
             pa.ListArray.from_arrays(ends, pa.array(scores[good].astype("f4")))],
            ["query", "others", "scores"])


def _merge_finds(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of what a query had found before and what its last step found."""
    before = rows[rows["wanted"].notna()].iloc[0]
    ids, first = np.unique(np.concatenate(rows["others"].tolist()), return_index=True)
    scores = np.concatenate(rows["scores"].tolist())[first]
    ids, scores = ids[ids != before["query"]], scores[ids != before["query"]]
    best = np.lexsort((ids, -scores))[:BEAM]
    ids, scores = ids[best], scores[best]
    return pd.DataFrame({
        "query": [before["query"]], "wanted": [before["wanted"]], "others": [ids],
        "scores": [scores], "fresh": [ids[~np.isin(ids, before["others"])]],
        "least": [scores[-1] if len(ids) == BEAM else -2.0]})


def greedy_search(graph: DataFrame, vectors: DataFrame, queries: str, folder: str) -> DataFrame:
    """``query, others, scores``: up to 512 vectors near each query, the nearest first.

    ``queries`` is a condition on the ``id`` of ``vectors``. A search starts at the query's
    neighbours in the graph and ends when the neighbours of all that it keeps are known. A query
    does not find itself.
    """
    around = (graph.join(vectors.select(F.col("id").alias("other"), "unit"), "other")
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
                  (-F.col("score")).alias("below"), "other", "unit"))).alias("near")))
    nodes = write_table(around.select(
        F.col("id").alias("next"), F.col("near.other").alias("others"),
        F.col("near.unit").alias("units"), F.transform("near.below", lambda x: -x).alias("scores")),
        f"{folder}/nodes")
    found = write_table(
        vectors.where(queries).select(F.col("id").alias("query"), F.col("unit").alias("wanted"))
        .join(nodes.withColumnRenamed("next", "query"), "query")
        .select("query", "wanted", "others", "scores", F.col("others").alias("fresh"),
                F.lit(-2.0).cast("float").alias("least")), f"{folder}/search_0")
    for turn in range(1, SEARCH_ROUNDS + 1):
        steps = (found.select("query", "wanted", "least", F.explode("fresh").alias("next"))
                 .join(nodes.select("next", "others", "units"), "next").drop("next")
                 .mapInArrow(_look_around,
                             "query bigint, others array<bigint>, scores array<float>"))
        found = write_table(
            found.select("query", "wanted", "others", "scores")
            .unionByName(steps.where(F.size("others") > 0), allowMissingColumns=True)
            .groupBy("query").applyInPandas(_merge_finds, found.schema), f"{folder}/search_{turn}")
        if not found.where(F.size("fresh") > 0).limit(1).count():
            break
    return found.select("query", "others", "scores")


def nearest_vectors(df: DataFrame, vector_id: str, vector: str, queries: str,
                    count: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest others of the rows that ``queries`` selects.

    ``queries`` is a condition on ``id``. The score is the cosine; ties go to the smaller id. Rows
    with a null id, and vectors that are null, zero or hold null or non-finite values, take no
    part; all others have the same length. Of rows with the same id, one counts.
    """
    folder = run_folder(df.sparkSession, "nearest_neighbours")
    vectors = write_table(usable_vectors(df, vector_id, vector), f"{folder}/vectors")
    graph = neighbour_graph(vectors, folder)
    found = greedy_search(graph, vectors, queries, folder)
    last = F.get("scores", F.least(F.lit(count), F.size("scores")) - 1)
    close = found.withColumn("last", last).select("query", "last", F.explode(
        F.arrays_zip("others", "scores")).alias("found")).where(
        F.col("found.scores") >= F.col("last") - ROUNDING).select(
        "query", F.col("found.others").alias("other"))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        scores = []
        for x, y in zip(a, b):
            x, y = x / np.abs(x).max(), y / np.abs(y).max()
            scores.append(float(x @ y / np.sqrt((x @ x) * (y @ y))))
        return pd.Series(scores, dtype="float64")

    exact = (close.join(vectors.select(F.col("id").alias("other"), "vector"), "other")
             .join(vectors.select(F.col("id").alias("query"), F.col("vector").alias("wanted")),
                   "query").select("query", "other", cosine("vector", "wanted").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    return (exact.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select(F.col("query").alias("query_id"), "rank", F.col("other").alias("vec_id"),
                    "score"))
