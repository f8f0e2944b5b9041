"""Bounded training samples from a table of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``: the CRC of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and the 0/1 column ``target``; other values and rows without a
    document are left out. The sample is the same on every run: the ids with the lowest hashes.
    """
    known = labels.select("doc_id", F.col(target).cast("int").alias("label")).where(
        "doc_id is not null")
    picked = [known.where(F.col("label") == label)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    # 2 * per_class narrow rows at most, so every task can hold them
    chosen = F.broadcast(picked[0].union(picked[1]).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
