"""Near-duplicate documents by bottom-k sketches of one hash function.

A text is the set of its 5-word shingles, and its sketch is the 64 lowest shingle hashes. Inverted
lists of the retained values say which texts overlap. Texts that are alike share many retained
values, so each text is listed only under the rarest of its values that such an overlap cannot
miss, which keeps common passages out of the lists.

In every list, the members are compared with the first one: the sketch of the union estimates the
similarity, and the full sets confirm it. This settles most lists, whatever their length. In the
others, members that are still apart are compared directly in tiles of bounded size that return
connections, never pairs. Texts with the same set are one member from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.text import window_hashes, words
from farelens.session import run_folder
from farelens.sources.tables import write_table

SHINGLE = 5
SIMILAR_PERCENT = 75
SKETCH = 64
# Retained values that two sketches share at least. Of 64 values, texts that are 75 % alike share
# fewer than 30 with a chance of 4 in 10 million.
LEAST_SHARED = 30
TILE = 1000  # members of a list that are compared with as many others in one task
COLUMNS = 4096  # shingles that a tile compares at once

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, set_a, set_b, shingles, n_shingles`` of every document.

    ``shingles`` are the sorted hashes of the distinct 5-word shingles, with A to Z lower-cased;
    ``set_a`` and ``set_b`` together name the set.
    """
    # the words are a column of their own: inside a lambda they would be cut out again and again
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        words(F.translate("text", CAPITALS, SMALL)).alias("words"))
    sets = split.select("doc_id", "text_hash", F.sort_array(F.array_distinct(
        window_hashes(F.col("words"), SHINGLE))).alias("shingles"))
    return sets.select("doc_id", "text_hash", F.xxhash64("shingles").alias("set_a"),
                       F.xxhash64(F.lit(1), "shingles").alias("set_b"), "shingles",
                       F.size("shingles").cast("bigint").alias("n_shingles"))


def _least_shared(size: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(size * LEAST_SHARED / SKETCH)).cast("int")


def inverted_lists(sketches: DataFrame) -> DataFrame:
    """``value, id``: the retained values under which a text has to be compared.

    If two sketches of ``s`` values share ``m`` of them, they share one of the ``s - m + 1`` rarest
    of each.
    """
    values = sketches.select("id", F.size("sketch").alias("size"),
                             F.explode("sketch").alias("value"))
    texts = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    common = values.join(texts, "value").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("common"))
    listed = F.size("common") - _least_shared(F.col("size")) + 1  # the rest occur in one text
    return (common.where(listed > 0)
            .select("id", F.explode(F.slice("common", F.lit(1), listed)).alias("kept"))
            .select("kept.value", "id"))


def _alike(shared: Column, size: Column, other_size: Column) -> Column:
    return 100 * shared >= SIMILAR_PERCENT * (size + other_size - shared)


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are 75 % alike, after a look at their sketches."""
    def side(name: str, column: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))

    sketched = pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    in_both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = sketched.where(in_both >= _least_shared(F.size(union))).select("a", "b")
    sets = likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return sets.where(_alike(shared, F.size("shingles_a"), F.size("shingles_b"))).select("a", "b")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id, label`` of every linked id: the smallest id that can be reached.

    Each step takes the smallest label among the neighbours, then the label's own label, so long
    chains shorten quickly. The labels are stored after each step.
    """
    spark = links.sparkSession
    both = write_table(links.select("a", "b").union(links.select("b", "a")).distinct(),
                       f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("label"), F.lit(True).alias("moved"))
    step = 0
    while True:
        labels = write_table(labels, f"{folder}/labels_{step}")
        if not labels.where("moved").limit(1).count():
            return labels.select("id", "label")
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        nearest = labels.join(near, "id").select("id", F.col("label").alias("old"),
                                                 F.least("label", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("beyond"))
        labels = nearest.join(jump, "next").select(
            "id", F.col("beyond").alias("label"), (F.col("beyond") < F.col("old")).alias("moved"))
        step += 1


def _connections(sets: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
    """For each set, the position of the first set that it is connected with.

    Sets of one group are taken as connected already.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    row, column = row[texts[column] > 1], column[texts[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        inside = (column >= start) & (column < start + COLUMNS)
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[inside], column[inside] - start] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = (100 * shared >= SIMILAR_PERCENT * union) | (groups[:, None] == groups[None, :])
    labels = np.arange(len(sets))
    while True:
        found = np.where(linked, labels[None, :], len(sets)).min(axis=1)
        if (found == labels).all():
            return labels
        labels = found


def remaining_links(lists: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Connections ``a, b`` inside the lists whose members are not all in one component yet.

    A list is dealt into chunks of about 1000 members, and every two chunks meet in a tile.
    """
    grouped = lists.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    open_lists = grouped.groupBy("value").agg(
        F.count("*").alias("members"), F.min("label").alias("low"), F.max("label").alias("high"),
        F.min("id").alias("first")).where("low < high and members > 2")
    # lists with the same members are compared once
    chunks = F.ceil(F.col("members") / TILE).cast("int")
    dealt = (grouped.join(open_lists.select("value", "first", chunks.alias("chunks")), "value")
             .where("id <> first"))
    same = dealt.groupBy("value").agg(F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("name"))
    once = same.groupBy("name").agg(F.min("value").alias("value")).select("value")
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    tiled = (dealt.join(once, "value").withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("value", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high"), "id", "label"))

    def connect(members: pd.DataFrame) -> pd.DataFrame:
        if members["label"].nunique() < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        first = _connections([np.asarray(s) for s in members["shingles"]],
                             members["label"].to_numpy())
        ids = members["id"].to_numpy()
        found = pd.DataFrame({"a": ids, "b": ids[first]})
        return found[found["a"] != found["b"]]

    return (tiled.join(texts.select("id", "shingles"), "id")
            .groupBy("value", "low", "high").applyInPandas(connect, "a bigint, b bigint"))


def _named_sets(members: DataFrame) -> DataFrame:
    """``id, set_a, set_b, doc_id, text_hash``: every set once, numbered, with its first document.

    The number, not the document, names a set: different texts may have the same ``doc_id``.
    """
    first = members.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    return first.select(F.monotonically_increasing_id().alias("id"), "set_a", "set_b", "first.*")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept, chosen`` for every row of ``docs``.

    Texts are linked if at least 75 % of the shingles of either are common to both; a component is
    what links connect, named by its smallest ``doc_id``, which is the one that is kept. A text of
    fewer than five words is one shingle. Texts without words, and rows without a ``doc_id``, are
    linked with nothing and kept. ``docs`` needs ``doc_id, text``; other columns are ignored.

    Different texts with the same ``doc_id`` are compared like any others. Where several of them are
    in one component, all are ``kept``, but only one text is ``chosen``.
    """
    out = run_folder(docs.sparkSession, "near_duplicates")
    # full sets are larger than the texts: they are stored for the listed texts only
    sets = write_table(shingle_sets(docs).withColumn("sketch", F.slice("shingles", 1, SKETCH))
                       .drop("shingles"), f"{out}/sets")
    members = sets.where("n_shingles > 0 and doc_id is not null")
    named = write_table(_named_sets(members), f"{out}/named")
    sketches = write_table(
        members.join(named, ["doc_id", "text_hash", "set_a", "set_b"]).select("id", "sketch")
        .dropDuplicates(["id"]), f"{out}/sketches")
    lists = write_table(inverted_lists(sketches), f"{out}/lists")
    wanted = named.join(lists.select("id").distinct(), "id").select("id", "doc_id", "text_hash")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        wanted, ["doc_id", "text_hash"]).select(F.col("id").alias("doc_id"), "text")
    listed = write_table(
        shingle_sets(texts).select(F.col("doc_id").alias("id"), "shingles").dropDuplicates(["id"])
        .withColumn("sketch", F.slice("shingles", 1, SKETCH)), f"{out}/listed")
    firsts = lists.groupBy("value").agg(F.min("id").alias("a"))
    pairs = (lists.join(firsts, "value").where("id <> a").select("a", F.col("id").alias("b"))
             .distinct())
    links = write_table(confirmed_links(pairs, listed), f"{out}/first_links")
    labels = components(links, f"{out}/first")
    rest = write_table(remaining_links(lists, labels, listed), f"{out}/other_links")
    labels = components(links.union(rest), f"{out}/all")
    own = F.struct("doc_id", "text_hash")
    linked_sets = named.join(labels, "id")
    smallest = linked_sets.groupBy("label").agg(F.min(own).alias("first"))
    classes = named.join(linked_sets.join(smallest, "label").select("id", "first"), "id", "left").select(
        "set_a", "set_b", F.coalesce("first", own).alias("first"))
    linked = members.join(classes, ["set_a", "set_b"]).select(
        "doc_id", "text_hash", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (own == F.col("first")).alias("chosen"))
    alone = sets.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"),
        F.lit(True).alias("chosen"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns.

    Rows that repeat a document's id and text are duplicates too.
    """
    groups = near_duplicate_groups(docs)
    same = [F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_text")]
    dropped = groups.where("not chosen").select(*same).distinct()
    repeated = (groups.where("chosen and doc_id is not null").groupBy(*same)
                .count().where("count > 1").drop("count"))

    def match(other: DataFrame) -> Column:
        return ((docs["doc_id"] == other["other_id"])
                & (F.xxhash64(docs["text"]) == other["other_text"]))

    kept = docs.join(dropped, match(dropped), "left_anti")
    once = kept.join(repeated, match(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, match(repeated), "left_anti").unionByName(once)
