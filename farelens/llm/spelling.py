"""Spelling variants: words that differ from a much more frequent word by one letter.

A single inserted, deleted or replaced letter leaves all of a word but one place as it is: the
letters that two words share at the start and at the end together are all but one of the longer word.
Words are cut into three segments, and listed once for each segment under everything outside it. Two
words one edit apart meet in the list of the segment that holds the edit, and are counted there only.

A list is compared as a dense tile: the words' code points fill a padded matrix, once from the start
and once from the end, and the matrix is compared with itself row against row. Long lists are dealt
into tiles of bounded size. A tile returns for each word how many others are near and which is the
most frequent of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.session import run_folder
from farelens.sources.tables import write_table

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
MORE_FREQUENT = 10  # times that a form has to be as frequent as its variant
SEGMENTS = 3
TILE = 2000  # words of a list that are compared with as many others at once
TILE_LETTERS = 4_000_000  # or fewer, if they are very long

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every occurrence of a run of at least 7 letters, with A to Z lower-cased."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, SMALL))


def word_counts(occurrences: DataFrame) -> DataFrame:
    """``word, n`` of all words of at least 7 letters that occur at least twice."""
    return (occurrences.where(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _listed(words: DataFrame) -> DataFrame:
    """``word, n, shorter, segment, list``: every word under what lies outside each segment.

    ``shorter`` is the length of the shorter word of a pair, so a word is listed for its own length
    and for one less.
    """
    def border(segment: Column) -> Column:
        return F.floor(F.col("shorter") * segment / SEGMENTS).cast("int")

    length = F.length("word")
    cut = (words.withColumn("shorter", F.explode(F.array(length, length - 1)))
           .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))))
    after = F.col("shorter") - border(F.col("segment") + 1)
    return cut.withColumn("list", F.xxhash64(
        "shorter", "segment", F.left("word", border(F.col("segment"))), F.right("word", after)))


def _tiles(words: DataFrame) -> DataFrame:
    """The lists of more than one word, dealt into tiles."""
    listed = _listed(words)
    size = F.greatest(F.lit(2), F.least(F.lit(TILE), F.lit(TILE_LETTERS) / F.first("shorter")))
    lists = listed.groupBy("list").agg(
        F.count("*").alias("words"), F.ceil(F.count("*") / size).cast("int").alias("chunks"))
    dealt = (listed.join(lists.where("words > 1").drop("words"), "list")
             .withColumn("chunk", F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    return dealt.select(F.xxhash64("list", F.least("chunk", "other"), F.greatest("chunk", "other"))
                        .alias("tile"), "shorter", "segment", "chunk",
                        (F.col("chunk") == F.col("other")).alias("whole"), "word", "n")


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    """The code points of every word as a row, with zeros up to ``width``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.zeros((len(words), width), np.uint32)
    rows[np.arange(width) < lengths[:, None]] = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<u4")
    return rows


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two rows have in common before the first difference."""
    different = a != b
    return np.where(different.any(axis=1), different.argmax(axis=1), a.shape[1])


def near_pairs(tiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words one edit apart in the same tile; all rows have the same ``shorter``."""
    shorter = int(tiles["shorter"].iat[0])
    words = tiles["word"].to_numpy()
    forwards = _letters(words, shorter + 1)
    backwards = _letters(np.array([word[::-1] for word in words], dtype=object), shorter + 1)
    longer = forwards[:, -1] > 0
    tile, chunk, whole, segment = (tiles[c].to_numpy() for c in ("tile", "chunk", "whole", "segment"))
    borders = [shorter * s // SEGMENTS for s in range(1, SEGMENTS)]
    found = [np.empty((2, 0), np.int64)]
    first = np.arange(len(words))
    for step in range(1, len(words)):
        first = first[first + step < len(words)]
        first = first[tile[first] == tile[first + step]]  # tiles are contiguous
        if not len(first):
            break
        a = first[(whole[first] | (chunk[first] != chunk[first + step]))
                  & ~(longer[first] & longer[first + step])]
        b = a + step
        start = _shared(forwards[a], forwards[b])
        end = _shared(backwards[a], backwards[b])
        near = start + end >= shorter - 1 + (longer[a] | longer[b])
        near &= np.searchsorted(borders, start, side="right") == segment[a]
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of a run of tiles, how many are near and the most frequent of them."""
    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, same in rows.groupby("shorter", sort=False):
            word, near = near_pairs(same)
            pairs = pd.DataFrame({"word": same["word"].to_numpy()[word],
                                  "form": same["word"].to_numpy()[near],
                                  "form_n": same["n"].to_numpy()[near]})
            best = pairs.sort_values(["form_n", "form"], ascending=[False, True]).groupby("word")
            yield best.agg(form=("form", "first"), form_n=("form_n", "first"),
                           n_near=("form", "size")).reset_index()

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["tile"].to_numpy() == rows["tile"].iat[-1] if len(rows) else np.array([], bool)
        rest = rows[last]  # may go on in the next batch
        yield from compared(rows[~last])
    if rest is not None:
        yield from compared(rest)


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    Two words are near if one inserted, deleted or replaced code point turns one into the other;
    ``n_near`` counts the near words. ``form`` is the near word with the largest ``n`` (ties: the
    first in code-point order) if it occurs at least 10 times as often, with ``form_n`` occurrences,
    else null. ``root`` is where the forms lead from a word, or the word itself. Words are unique and
    not null; without words the result is empty.
    """
    folder = run_folder(words.sparkSession, "spelling_variants")
    words = write_table(words.select("word", "n"), f"{folder}/words")
    order = ["shorter", "tile"]
    near = (_tiles(words).repartition("tile").sortWithinPartitions(*order)
            .mapInPandas(_near_words, "word string, form string, form_n bigint, n_near bigint"))
    best = near.groupBy("word").agg(
        F.min(F.struct((-F.col("form_n")).alias("below"), "form")).alias("best"),
        F.sum("n_near").alias("n_near"))
    frequent = -F.col("best.below") >= MORE_FREQUENT * F.col("n")
    formed = write_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.below")).alias("form_n")), f"{folder}/forms")
    # every form is more frequent than its variant, so chains end; each step halves what is left
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    step, open_chains = 0, True
    while open_chains:
        roots = write_table(roots, f"{folder}/roots_{step}")
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        open_chains = bool(roots.join(beyond, "root").limit(1).count())
        roots = roots.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root")) if open_chains else roots
        step += 1
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
