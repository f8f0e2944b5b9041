"""Alignment of the tokens of two tokenizers over the same bytes.

Each token is a row of a sparse incidence matrix that marks the byte at which it ends. The product of
one tokenizer's matrix with the transposed matrix of the other links the tokens that end together.
These ends cut the text into groups, and the product of the tokens' incidence with the groups links
all tokens of one group. Matrices are in compressed rows, multiplied row by row.

Neither tokenizer joins bytes across the space before a word, so a text's alignment is that of its
words, one after the other, and each distinct word is aligned once in a process. How often two tokens
are linked in the whole table is counted first and then looked up for every document. Linked tokens
end in the same bytes, so the count table holds at most as many pairs as the two vocabularies have
bytes, and every task can hold it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelens.llm.tokens import (BYTE_LETTERS, CACHED_WORDS, WHITE_SPACE, small_batches,
                                 split_words)
from farelens.session import run_folder
from farelens.sources.tables import write_table

# how byte-level tokenizers cut a text before they merge bytes
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RUN = 1000  # words that are encoded as one text
TEXTS = 250  # texts that are aligned at once
_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, links array<bigint>"
_RATED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
          "count_sum bigint, groups_sha256 string")


class Rows(NamedTuple):
    """A sparse 0/1 matrix in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def one_per_row(columns: np.ndarray) -> Rows:
    return Rows(np.arange(len(columns) + 1), columns)


def transposed(matrix: Rows, width: int) -> Rows:
    """The matrix with rows and columns exchanged; ``width`` is its number of columns."""
    sizes = np.bincount(matrix.columns, minlength=width)
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    return Rows(np.concatenate([[0], np.cumsum(sizes)]),
                rows[np.argsort(matrix.columns, kind="stable")])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each term of ``left @ right``.

    Every entry of a row of ``left`` brings in the row of ``right`` that its column names.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    before = np.repeat(np.cumsum(sizes) - sizes, sizes)
    within = np.arange(len(rows)) - before
    return rows, right.columns[np.repeat(right.starts[left.columns], sizes) + within]


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of both sides that end at the same byte."""
    width = int(max(ends_a.max(initial=-1), ends_b.max(initial=-1))) + 1
    return product(one_per_row(ends_a), transposed(one_per_row(ends_b), width))


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of both sides that lie in the same group."""
    borders = np.unique(ends_a[links(ends_a, ends_b)[0]])
    groups = [one_per_row(np.searchsorted(borders, ends)) for ends in (ends_a, ends_b)]
    return product(groups[0], transposed(groups[1], len(borders)))


NOT_ALIGNED = pa.table({"n_a": [0], "n_b": [0], "groups": pa.nulls(1, pa.string()),
                        "links": pa.nulls(1, pa.large_list(pa.int64()))})


class _Vocabulary:
    """The bytes of each token of one side, and its id as text before ``,`` and before ``last``."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.sizes = np.array([len(token) for token in tokens])
        self.texts = [f"{i}{mark}" for mark in (",", last) for i in range(len(tokens))]

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The tokens of a byte-level tokenizer file, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
    # a merge is written as "left right" or as a list of both
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    if ids != sorted(ids):
        raise ValueError(f"{path}: the ids don't follow the order of the merges")
    tokens = {bytes(byte_of.get(c, ord(c) & 255) for c in token): i
              for token, i in model["vocab"].items() if i <= ids[-1]}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


class Aligner:
    """Two tokenizers: a byte-level one, and one of pieces that adds a space before a text."""

    def __init__(self, path_a: str, path_b: str):
        self.encoder_a = byte_level_encoding(path_a)
        self.encoder_b = SentencePieceProcessor(model_file=path_b)
        self.a = _Vocabulary(
            list(map(self.encoder_a.decode_single_token_bytes, range(self.encoder_a.n_vocab))), "|")
        self.b = _Vocabulary(
            [bytes([int(piece[3:5], 16)]) if self.encoder_b.is_byte(i)
             else piece.replace("▁", " ").encode()
             for i, piece in enumerate(map(self.encoder_b.id_to_piece, range(len(self.encoder_b))))],
            ";")
        self.texts = pa.array(self.a.texts + self.b.texts)
        self.places: dict[str, int] = {}  # of known words in ``known``
        self.known = self._aligned([])

    def align(self, pieces: list[str]) -> tuple[list[str], pa.Table]:
        """The pieces of text in a new order, and the alignment of each with the space before it.

        ``groups`` has the ids of both sides (``a1,a2|b1;a3|b2,b3;``), and ``links`` the linked ids
        as ``a * (ids of b) + b``. Both are null for a piece that the tokens on either side don't
        spell exactly.
        """
        spaces = pc.match_substring_regex(pa.array(pieces, pa.string()), f"^$|[{WHITE_SPACE}]")
        words, others = ([p for p, space in zip(pieces, spaces.to_pylist()) if space == kind]
                         for kind in (False, True))
        runs = [words[i:i + RUN] for i in range(0, len(words), RUN)] + [[p] for p in others]
        found = [self._aligned(runs)]
        if found[0] is None:
            found = [self._aligned([[p]]) or NOT_ALIGNED for p in words + others]
        return words + others, pa.concat_tables(found)

    def _aligned(self, runs: list[list[str]]) -> pa.Table | None:
        """The alignments of the pieces of all runs; null if the tokens don't spell them exactly.

        The pieces of a run are encoded as one text, in which every piece begins new tokens.
        """
        texts = [" ".join(run) for run in runs]
        a = _flat([self.encoder_a.encode_ordinary(" " + text) for text in texts])
        b = _flat(self.encoder_b.encode(texts, num_threads=1))
        if not self.a.spell(a) == self.b.spell(b) == "".join([" " + t for t in texts]).encode():
            return None
        ends_a, ends_b = np.cumsum(self.a.sizes[a]) - 1, np.cumsum(self.b.sizes[b]) - 1
        linked_a, linked_b = links(ends_a, ends_b)
        # ids are written group by group, those of a before those of b
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[linked_a] = closes_b[linked_b] = 1
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, linked_b + 1)[group_a]] = (
            a + closes_a * len(self.a.tokens))
        written[np.arange(len(b)) + np.append(linked_a, 0)[group_b] + 1] = (
            len(self.a.texts) + b + closes_b * len(self.b.tokens))
        pieces = pa.array([p for run in runs for p in run], pa.string())
        last = np.cumsum(pc.binary_length(pieces).to_numpy() + 1) - 1
        tokens_a, tokens_b, groups = (np.searchsorted(ends, last, side="right") for ends in (
            ends_a, ends_b, ends_a[linked_a]))
        return pa.table({
            "n_a": np.diff(tokens_a, prepend=0), "n_b": np.diff(tokens_b, prepend=0),
            "groups": pc.binary_join(pa.ListArray.from_arrays(
                np.append(0, tokens_a + tokens_b).astype(np.int32),
                self.texts.take(pa.array(written))), ""),
            "links": pa.LargeListArray.from_arrays(
                np.append(0, groups), pa.array(a[linked_a] * len(self.b.tokens) + b[linked_b]))})

    def align_batch(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """One row of ``aligned_documents`` for each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # the tokenizers see a space before the text, and no words beside the spaces at its ends
        split = split_words(texts, "", f"(^|[{WHITE_SPACE}]) | $")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new, aligned = self.align([word for word in distinct if word not in self.places])
        places = self.places | {word: len(self.known) + i for i, word in enumerate(new)}
        aligned = pa.concat_tables([self.known, aligned]).combine_chunks()
        if len(self.known) < CACHED_WORDS:
            self.places, self.known = places, aligned
        row = np.array([places[word] for word in distinct], np.int64)[words.indices.to_numpy()]
        borders = split.offsets.to_numpy() - split.offsets[0].as_py()

        def sums(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values[row]))[borders])

        groups, linked = (aligned[name].combine_chunks() for name in ("groups", "links"))
        good = sums(groups.is_null().to_numpy(zero_copy_only=False)) == 0
        good &= pc.binary_length(texts).to_numpy() > 0
        joined = pc.binary_join(pa.ListArray.from_arrays(borders.astype(np.int32), groups.take(row)), "")
        n_a, n_b, n_links = (sums(values) * good for values in (
            aligned["n_a"].to_numpy(), aligned["n_b"].to_numpy(),
            pc.fill_null(pc.list_value_length(linked), 0).to_numpy()))
        pairs = linked.take(pa.array(row[np.repeat(good, np.diff(borders))])).flatten()
        return pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(n_a), pa.array(n_b),
             pa.array([hashlib.sha256(memoryview(text.as_buffer())[:-1]).hexdigest() if fine else ""
                       for text, fine in zip(joined, good)]),
             pa.ListArray.from_arrays(np.append(0, np.cumsum(n_links)).astype(np.int32), pairs)],
            ["doc_id", "n_a", "n_b", "groups_sha256", "links"])


def _flat(tokens: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(tokens), np.int64, sum(map(len, tokens)))


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of this process for two tokenizer files."""
    return Aligner(path_a, path_b)


def aligned_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, groups_sha256, links`` of every document.

    ``links`` has the linked ids of each group in order, as one number: ``a * ids of b + b``.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in small_batches(batches, TEXTS):
            yield aligner.align_batch(batch.column("doc_id"), batch.column("text"))

    return docs.select("doc_id", "text").mapInArrow(align, _ALIGNED)


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of tokenizer files ``path_a`` and ``path_b`` line up in every document.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. The count of
    two ids is how many links of the whole table have them; ``n_best`` counts the links whose count is
    the highest of their id of b, and ``count_sum`` adds up the counts of all links. Null and empty
    texts, and those that one of the tokenizers does not keep exactly, have no tokens. Rows that
    repeat count as often as they occur; an empty table gives none. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_alignment")
    aligned = write_table(aligned_documents(docs, path_a, path_b), f"{folder}/aligned")
    # at most as many pairs as the vocabularies have bytes (see above)
    counts = (aligned.select(F.explode("links").alias("pair")).groupBy("pair")
              .agg(F.count("*").alias("n")).toPandas().sort_values("pair"))
    pairs, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    b = pairs % _ids(path_b)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    table = spark.sparkContext.broadcast((pairs, n, n == highest[b]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        for batch in small_batches(batches, TEXTS):
            links = batch.column("links")
            places = np.searchsorted(pairs, links.flatten().to_numpy())
            borders = links.offsets.to_numpy() - links.offsets[0].as_py()
            sums = [np.diff(np.append(0, np.cumsum(values[places]))[borders]) for values in (best, n)]
            n_links = pa.array(np.diff(borders).astype(np.int64))  # each group ends in one link
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], n_links, n_links, *map(pa.array, sums), batch.column("groups_sha256")],
                [column.split()[0] for column in _RATED.split(", ")])

    return aligned.select("doc_id", "n_a", "n_b", "links", "groups_sha256").mapInArrow(rate, _RATED)


def _ids(path: str) -> int:
    return len(SentencePieceProcessor(model_file=path))
