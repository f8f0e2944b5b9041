"""Token ids of documents in succinct files that answer queries without being unpacked.

A file is a wavelet matrix: one plane of bits for each bit of the ids, from the highest. Below a
plane, the ids with a 0 come first, then those with a 1, both in their order. Counting bits in a
plane (rank) and finding the n-th (select) are enough to read any token, count a token's
occurrences and find them. An id takes about as many bits as the largest id of the file.

The files are the ``content`` of a Parquet table, one row a file, so they live in any store that
Spark can write, appear only when their task has succeeded, and can be read one at a time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.tokens import ID, small_batches, text_encoder

FILE_TOKENS = 1 << 21  # a file is closed after the document that reaches this many ids
BLOCK_BITS = 512
NO_DOC_ID = -(1 << 63)  # stands for a null doc_id in a file

_MAGIC = b"WVM1"
_HEAD = "<4sIQQ"  # magic, planes, documents, tokens


class WaveletMatrix:
    """A sequence of unsigned 32-bit ids as bit planes."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes  # each plane: packed bits, lowest bit first
        step = BLOCK_BITS // 8
        # ones before every block of each plane, and zeros in the plane
        self.before = [np.concatenate([[0], np.cumsum(np.add.reduceat(
            np.bitwise_count(plane).astype(np.int64), np.arange(0, len(plane), step)))])
            if len(plane) else np.zeros(1, np.int64) for plane in planes]
        self.zeros = [size - int(before[-1]) for before in self.before]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(max(int(ids.max(initial=0)).bit_length(), 1))):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, ID)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | np.uint32(1 << level)
            ids = above
        return ids

    def _ones(self, level: int, end: int) -> int:
        """Ones in the first ``end`` bits of a plane."""
        block = end // BLOCK_BITS
        part = self.planes[level][block * BLOCK_BITS // 8:(end + 7) // 8].copy()
        if end % 8 and len(part):
            part[-1] &= (1 << end % 8) - 1
        return int(self.before[level][block]) + int(np.bitwise_count(part).sum())

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        found = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level][position // 8] >> position % 8 & 1
            ones = self._ones(level, position)
            position = zeros + ones if one else position - ones
            found = found << 1 | int(one)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token among the first ``end`` ids lie below the last plane."""
        start, levels = 0, len(self.planes)
        if token >> levels:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, start), self._ones(level, end)
            if token >> levels - 1 - level & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs among the first ``end`` ids, or among all."""
        start, stop = self._range(token, self.size if end is None else min(end, self.size))
        return stop - start

    def find(self, token: int, n: int) -> int:
        """The position of the n-th occurrence of a token, from 0."""
        start, stop = self._range(token, self.size)
        if not 0 <= n < stop - start:
            raise IndexError(n)
        position = start + n
        for level in reversed(range(len(self.planes))):
            one = token >> len(self.planes) - 1 - level & 1
            position = self._select(level, one, position - self.zeros[level] * one)
        return position

    def _select(self, level: int, one: int, n: int) -> int:
        """The position of the n-th 1 or 0 of a plane, from 0."""
        before = self.before[level]
        if not one:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.size) - before
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK_BITS // 8:][:BLOCK_BITS // 8],
                             bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[n - before[block]])


def to_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents: their ids, where each ends among the tokens, and the matrix."""
    matrix = WaveletMatrix.of(ids)
    return b"".join([struct.pack(_HEAD, _MAGIC, len(matrix.planes), len(doc_ids), len(ids)),
                     doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(),
                     *[plane.tobytes() for plane in matrix.planes]])


def from_file(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """``doc_ids, ends, matrix`` of a file."""
    magic, planes, docs, tokens = struct.unpack_from(_HEAD, content)
    if magic != _MAGIC:
        raise ValueError("not a wavelet matrix file")
    at = struct.calcsize(_HEAD)
    doc_ids, ends = (np.frombuffer(content, kind, docs, at + i * 8 * docs)
                     for i, kind in enumerate(("<i8", "<u8")))
    at, size = at + 16 * docs, -(-tokens // 8)
    return doc_ids, ends, WaveletMatrix(tokens, [
        np.frombuffer(content, np.uint8, size, at + i * size) for i in range(planes)])


def write_documents(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Write the ids of every text, each document closed by ``end_id``, in ascending doc_id order.

    ``docs`` needs ``doc_id, text``; other columns are ignored. Null texts are empty and null ids
    come first. The table at ``path`` has ``part, piece`` (their order is the order of the files),
    ``tokens`` and ``content``. A task holds the documents of one file at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        doc_ids, lengths, parts, tokens, piece = [], [], [], 0, 0

        def file() -> pa.RecordBatch:
            content = to_file(np.array(doc_ids, np.int64), np.cumsum(lengths),
                              np.concatenate(parts))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "piece": pa.array([piece], pa.int32()), "tokens": [tokens], "content": [content]})

        for batch in small_batches(batches):
            ids, ends = encoder.encode_batch(batch.column("text"))
            start = 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends):
                parts += [ids[start:end], np.array([end_id], ID)]
                doc_ids.append(NO_DOC_ID if doc_id is None else doc_id)
                lengths.append(end - start + 1)
                tokens += int(lengths[-1])
                start = end
                if tokens >= FILE_TOKENS:
                    yield file()
                    doc_ids, lengths, parts, tokens, piece = [], [], [], 0, piece + 1
        if doc_ids:
            yield file()

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part int, piece int, tokens bigint, content binary").write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; the CRC is that of the ids as
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, piece, content in zip(*[column.to_pylist() for column in batch.columns]):
                doc_ids, ends, matrix = from_file(content)
                ids, starts = matrix.ids(), np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NO_DOC_ID),
                    "part": pa.array([part] * len(ends), pa.int32()),
                    "piece": pa.array([piece] * len(ends), pa.int32()),
                    "within": starts, "n_tokens": ends.astype(np.int64) - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in
                                           zip(starts, ends.astype(np.int64))], pa.int64())})

    files = spark.read.parquet(path)
    # one narrow row for each file
    before = files.select("part", "piece", (F.sum("tokens").over(
        Window.orderBy("part", "piece")) - F.col("tokens")).alias("before"))
    docs = files.select("part", "piece", "content").mapInArrow(
        run, "doc_id bigint, part int, piece int, within bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(before, ["part", "piece"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
