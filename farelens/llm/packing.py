"""Packing documents into training sequences by multiway number differencing.

A document fills as many whole sequences as it can. The parts that are left are packed in blocks:
each part begins as a partition of its own, and the two partitions with the largest imbalance are
merged, the fuller windows of one with the emptier windows of the other, until one is left
(Karmarkar and Karp's differencing method). Its windows are nearly equal. If the fullest exceeds
the capacity, the block is packed again into more windows.

Texts stay where they are: every task packs what it reads, and holds one block at a time.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farelens.llm.tokens import ID, small_batches, text_encoder

CAPACITY = 1024
PART = CAPACITY // 4  # what is left of a document is cut into parts of this many tokens
BLOCK_WINDOWS = 192  # windows that are packed together
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` lists of nearly equal total size; returns item positions."""
    # a partition: (-imbalance, tie-break, totals in falling order, lists of items)
    heap = [(-size, i, np.array([size] + [0] * (windows - 1)),
             [[i]] + [[]] * (windows - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, totals, lists = heapq.heappop(heap)
        _, _, others, other_lists = heapq.heappop(heap)
        totals = totals + others[::-1]
        order = np.argsort(-totals, kind="stable")
        joined = [a + b if a and b else a or b for a, b in zip(lists, reversed(other_lists))]
        totals = totals[order]
        heapq.heappush(heap, (int(totals[-1] - totals[0]), tie, totals, [joined[i] for i in order]))
    return heap[0][3] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity`` for items that are no larger, as lists of positions."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = differencing(sizes, windows)
        fullest = max((sum(sizes[i] for i in window) for window in packed), default=0)
        if fullest <= capacity:
            return packed
        windows += max(1, windows * (fullest - capacity) // (8 * capacity))


class _Packer:
    """Collects the parts of one task and gives packed pieces out, block by block."""

    def __init__(self, first_sequence: int):
        self.sequence = first_sequence
        self.parts: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document's ids; give out the sequences that it fills alone."""
        total = len(ids)
        start = 0
        while start < total:
            length = min(CAPACITY if total - start >= CAPACITY else PART, total - start)
            piece = (doc_id, start, length, zlib.crc32(ids[start:start + length]), total)
            start += length
            if length == CAPACITY:
                yield (*piece, self.sequence, 0)
                self.sequence += 1
            else:
                self.parts.append(piece)
                self.tokens += length

    def flush(self) -> Iterator[tuple]:
        """Pack the parts that have been collected."""
        for window in pack([part[2] for part in self.parts], CAPACITY):
            offset = 0
            for i in window:
                yield (*self.parts[i], self.sequence, offset)
                offset += self.parts[i][2]
            self.sequence += bool(window)
        self.parts, self.tokens = [], 0


def packed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Every document as pieces of sequences that hold at most 1024 tokens.

    ``docs`` needs ``doc_id, text``; other columns are ignored. A document is the ids of its text
    (none for null) and ``end_id``. A piece has its place in the document (``start, length``), the
    CRC of its ids as little-endian unsigned 32-bit integers, the document's number of ids, and its
    place in a sequence (``sequence_id, offset``). Sequence ids are unique, not gapless. Rows that
    repeat are packed as often as they occur; an empty table gives no pieces.
    """
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def as_batch(pieces: list[tuple]) -> pa.RecordBatch:
        columns = zip(*pieces) if pieces else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        packer = _Packer(TaskContext.get().partitionId() << 32)
        for batch in small_batches(batches):
            pieces = []
            ids, ends = encoder.encode_batch(batch.column("text"))
            start = 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends):
                pieces += packer.add(doc_id, np.append(ids[start:end], end_id).astype(ID))
                start = end
                if packer.tokens >= BLOCK_WINDOWS * CAPACITY:
                    pieces += packer.flush()
            yield as_batch(pieces)
        yield as_batch(list(packer.flush()))

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
