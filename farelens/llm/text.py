"""Column expressions over whole texts that several jobs share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` neighbouring words, in order.

    A text with fewer words gives one hash of all its words, and a text without words gives none.
    ``words`` has to be a plain column: an expression would be evaluated again for every run.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))
