"""Shards of nearly equal bytes by histogram sort.

Rows have a 63-bit sort key. The cuts between shards are found by counting: each pass sums the
exact bytes in 256 equal cells of every key range that still holds an unsettled cut, and goes on
inside the cell where the wanted number of bytes is reached. A cut settles at a cell boundary that
is within the tolerance, so most cuts settle after two or three passes over a narrow table of keys
and sizes. Only then are the rows exchanged, once, to their shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import run_folder
from farelens.sources.tables import write_table

KEY_BITS = 63
PASS_BITS = 8
GROUP_BITS = 32  # the upper bits of a key, which rows of one group have in common


def text_order_key(text: Column, row_id: Column) -> Column:
    """A sort key that puts equal texts side by side, and rows of one text in a mixed order.

    The upper 32 bits are the text's CRC, the lower 31 a hash of ``row_id``.
    """
    crc = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    return F.shiftleft(crc, 31) + F.pmod(F.xxhash64(row_id), F.lit(1 << 31))


def find_cuts(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which a new shard starts.

    ``keys`` has ``key`` (0 to 2**63 - 1) and ``size``. Each pass brings at most 256 sums for
    every unsettled cut to the driver, whatever the number of rows. Keys with the same upper 32
    bits are a group; a cut goes through it only where keeping it whole would move more than the
    tolerance, and more than one of its rows, to another shard.
    """
    cuts: dict[int, int] = {}
    inside = {i: (0, 0) for i in range(1, shards)}  # cut -> (cell, bytes below the cell)
    depth, total = 0, None
    while inside and depth < KEY_BITS:
        bits = min(PASS_BITS, KEY_BITS - depth)
        rest = KEY_BITS - depth - bits
        cells = sorted({cell for cell, _ in inside.values()})
        counted = (keys.where(F.shiftright("key", rest + bits).isin(cells)) if depth else keys)
        found = (counted.groupBy(F.shiftright("key", rest).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.max("size").alias("largest")).collect())
        sums = {row.cell: row.size for row in found}
        one_row = {row.cell: row.largest for row in found if depth + bits == GROUP_BITS}
        if total is None:
            total = sum(sums.values())
            if total == 0:
                return [(i << KEY_BITS) // shards for i in range(1, shards)]
        for i, (cell, below) in list(inside.items()):
            wanted = total * i / shards
            sub = cell << bits
            last = sub + (1 << bits) - 1
            while sub < last and below + sums.get(sub, 0) <= wanted:
                below += sums.get(sub, 0)
                sub += 1
            above = below + sums.get(sub, 0)
            nearest = sub if wanted - below <= above - wanted else sub + 1
            off = min(abs(wanted - below), abs(above - wanted))
            if off <= max(tolerance * total / shards, one_row.get(sub, 0)) or not rest:
                cuts[i] = nearest << rest
                del inside[i]
            else:
                inside[i] = (sub, below)
        depth += bits
    return [cuts[i] for i in sorted(cuts)]


def balanced_shards(df: DataFrame, key: Column, size: Column, shards: int,
                    tolerance: float = 0.01) -> DataFrame:
    """All rows of ``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there).

    The bytes of a shard differ from the mean by about ``2 * tolerance`` of it, or by one row
    where rows are larger than that. ``key`` is a non-null bigint of 63 bits; rows with equal keys
    stay together, and so do the rows of a key range that is smaller than the tolerance. A null
    ``size`` counts as 0. Columns called ``shard`` or ``slot`` are replaced; an empty table gives
    an empty result.
    """
    spark = df.sparkSession
    place = "sort_key"
    while place in map(str.lower, df.columns):
        place += "_"
    keys = write_table(df.select(key.alias("key"), F.coalesce(size, F.lit(0)).alias("size")),
                       f"{run_folder(spark, 'balanced_shards')}/keys")
    cuts = find_cuts(keys, shards, tolerance)
    starts = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    # the key is a column of its own: inside the lambda it would be computed for every cut
    shard = F.size(F.filter(starts, lambda start: start <= F.col(place)))
    order = Window.partitionBy("shard").orderBy(place, *[F.col(f"`{c}`") for c, kind in df.dtypes
                                                       if c not in ("shard", "slot")
                                                       and kind in ("bigint", "int")])
    return (df.withColumn(place, key).withColumn("shard", shard)
            .withColumn("slot", F.row_number().over(order).cast("bigint") - 1).drop(place))
