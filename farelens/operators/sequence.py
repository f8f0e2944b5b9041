"""Number rows within groups in a fixed order without putting a group in one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a key holding
a large share of the data (a placeholder licence, say) becomes one huge task. Here the rows are
range-partitioned on the whole sort key instead, which lets a hot key span many partitions, then
numbered in two steps:

1. inside each partition, rows of a key are contiguous, so the local number is the distance
   from the key's first row there (from ``monotonically_increasing_id``);
2. a small table of per-(partition, key) counts gives, by a running sum over partitions, how
   many rows of the key precede each partition.

A value of the following row of the same key can be added as well: inside a partition it comes from
the next row, and for the last row of a key there, from the key's first row in a later partition.

The numbered rows are checkpointed so that a recomputation after a lost executor sees the same
ids, and the offsets join back through a broadcast when their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 2_000_000


def number_within_groups(df: DataFrame, key: str, order: list[Column | str], out: str = "seq",
                         partitions: int | None = None,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                         checkpoint: bool = True, following: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based place of each row among the rows of its ``key`` in ``order``.

    With ``following``, the column ``next_<following>`` has that column's value in the next row of the
    key; it is null in the last one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(key)] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *sort_key)
              .sortWithinPartitions(*sort_key)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    if checkpoint:
        checkpoint_root(spark)
        ranged = ranged.checkpoint(eager=True)
    shown = F.col(following) if following else F.lit(None)
    if following:
        rows = Window.partitionBy("_pid", key).orderBy("_mid")
        ranged = ranged.withColumn(f"next_{following}", F.lead(following).over(rows))
    chunks = ranged.groupBy("_pid", key).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"),
        F.min_by(shown, "_mid").alias("_shown"))
    before = Window.partitionBy(key).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    border = F.lead("_shown").over(Window.partitionBy(key).orderBy("_pid"))
    offsets = chunks.select("_pid", key, "_first", "_cnt", border.alias("_border"),
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"))
    if chunks.count() <= broadcast_rows:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, on=["_pid", key], how="inner")
    place = F.col("_mid") - F.col("_first") + 1
    if following:
        joined = joined.withColumn(f"next_{following}", F.when(
            place == F.col("_cnt"), F.col("_border")).otherwise(F.col(f"next_{following}")))
    return joined.withColumn(out, (F.col("_before") + place).cast("bigint")).drop(
        "_pid", "_mid", "_first", "_before", "_cnt", "_border")
