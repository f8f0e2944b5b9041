"""Skew-safe numbering within groups and the distributed exact median."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from farelens.operators.sequence import number_within_groups
from farelens.operators.stats import exact_median


def test_numbering_matches_a_window_with_a_hot_key(spark):
    rng = random.Random(3)
    # one key holds about a third of the rows; exact repeats included
    rows = [("hot" if rng.random() < 0.35 else f"k{rng.randint(0, 30)}", rng.randint(0, 500),
             rng.randint(0, 3)) for _ in range(3000)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "key string, t int, u int")
    got = number_within_groups(df, "key", ["t", "u"], partitions=7, following="t")
    w = Window.partitionBy("key").orderBy("t", "u")
    want = df.withColumn("seq", F.row_number().over(w).cast("bigint")).withColumn("next_t", F.lead("t").over(w))
    rows = [sorted(d.select("key", "t", "u", "seq", F.coalesce("next_t", F.lit(-1))).collect())
            for d in (got, want)]
    assert rows[0] == rows[1]
    plain = number_within_groups(df, "key", ["t", "u"], partitions=7)
    assert plain.columns == ["key", "t", "u", "seq"] and plain.count() == len(rows[0])


def test_exact_median(spark):
    rng = random.Random(9)
    for n in (1, 2, 5, 1000, 1001):
        vals = [float(rng.choice([1, 2, 2, 3, 10, rng.random() * 100])) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
        assert exact_median(df, "v") == statistics.median(vals)
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None
