"""Distributed order statistics.

``exact_median`` finds the exact median (mean of the two middle values for an even count)
without gathering the column into one task: an approximate quantile sketch, which merges
partial results from every partition, brackets the middle ranks, and only the distinct values
inside that narrow bracket are counted and brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKETCH_ACCURACY = 100_000


def _bracket(df: DataFrame, col: str, n: int) -> tuple[float, float]:
    # percentile_approx has rank error at most n / accuracy; widen by twice that.
    eps = 2.0 / _SKETCH_ACCURACY
    lo_q, hi_q = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
    row = df.agg(F.percentile_approx(col, [lo_q, hi_q], _SKETCH_ACCURACY).alias("q")).collect()[0]
    return float(row.q[0]), float(row.q[1])


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null values of ``col``, or None when there are none."""
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    lo, hi = _bracket(vals, "v", n)
    below = vals.where(F.col("v") < F.lit(lo)).count()
    counts = (vals.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")).orderBy("v").collect())
    wanted = [(n - 1) // 2, n // 2]
    found: list[float] = []
    seen = below
    for r in counts:
        for k in wanted[len(found):]:
            if seen <= k < seen + r.c:
                found.append(float(r.v))
            else:
                break
        seen += r.c
        if len(found) == 2:
            break
    if len(found) < 2:
        raise RuntimeError("median bracket missed the middle ranks")
    return (found[0] + found[1]) / 2.0
