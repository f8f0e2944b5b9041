"""The nearest shape of every point, however far, by a search in growing cells.

Each step lists every edge under the cells that lie within one cell's width of it. A point looks into
its own cell only, and is done if it finds an edge nearer than that width, as no other edge can be
nearer. The others go on to cells four times as wide. So points in dense areas meet few edges, and the
number of steps grows with the logarithm of the extent.

The least distance comes first, and then the smallest key at that distance, from the same join again: both
are minima, which are taken before the shuffle, so that one row a point is moved and not one an edge it meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.spatial import edges, end_distance
from farelens.session import run_folder
from farelens.sources.tables import write_table

GROWTH = 4
SAME_DISTANCE = 1e-13  # shapes that are no farther than this beyond the nearest tie with it


def _cell(value: Column, width: float) -> Column:
    return F.floor(value / width).cast("bigint")


def _near(points: DataFrame, listed: DataFrame, width: float) -> DataFrame:
    """``points`` with the ``key`` and ``distance`` of every edge listed under their cell, or nulls."""
    return (points.withColumns({"cx": _cell(F.col("x"), width), "cy": _cell(F.col("y"), width),
                                "a_x1": F.col("x"), "a_y1": F.col("y")})
            .join(listed, ["cx", "cy"], "left")
            .select(*points.columns, "key", end_distance("a", "1", "b").alias("distance")))


def nearest_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """``points`` with the ``key`` of the nearest shape and its planar ``distance``.

    ``points`` has unique, finite ``x, y`` and any other columns; ``shapes`` comes from
    ``spatial.shapes``, and an area counts as its border. Ties go to the smallest key. Without shapes
    the result is empty.
    """
    folder = run_folder(points.sparkSession, "nearest_shapes")
    # of edges that coincide, the smallest key wins every tie
    lines = write_table(edges(shapes).groupBy(*[F.col(c).alias(f"b_{c}") for c in ("x1", "y1", "x2", "y2")])
                        .agg(F.min("shape.key").alias("key")), f"{folder}/edges")
    count, *extent = lines.agg(
        F.count("*"), *[f(f"b_{axis}1") for axis in "xy" for f in (F.min, F.max)]).first()
    if not count:
        return points.limit(0).select("*", F.lit(None).cast(shapes.schema["key"].dataType).alias("key"),
                                      F.lit(None).cast("double").alias("distance"))
    width = max(extent[1] - extent[0], extent[3] - extent[2], 1e-9) / count ** 0.5 / 2
    waiting, found, step = points.select("x", "y"), [], 0
    while step == 0 or waiting.limit(1).count():
        listed = lines
        for axis in "xy":
            ends = (f"b_{axis}1", f"b_{axis}2")
            listed = listed.withColumn(f"c{axis}", F.explode(F.sequence(
                _cell(F.least(*ends) - width, width), _cell(F.greatest(*ends) + width, width))))
        stored = write_table(
            _near(waiting, listed, width).groupBy("x", "y").agg(F.min("distance").alias("least"))
            .withColumn("done", F.coalesce(F.col("least") + SAME_DISTANCE < width, F.lit(False))),
            f"{folder}/step_{step}")
        found.append(_near(stored.where("done"), listed, width)
                     .where(F.col("distance") - F.col("least") < SAME_DISTANCE)
                     .groupBy("x", "y").agg(F.min("key").alias("key"), F.min("least").alias("distance")))
        waiting = stored.where("not done").select("x", "y")
        width *= GROWTH
        step += 1
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.union(more)
    return points.join(nearest, ["x", "y"])
