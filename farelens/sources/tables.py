"""Named parquet tables in a data folder, and table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the parquet scan.

    With ``spread``, a scan that yields fewer partitions than the cluster has cores (a small
    table in one file) is redistributed so that the per-row work after it runs in parallel.
    Large inputs already split into many partitions and are left alone.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table read back.

    Reading back cuts the lineage, so later steps start from the stored files rather than
    re-running the plan that produced them.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
