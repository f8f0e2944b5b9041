"""Loading raw trip files into typed tables, once per file, and upserting trip versions.

``load_trip_files`` writes the typed trips and the quarantine of one set of files. The
incremental loader keeps a log of loaded files next to the tables: a run loads the files not
in the log, writing each file's rows into its own ``src_file`` partition with dynamic partition
overwrite, and only then records the files. A run that stops part way is simply run again: a
file whose rows were written but not logged is rewritten, not duplicated, and a logged file is
skipped.

``merge_trip_versions`` upserts batches of files into a table keyed by cab, licence and pickup
time: one aggregation per batch keeps, per key, a row of the greatest file and the number of raw
versions. Files already merged are skipped through a log, so merging one again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farelens.operators import trips as TR

MERGE_KEY = ["medallion", "hack_license", "pickup_datetime"]
_MERGE_VALUES = [c for c in TR.RAW_TRIP_COLUMNS if c not in MERGE_KEY]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def typed_rows(raw: DataFrame) -> DataFrame:
    return TR.valid_trips(TR.parse_trips(raw))


def load_trip_files(raw: DataFrame, table: str, quarantine: str) -> dict[str, int]:
    """Write valid trips partitioned by pickup date and rejected rows with their reasons.

    Returns the input, written and quarantined row counts.
    """
    typed = typed_rows(raw).withColumn("pickup_date", F.col("pickup_ts").cast("date"))
    # sorting by the partition column inside each task keeps one open file per task
    typed.sortWithinPartitions("pickup_date").write.mode("errorifexists") \
        .partitionBy("pickup_date").parquet(table)
    TR.rejected_trips(raw).write.mode("errorifexists").parquet(quarantine)
    spark = raw.sparkSession
    written = spark.read.parquet(table).count()
    quarantined = spark.read.parquet(quarantine).count()
    return {"input": raw.count(), "written": written, "quarantined": quarantined}


class IncrementalTripLoader:
    """Loads trip files that have not been loaded yet; safe to stop and run again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = f"{root}/trips"
        self.quarantine = f"{root}/quarantine"
        self.log = f"{root}/_loaded_files"

    def loaded_files(self) -> DataFrame:
        done = read_or_none(self.spark, self.log)
        if done is None:
            return self.spark.createDataFrame([], "src_file string")
        return done.select("src_file")

    def pending_files(self, raw: DataFrame) -> list[str]:
        """Files present in ``raw`` and not yet loaded, in name order (one name per file)."""
        offered = raw.select("src_file").distinct()
        todo = offered.join(self.loaded_files(), on="src_file", how="left_anti")
        return sorted(r.src_file for r in todo.collect())

    def _write(self, df: DataFrame, path: str) -> None:
        (df.sortWithinPartitions("src_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(path))

    def load(self, raw: DataFrame, files: list[str]) -> None:
        """Load ``files`` from ``raw``: rows first, then the log entries."""
        if not files:
            return
        batch = raw.where(F.col("src_file").isin(*files))
        self._write(typed_rows(batch), self.table)
        self._write(TR.rejected_trips(batch), self.quarantine)
        self.spark.createDataFrame([(f,) for f in files], "src_file string") \
            .write.mode("append").parquet(self.log)

    def run(self, raw: DataFrame, max_files: int | None = None) -> list[str]:
        """Load up to ``max_files`` pending files; returns the files loaded."""
        pending = self.pending_files(raw)
        chosen = pending if max_files is None else pending[:max_files]
        self.load(raw, chosen)
        return chosen

    def trips(self) -> DataFrame:
        return self.spark.read.parquet(self.table).select(*TR.TRIP_COLUMNS)


class TripVersionTable:
    """A trip table keyed by (medallion, hack_license, pickup_datetime), upserted by file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = f"{root}/versions"
        self.log = f"{root}/_merged_files"

    def current(self) -> DataFrame | None:
        """The latest committed version, located through the commit log."""
        log = read_or_none(self.spark, self.log)
        if log is None:
            return None
        latest = log.agg(F.max_by("version_path", "version").alias("p")).collect()[0].p
        return self.spark.read.parquet(latest)

    def merged_files(self) -> set[str]:
        log = read_or_none(self.spark, self.log)
        return set() if log is None else {r.src_file for r in log.select("src_file").collect()}

    def merge(self, raw: DataFrame, files: list[str]) -> DataFrame:
        """Upsert ``files`` (already merged ones are skipped) and return the new table."""
        files = sorted(set(files) - self.merged_files())
        cur = self.current()
        if not files:
            return cur
        batch = raw.where(F.col("src_file").isin(*files)).select(
            *MERGE_KEY, "src_file", *_MERGE_VALUES, F.lit(1).cast("bigint").alias("versions"))
        both = batch if cur is None else cur.select(*batch.columns).unionByName(batch)
        row = F.struct("src_file", *_MERGE_VALUES)
        merged = (both.groupBy(*MERGE_KEY)
                  .agg(F.max_by(row, F.col("src_file")).alias("r"),
                       F.sum("versions").cast("bigint").alias("versions"))
                  .select(*MERGE_KEY, "r.src_file", "versions",
                          *[F.col(f"r.{c}").alias(c) for c in _MERGE_VALUES]))
        path = f"{self.versions}/{uuid.uuid4().hex}"
        merged.write.parquet(path)
        # the commit: log entries naming the new version, numbered after the latest one
        log = read_or_none(self.spark, self.log)
        version = 1 if log is None else int(log.agg(F.max("version")).collect()[0][0]) + 1
        self.spark.createDataFrame(
            [(f, path, version) for f in files],
            "src_file string, version_path string, version bigint") \
            .write.mode("append").parquet(self.log)
        return self.spark.read.parquet(path)
