"""Typed trips stored once and kept in step with the raw trip files.

A store holds the rows of every file, parsed, and a list of files: how many rows each had, a digest of
their contents, and the load that its rows came with. A refresh compares the digests of the files now
there with that list and parses new and changed files only. Nothing that was stored is ever changed:
a refresh adds the rows of one load, then a new version of the list, whose single file makes them
count. So one that stops part way leaves the store as it was, and readers see one version throughout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import trips as TR
from farelens.operators.ingest import read_or_none

_FILES = ("src_file string, rows bigint, digest_a decimal(38,0), digest_b decimal(38,0), load string, "
          "trips bigint, rejected bigint, version int")
_DIGEST = ["rows", "digest_a", "digest_b"]


class StaleTripStore(RuntimeError):
    """The stored trips no longer match the raw trip files."""


def file_digests(raw: DataFrame) -> DataFrame:
    """``src_file, rows, digest_a, digest_b``: equal for files with the same rows equally often."""
    columns = [c for c in TR.RAW_TRIP_COLUMNS if c in raw.columns]
    # a hash skips nulls, so where they are is hashed as well
    values = [*columns, *[F.col(c).isNull() for c in columns]]

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("decimal(38,0)")

    return raw.groupBy("src_file").agg(F.count("*").alias("rows"), total(0).alias("digest_a"),
                                       total(1).alias("digest_b"))


def _stored_rows(raw: DataFrame) -> DataFrame:
    """Typed trips, and rejected rows with their raw values and reasons."""
    parsed = TR.parse_trips(raw, keep=TR.RAW_TRIP_COLUMNS)
    unlicensed = F.col("hack_license").eqNullSafe(F.lit(""))
    errors = F.when(unlicensed, F.concat(F.array(F.lit("hack_license")), "errors")).otherwise(F.col("errors"))
    checked = parsed.withColumn("errors", errors).withColumn("is_rejected", F.size("errors") > 0)
    kept = F.when(F.col("is_rejected"), F.struct(*TR.RAW_TRIP_COLUMNS))
    return checked.select(*TR.TRIP_COLUMNS, "errors", kept.alias("raw"), "is_rejected")


class TripStore:
    """The stored trips in folder ``root``, which every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def files(self) -> DataFrame:
        """The files of the current version of the store; none if it was never filled."""
        files = read_or_none(self.spark, f"{self.root}/files")
        if files is None:
            return self.spark.createDataFrame([], _FILES)
        version = files.agg(F.max("version")).first()[0]
        return files.where(F.col("version") == F.lit(version))

    def changes(self, raw: DataFrame) -> DataFrame:
        """``src_file, change`` of every file now there or stored, with what is known of it.

        ``change`` is ``added``, ``removed``, ``replaced`` or ``unchanged``.
        """
        now, stored = file_digests(raw).alias("now"), self.files().alias("stored")
        same = F.lit(True)
        for column in _DIGEST:
            same &= F.col(f"now.{column}") == F.col(f"stored.{column}")
        change = (F.when(F.col("stored.rows").isNull(), "added").when(F.col("now.rows").isNull(), "removed")
                  .when(same, "unchanged").otherwise("replaced"))
        return now.join(stored, "src_file", "full").select(
            "src_file", change.alias("change"), *[f"now.{c}" for c in _DIGEST], "load", "trips", "rejected",
            F.coalesce("version", F.lit(0)).alias("version"))

    def refresh(self, raw: DataFrame) -> DataFrame:
        """Bring the store in step with ``raw``; returns ``src_file, change, trips, rejected``.

        ``raw`` has the raw trip columns as text and ``src_file``. A removed file has no rows left.
        Refreshing again from the same files changes nothing.
        """
        load = uuid.uuid4().hex
        found = f"{self.root}/changes/{load}"
        self.changes(raw).write.parquet(found)
        changes = self.spark.read.parquet(found)
        fresh = changes.where("change in ('added', 'replaced')")
        summary = changes.select("src_file", "change", *[
            F.when(F.col("change") == "unchanged", F.col(c)).otherwise(0).alias(c) for c in ("trips", "rejected")])
        if not changes.where("change <> 'unchanged'").limit(1).count():
            return summary
        _stored_rows(raw.join(fresh.select("src_file"), "src_file", "left_semi")).write.mode("append") \
            .partitionBy("is_rejected").parquet(f"{self.root}/rows/load={load}")
        counts = self._rows().where(F.col("load") == load).groupBy("src_file").agg(
            F.count_if(~F.col("is_rejected")).alias("trips"), F.count_if("is_rejected").alias("rejected"))
        version = (changes.agg(F.max("version")).first()[0] or 0) + 1
        files = (fresh.drop("trips", "rejected", "load").join(counts, "src_file")
                 .withColumn("load", F.lit(load))
                 .unionByName(changes.where("change = 'unchanged'")).drop("change")
                 .withColumn("version", F.lit(version)))
        files.coalesce(1).write.mode("append").partitionBy("version").parquet(f"{self.root}/files")
        return summary.drop("trips", "rejected").join(
            self.files().select("src_file", "trips", "rejected"), "src_file", "left").na.fill(
            0, ["trips", "rejected"])

    def _rows(self) -> DataFrame:
        raw = self.spark.createDataFrame([], ", ".join(f"{c} string" for c in [*TR.RAW_TRIP_COLUMNS, "src_file"]))
        schema = _stored_rows(raw).schema.add("load", "string")
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows")

    def _current(self) -> DataFrame:
        return self._rows().join(self.files().select("src_file", "load"), ["src_file", "load"], "left_semi")

    def trips(self) -> DataFrame:
        """The typed trips of all stored files."""
        return self._current().where("not is_rejected").select(*TR.TRIP_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The rejected rows of all stored files: raw values, file and reasons."""
        return self._current().where("is_rejected").select("raw.*", "src_file", "errors")

    def current_trips(self, raw: DataFrame) -> DataFrame:
        """The stored trips, for a report; ``StaleTripStore`` if ``raw`` has changed since the refresh."""
        stale = self.changes(raw).where("change <> 'unchanged'").select("src_file").limit(5).collect()
        if stale:
            raise StaleTripStore(f"refresh the trip store first: changed files {[r.src_file for r in stale]}")
        return self.trips()
