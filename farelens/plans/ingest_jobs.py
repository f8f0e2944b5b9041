"""Jobs that load raw trip files: CSV text, typed tables, incremental loads and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import ingest as I
from farelens.plans import common as C
from farelens.session import run_folder
from farelens.sources.csv_text import read_trip_csv_lines
from farelens.sources.tables import read_table, write_table

DEFAULT_FILES_PER_RUN = 8
DEFAULT_MERGE_BATCHES = 4


def read_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip CSV files held as text lines, read by header name into all-text rows."""
    return read_trip_csv_lines(read_table(spark, data_dir, "trip_csv_lines"))


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip table partitioned by pickup date, plus a quarantine of rejected rows.

    Writes ``trips``, ``quarantine`` and ``counts`` (input, written and quarantined rows)
    under a fresh run folder and returns the typed trips.
    """
    out = run_folder(spark, "ingest_trip_files")
    counts = I.load_trip_files(C.raw_trips(spark, data_dir), f"{out}/trips", f"{out}/quarantine")
    write_table(spark.createDataFrame([counts]), f"{out}/counts")
    return spark.read.parquet(f"{out}/trips").select(*I.TR.TRIP_COLUMNS)


def ingest_trip_files_incremental(spark: SparkSession, data_dir: str,
                                  files_per_run: int = DEFAULT_FILES_PER_RUN) -> DataFrame:
    """Load trip files a few per run until none is pending, then offer them all again.

    Progress lives in a log beside the tables, so each run resumes where the last one stopped
    and a file offered again adds nothing.
    """
    loader = I.IncrementalTripLoader(spark, run_folder(spark, "ingest_trip_files_incremental"))
    raw = C.raw_trips(spark, data_dir)
    while loader.run(raw, files_per_run):
        pass
    loader.load(raw, [])
    return loader.trips()


def merge_trip_batch(spark: SparkSession, data_dir: str,
                     batches: int = DEFAULT_MERGE_BATCHES) -> DataFrame:
    """Upsert trip files in ascending name order, in ``batches`` steps, into a keyed table.

    Each key keeps a row of the greatest file holding it and its number of raw versions. The
    last batch is merged twice to show that re-merging changes nothing.
    """
    table = I.TripVersionTable(spark, run_folder(spark, "merge_trip_batch"))
    raw = C.raw_trips(spark, data_dir)
    files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())
    size = max(1, -(-len(files) // batches))
    chunks = [files[i:i + size] for i in range(0, len(files), size)]
    for chunk in chunks:
        table.merge(raw, chunk)
    final = table.merge(raw, chunks[-1] if chunks else [])
    if final is None:
        return spark.createDataFrame([], raw.schema).select(*I.MERGE_KEY)
    return final.select(*I.MERGE_KEY, "src_file", "versions",
                        *[c for c in final.columns if c not in
                          (*I.MERGE_KEY, "src_file", "versions")])
