"""Trip CSV files held as lines of text, read by header name.

Each file's first line is its header. Lines are parsed with Spark's CSV parser (quotes removed,
doubled quotes unescaped), fields are matched to the header by name, and every value stays text.
An empty field or empty quotes give null; a short line gives null for its missing trailing
columns; extra fields are ignored; a trailing carriage return is dropped; blank lines are
skipped. Lines are joined to the header of their file; the headers are broadcast when their measured
size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.trips import RAW_TRIP_COLUMNS

BROADCAST_HEADER_BYTES = 64 << 20
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def _fields(text, width: int) -> F.Column:
    """The first ``width`` fields of a line."""
    parsed = F.from_csv(text, ", ".join(f"f{i} STRING" for i in range(width)), _CSV_OPTIONS)
    return F.array(*[F.nullif(parsed[f"f{i}"], F.lit("")) for i in range(width)])


def _text(line: str) -> F.Column:
    return F.regexp_replace(F.col(line), "\r$", "")


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines after the header that are not blank."""
    return lines.where((F.col("line_no") > 1) & (F.trim(_text("line")) != F.lit("")))


def _named_fields(data: DataFrame, headers: DataFrame, file: str,
                  columns: list[str]) -> DataFrame:
    """``data`` with its column ``text`` cut into ``columns`` by the header of its file."""
    # a header of n commas has n + 1 fields at most; the widest one decides
    commas, size = headers.agg(F.max(F.regexp_count("text", F.lit(","))),
                               F.sum(F.length("text") + F.length(file))).first()
    width = (commas or 0) + 1
    names = headers.select(
        file, F.transform(_fields(F.col("text"), width), lambda h: F.trim(h)).alias("names"))
    if (size or 0) <= BROADCAST_HEADER_BYTES:
        names = F.broadcast(names)
    keep = [c for c in data.columns if c != "text"]
    rows = data.join(names, on=file).select(
        *keep, _fields(F.col("text"), width).alias("fields"), "names")
    position = {name: F.array_position("names", F.lit(name)).cast("int") for name in columns}
    return rows.select(*keep, *[
        F.when(at > 0, F.element_at("fields", at)).alias(name) for name, at in position.items()])


def read_trip_csv_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One all-text row per non-blank data line: src_file, line_no and the trip columns.

    ``lines`` has src_file, line_no (1-based, line 1 the header) and line.
    """
    def texts(some: DataFrame) -> DataFrame:
        return some.select("src_file", "line_no", _text("line").alias("text"))

    headers = texts(lines.where(F.col("line_no") == 1)).drop("line_no")
    return _named_fields(texts(data_lines(lines)), headers, "src_file",
                         columns or RAW_TRIP_COLUMNS)


def read_trip_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Trip CSV files on storage, read by header name with every column as text.

    Each file may order its columns in its own way. Its header is the line that names trip
    columns. ``src_file`` is the name of the file each row came from.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("src_file"),
        _text("value").alias("text")).where(F.trim("text") != F.lit(""))
    words = F.split(F.regexp_replace("text", "[\" ]", ""), ",")
    is_header = F.arrays_overlap(words, F.array(*map(F.lit, RAW_TRIP_COLUMNS)))
    rows = _named_fields(lines.where(~is_header),
                         lines.where(is_header).select("path", "text").dropDuplicates(["path"]),
                         "path", RAW_TRIP_COLUMNS)
    return rows.select(*RAW_TRIP_COLUMNS, "src_file")
