"""CSV text reading, typed ingest, restartable incremental loads and keyed upserts."""

from __future__ import annotations

import uuid

from conftest import RAW_COLUMNS, raw_frame, raw_row
from pyspark.sql import functions as F

from farelens.operators import ingest as I
from farelens.session import checkpoint_root
from farelens.sources.csv_text import read_trip_csv_lines

HEADER = ",".join(RAW_COLUMNS[:-1])


def test_csv_lines_by_header_name(spark):
    # made-up file lines: spaced header, reordered columns, quotes, short and extra fields
    spaced = ", ".join(["hack_license", "medallion"] + RAW_COLUMNS[2:-1])
    lines = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, '"M1","L1","CMT",1,"",2019-01-01 00:00:00,2019-01-01 00:10:00,1,600,.70,'
                     '-73.9,40.7,-73.8,40.8\r'),
        ("a.csv", 3, ""),
        ("a.csv", 4, "M2,L2,VTS,1,N,2019-01-01 00:00:00,2019-01-01 00:10:00, 2,600,1.0,-73.9,40.7"),
        ("b.csv", 1, spaced),
        ("b.csv", 2, "L3,M3,CMT,1,N,2019-01-02 00:00:00,2019-01-02 00:10:00,1,600,1.0,-73.9,"
                     "40.7,-73.8,40.8,"),
    ]
    df = spark.createDataFrame(lines, "src_file string, line_no long, line string")
    rows = {(r.src_file, r.line_no): r for r in read_trip_csv_lines(df).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    a2 = rows[("a.csv", 2)]
    assert (a2.medallion, a2.vendor_id, a2.store_and_fwd_flag, a2.trip_distance,
            a2.dropoff_latitude) == ("M1", "CMT", None, ".70", "40.8")
    a4 = rows[("a.csv", 4)]
    assert a4.passenger_count == " 2" and a4.dropoff_longitude is None
    b2 = rows[("b.csv", 2)]
    assert (b2.medallion, b2.hack_license, b2.dropoff_latitude) == ("M3", "L3", "40.8")


def _raw(spark):
    rows = []
    for f in range(6):
        name = f"trips_2019_0{f + 1}_t0000.csv"
        for k in range(5):
            rows.append(raw_row(src_file=name, medallion=f"M{k}",
                                pickup_datetime=f"2019-0{f + 1}-0{k + 1} 10:00:00",
                                dropoff_datetime=f"2019-0{f + 1}-0{k + 1} 10:20:00"))
        rows.append(raw_row(src_file=name, trip_distance="bad"))
        rows.append(raw_row(src_file=name, hack_license=""))
    return raw_frame(spark, rows)


def _root(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_typed_ingest_counts(spark):
    root = _root(spark, "ingest")
    counts = I.load_trip_files(_raw(spark), f"{root}/t", f"{root}/q")
    assert counts == {"input": 42, "written": 30, "quarantined": 12}
    parts = spark.read.parquet(f"{root}/t").select("pickup_date").distinct().count()
    assert parts == 30


def test_incremental_load_survives_a_stop(spark):
    raw = _raw(spark)
    loader = I.IncrementalTripLoader(spark, _root(spark, "incremental"))
    first = loader.run(raw, max_files=2)
    assert len(first) == 2
    # a run that wrote rows but stopped before recording its files
    pending = loader.pending_files(raw)
    batch = raw.where(F.col("src_file").isin(*pending[:2]))
    loader._write(I.typed_rows(batch), loader.table)
    while loader.run(raw, max_files=3):
        pass
    loader.load(raw, first)
    assert loader.trips().count() == 30
    assert spark.read.parquet(loader.quarantine).count() == 12
    assert loader.pending_files(raw) == []


def test_merge_keeps_latest_file_and_is_idempotent(spark):
    rows = [raw_row(src_file="f1", passenger_count="1"), raw_row(src_file="f2",
                                                                passenger_count="2"),
            raw_row(src_file="f3", medallion="other"), raw_row(src_file="f2",
                                                              passenger_count="2")]
    raw = raw_frame(spark, rows)
    table = I.TripVersionTable(spark, _root(spark, "merge"))
    table.merge(raw, ["f2"])
    table.merge(raw, ["f1", "f3"])
    out = {r.medallion: r for r in table.merge(raw, ["f2", "f3"]).collect()}
    assert out["M1"].src_file == "f2" and out["M1"].passenger_count == "2"
    assert out["M1"].versions == 3 and out["other"].versions == 1
    assert table.current().count() == 2


def test_csv_files_on_storage(spark, tmp_path):
    from farelens.sources.csv_text import read_trip_csv_files
    # made-up trip files: one with spaces after the header commas
    header = ", ".join(RAW_COLUMNS[:-1])
    row = "M9,L9,CMT,1,N,2019-01-01 00:00:00,2019-01-01 00:10:00,1,600,.70,-73.9,40.7,-73.8,40.8"
    (tmp_path / "trips_2019_01_z0000.csv").write_text(header + "\n" + row + "\n")
    (tmp_path / "trips_2019_02_z0000.csv").write_text(HEADER + "\n" + row.replace("M9", "M8")
                                                      + "\n")
    df = read_trip_csv_files(spark, str(tmp_path))
    rows = {r.src_file: r for r in df.collect()}
    assert set(rows) == {"trips_2019_01_z0000.csv", "trips_2019_02_z0000.csv"}
    assert rows["trips_2019_01_z0000.csv"].trip_distance == ".70"
    assert rows["trips_2019_02_z0000.csv"].medallion == "M8"
    assert df.columns == RAW_COLUMNS


def test_wide_csv_lines_are_read_fully(spark):
    header = ",".join([f"extra{i}" for i in range(39)] + ["medallion"])
    lines = spark.createDataFrame([("f.csv", 1, header), ("f.csv", 2, "," * 39 + "M1")],
                                  "src_file string, line_no bigint, line string")
    assert read_trip_csv_lines(lines, ["medallion"]).first().medallion == "M1"
