"""Delivered CSV files read as numbered lines. All file contents are made up for the tests."""

from __future__ import annotations

import datetime
import os

from cardflow.sources import folders


def _write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(data)


def _lines(frame):
    found = {}
    for r in sorted(frame.collect(), key=lambda r: (r["file_name"], r["line_no"])):
        found.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return found


def test_every_physical_line_is_numbered(spark, scratch):
    _write(f"{scratch}/in", "clients_20260105_004.csv", b'\nid,name\r\n1," a\n b" \r\n\r2,x')
    _write(f"{scratch}/in/sub", "notes 1+a%.csv", b"only\n")
    table = folders.load_folder(spark, f"{scratch}/in", f"{scratch}/table")
    assert _lines(table) == {
        "clients_20260105_004.csv": [(1, ""), (2, "id,name"), (3, '1," a'), (4, ' b" '), (5, ""), (6, "2,x")],
        "notes 1+a%.csv": [(1, "only")],
    }
    named = {
        r["file_name"]: (r["feed"], r["cut"])
        for r in table.selectExpr("file_name", "feed", "unix_seconds(cut_at) AS cut").distinct().collect()
    }
    cut = int(datetime.datetime(2026, 1, 5, tzinfo=datetime.timezone.utc).timestamp())
    assert named == {"clients_20260105_004.csv": ("clients", cut), "notes 1+a%.csv": (None, None)}


def test_numbers_run_on_across_splits(spark, scratch):
    want = [f"{i}," + "x" * (i % 37) for i in range(1, 5001)]
    _write(f"{scratch}/in", "financial_20260112_001.csv", "\n".join(want).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        frame = folders.read_folder(spark, f"{scratch}/in")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert _lines(frame) == {"financial_20260112_001.csv": list(enumerate(want, 1))}


def test_stream_takes_each_new_file_once(spark, scratch):
    for name in ("clients_20260105_001.csv", "clients_20260112_001.csv"):
        _write(f"{scratch}/in", name, b"id\n1\n")
        folders.start_folder_load(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/progress").awaitTermination()
    assert _lines(spark.read.parquet(f"{scratch}/table")) == {
        "clients_20260105_001.csv": [(1, "id"), (2, "1")], "clients_20260112_001.csv": [(1, "id"), (2, "1")],
    }
