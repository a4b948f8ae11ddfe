"""Streaming loads: after every file has landed, the same result as the batch job.

Files land in rounds in arrival order; the stream is started, run until it has
read everything available, and stopped after each round, so every test also
restarts the stream from its checkpoint several times.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.plans.extract import extract_accounts
from cardflow.sources import feed, tables
from cardflow.streaming import feeds as streams


def land_rounds(lines, landing, rounds):
    files = lines.groupBy("file_name").agg(F.any_value("arrived_at").alias("arrived_at"))
    ranked = files.select(
        "file_name", F.row_number().over(Window.orderBy("arrived_at", "file_name")).alias("rank")
    )
    total = ranked.count()
    for r in range(rounds):
        chosen = ranked.where(
            (F.col("rank") > r * total / rounds) & (F.col("rank") <= (r + 1) * total / rounds)
        )
        lines.join(chosen.select("file_name"), "file_name", "left_semi").repartition(
            2, "file_name"
        ).write.mode("append").parquet(landing)
        yield r


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_feed_ingest_loads_each_line_once(spark, small, scratch):
    lines = tables.feed_lines(spark, small)
    for _ in land_rounds(lines, f"{scratch}/landing", 3):
        streams.start_feed_ingest(
            spark,
            f"{scratch}/landing",
            schemas.FINANCIAL,
            f"{scratch}/table",
            f"{scratch}/quarantine",
            f"{scratch}/checkpoint",
        ).awaitTermination()
    # Nothing new landed: one more restart must not add rows.
    streams.start_feed_ingest(
        spark, f"{scratch}/landing", schemas.FINANCIAL, f"{scratch}/table",
        f"{scratch}/quarantine", f"{scratch}/checkpoint",
    ).awaitTermination()
    got = streams.read_batches(spark, f"{scratch}/table")
    expected = feed.parse_lines(lines, schemas.FINANCIAL, keep=("cut_at",))
    assert rows(got) == rows(expected)
    quarantined = streams.read_batches(spark, f"{scratch}/quarantine")
    assert rows(quarantined) == rows(feed.quarantined_lines(lines).where("feed = 'financial'"))


def test_extract_stream_equals_the_batch_extract(spark, small, scratch):
    lines = tables.feed_lines(spark, small)
    for _ in land_rounds(lines, f"{scratch}/landing", 4):
        streams.start_extract_stream(
            spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
        ).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    expected = extract_accounts(
        feed.parse_lines(lines, schemas.CLIENTS), feed.parse_lines(lines, schemas.FINANCIAL)
    )
    assert rows(got) == rows(expected)


def _forget_last_commit(checkpoint):
    """Make the stream believe its last batch never finished, as after a crash mid-batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_replayed_batch_neither_loses_nor_repeats_rows(spark, small, scratch):
    lines = tables.feed_lines(spark, small)
    args = (
        f"{scratch}/landing", schemas.CLIENTS, f"{scratch}/table",
        f"{scratch}/quarantine", f"{scratch}/checkpoint",
    )
    for _ in land_rounds(lines, f"{scratch}/landing", 2):
        streams.start_feed_ingest(spark, *args).awaitTermination()
    replayed = _forget_last_commit(f"{scratch}/checkpoint")
    streams.start_feed_ingest(spark, *args).awaitTermination()
    assert os.path.exists(f"{scratch}/checkpoint/commits/{replayed}")
    got = streams.read_batches(spark, f"{scratch}/table")
    expected = feed.parse_lines(lines, schemas.CLIENTS, keep=("cut_at",))
    assert rows(got) == rows(expected)


def test_replayed_extract_batch_adds_no_rows(spark, small, scratch):
    lines = tables.feed_lines(spark, small)
    for _ in land_rounds(lines, f"{scratch}/landing", 2):
        streams.start_extract_stream(
            spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
        ).awaitTermination()
    _forget_last_commit(f"{scratch}/checkpoint")
    streams.start_extract_stream(
        spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    ).awaitTermination()
    expected = extract_accounts(
        feed.parse_lines(lines, schemas.CLIENTS), feed.parse_lines(lines, schemas.FINANCIAL)
    )
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(expected)
