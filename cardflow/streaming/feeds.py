"""Continuous loads of landing feed files with Structured Streaming.

Landed files arrive in a landing folder as Parquet files of lines (the columns
of ``schemas.FEED_LINE_SCHEMA``), each delivered file whole inside one landed
file, so a file becomes visible all at once. The file source records in its
checkpoint which files every micro-batch read, so each landed file is read
exactly once across stops and restarts.

Writes are idempotent per micro-batch: every batch writes to a folder named
by its batch id with overwrite, so a batch that is replayed after a crash
replaces its own earlier partial output instead of adding to it. Readers use
the ``read_*`` helpers, which drop the batch column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow import schemas
from cardflow.functions.text import check_terms, contains_any
from cardflow.operators import history
from cardflow.schemas import FeedLayout
from cardflow.sources import feed, versioned

BATCH_COLUMN = "batch_id"


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed feed lines; optionally at most ``files_per_batch`` landed files per batch."""
    reader = spark.readStream.schema(schemas.FEED_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    layout: FeedLayout,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Load every data line of one feed's landed files into a typed table, once each.

    Every data line becomes a typed row (unreadable fields NULL) with its file
    name, line number and cut. Lines the quarantine rules reject are also
    written, with their reason, to ``quarantine_dir``. Both writes of a batch
    read one cached copy of the batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_lines(batch, layout).persist()
        try:
            classified.select("file_name", "line_no", *layout.names, "cut_at").write.mode(
                "overwrite"
            ).parquet(_batch_path(table_dir, batch_id))
            classified.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "feed", "line", "reason"
            ).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
        finally:
            classified.unpersist()

    stream = landed_lines(spark, landing_dir).where(F.col("feed") == layout.feed)
    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Everything written by a batch-partitioned stream output, without the batch column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root).drop(BATCH_COLUMN)


# Salt buckets of the streaming extract join: each client's accounts are spread over this many state keys.
STREAM_SALT_BUCKETS = 16


def start_extract_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    countries: Iterable[str] = schemas.DEFAULT_COUNTRIES,
    available_now: bool = True,
    salt_buckets: int = STREAM_SALT_BUCKETS,
) -> StreamingQuery:
    """The extract run continuously: a stream-stream inner join of clients and accounts on id.

    Both sides are kept in the join's state, so a financial file landing before
    its client file still yields its rows once the client file lands. Output
    goes to a Parquet file sink, whose commit log makes each row appear exactly
    once across restarts. The state keeps every matching client and every
    account row; use the RocksDB state store provider for large feeds.

    The join key is (id, salt): each account row takes a salt from a hash of
    the row, and each (already country-filtered, so few) client row is copied
    once per salt. A client holding a large share of all cards therefore has
    its state and its join work spread over ``salt_buckets`` keys instead of one.
    """
    terms = check_terms(countries)
    lines = landed_lines(spark, landing_dir)
    clients = (
        feed.parse_lines(lines, schemas.CLIENTS)
        .where(F.col("id").isNotNull() & contains_any(F.col("country"), terms))
        .select("id", "email", "country")
    )
    accounts = (
        feed.parse_lines(lines, schemas.FINANCIAL)
        .where(F.col("id").isNotNull())
        .select(
            "id",
            F.col("cc_t").alias("credit_card_type"),
            F.col("cc_n").alias("credit_card_number"),
            F.col("cc_mc").alias("credit_card_currency"),
            F.col("a").alias("active"),
            F.col("ac_t").alias("account_type"),
        )
    )
    buckets = F.lit(salt_buckets).cast("long")
    salted_clients = clients.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1))
    )
    salted_accounts = accounts.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in accounts.columns]), buckets)
    )
    joined = salted_clients.join(salted_accounts, ["id", "_salt"]).select(*schemas.EXTRACT_COLUMNS)
    writer = joined.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


def start_client_merge_stream(
    spark: SparkSession,
    landing_dir: str,
    stored_clients: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the client table merged as client files land, late files never overwriting newer data.

    The stored clients are written once, as the table's base. Each micro-batch then adds only
    the latest versions among its own clean lines, so its cost follows the batch and not the
    table. Every row keeps its delivery order, by which ``read_merged_table`` picks the current
    ones. A replayed batch rewrites its own folder, so restarts never merge a file twice.
    ``compact_merged_table`` folds the batches into a new base now and then.
    """
    keys = ("id",)
    columns = schemas.CLIENTS.names

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not versioned.committed_versions(batch.sparkSession, table_dir):
            stored = history.stored_versions(stored_clients, keys, columns)
            versioned.publish(history.pick_latest(stored, keys), table_dir, version=0)
        classified = feed.classify_lines(batch, schemas.CLIENTS).persist()
        try:
            classified.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "feed", "line", "reason"
            ).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))
            clean = classified.where(F.col("reason").isNull())
            latest = history.pick_latest(history.delivered_versions(clean, keys, columns), keys)
            versioned.publish(latest, _changes_dir(table_dir), version=batch_id)
        finally:
            classified.unpersist()

    stream = landed_lines(spark, landing_dir).where(F.col("feed") == schemas.CLIENTS.feed)
    return _start(stream.writeStream.foreachBatch(merge_batch), checkpoint_dir, available_now)


def _changes_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/changes"


def _merged_versions(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The current version of every client, and the first batch that is not among them.

    Base ``n`` holds every batch below ``n``; later batches are merged in here.
    """
    bases = versioned.committed_versions(spark, table_dir)
    if not bases:
        return None, 0
    base = bases[-1]
    changes = _changes_dir(table_dir)
    later = [n for n in versioned.committed_versions(spark, changes) if n >= base]
    table = spark.read.parquet(versioned.version_path(table_dir, base))
    if not later:
        return table, base
    delivered = spark.read.parquet(*[versioned.version_path(changes, n) for n in later])
    return history.pick_latest(table.unionByName(delivered), ("id",)), later[-1] + 1


def compact_merged_table(spark: SparkSession, table_dir: str) -> None:
    """Write a new base that holds all batches merged so far, so that reads have less to merge.

    It may run beside the stream: batches that end meanwhile belong to the next base. Earlier
    bases and batches stay on storage for readers that still use them.
    """
    merged, next_batch = _merged_versions(spark, table_dir)
    if merged is not None and next_batch not in versioned.committed_versions(spark, table_dir):
        versioned.publish(merged, table_dir, version=next_batch)


def read_merged_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current merged client table kept by ``start_client_merge_stream``."""
    current, _ = _merged_versions(spark, table_dir)
    return None if current is None else current.select("_row.*")
