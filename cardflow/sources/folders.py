"""Folders of delivered CSV files as numbered raw lines, the form the audits, merges and streams read.

Spark splits large files between tasks, so a line's number is not known where it is read.
Within one split, lines keep their order and get rising ids; the lines before a split are
counted from one small row per split. No file is sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow import schemas, workspace


def _raw(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        # Spark writes names as in an address, where a plus sign stays one.
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def _numbered(raw: DataFrame) -> DataFrame:
    # Written once, because the ids must be the same in both uses below.
    rows = workspace.cut_lineage(raw.withColumn("at", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        rows.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    )
    feed = F.regexp_extract("file_name", "^([^_]*)_", 1)
    date = F.regexp_extract("file_name", r"^[^_]*_(\d{8})(?!\d)", 1)
    midnight = F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3 00:00:00Z")
    return rows.join(splits, ["path", "split"]).select(
        "file_name",
        F.when(feed.isin(*schemas.LAYOUTS), feed).alias("feed"),
        midnight.try_cast("timestamp").alias("cut_at"),
        "arrived_at",
        (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"),
        "line",
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of every file in a folder and its sub-folders, as feed lines.

    LF, CR LF and CR end a line, also inside quotes; blank lines are kept as ''. The feed and
    the cut come from the file's name (``clients_20260105_004.csv``) and are NULL where it lacks
    them; ``arrived_at`` is the file's modification time.
    """
    return _numbered(_raw(spark.read.option("recursiveFileLookup", True).text(folder)))


def load_folder(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Write a folder's lines as a new Parquet table and return it; an existing table is refused."""
    read_folder(spark, folder).write.parquet(table_dir)
    return spark.read.parquet(table_dir)


def start_folder_load(
    spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Add the lines of files that are new in the folder, each file once, then stop.

    Each micro-batch has its own sub-folder ``batch_id=<n>``, which a replay writes again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _numbered(batch).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    stream = _raw(spark.readStream.option("recursiveFileLookup", True).text(folder))
    return (
        stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )
