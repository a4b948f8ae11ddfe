"""Typed tables stored as Parquet in one folder, one file or folder per table.

``load(spark, folder, "client_profiles")`` reads ``<folder>/client_profiles.parquet``.
Parquet keeps column pruning and filter pushdown at the scan, so a job that
needs three client columns reads three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLIENT_PROFILES = "client_profiles"
CARD_ACCOUNTS = "card_accounts"
FEED_LINES = "feed_lines"
EXTRACT_REQUESTS = "extract_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def clients(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, CLIENT_PROFILES)


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, CARD_ACCOUNTS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, FEED_LINES)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, EXTRACT_REQUESTS)
