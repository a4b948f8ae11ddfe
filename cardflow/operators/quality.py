"""Data-quality reports on the client and card tables.

Every report is an aggregation that Spark computes in two phases: a partial
aggregate inside each task before the shuffle and a final one after it. So a
hot key (one corporate client holding a tenth of all cards, or one row copied
many times) costs one partial row per task in the shuffle, never its whole
group in one task. Distinct counts are computed by first grouping on the
pair (group, value) and then counting, which keeps that property too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.text import strip_whitespace, upper_full
from cardflow.operators import joins


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``; NULL equals NULL."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing in any column all stay."""
    return df.distinct()


def conflicting_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys carried by at least two distinct rows: ``key, versions, row_count``."""
    per_row = (
        df.where(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_row.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("row_count"))
        .where(F.col("versions") >= 2)
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, null_count`` in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.inline(per_column),
        F.col("_rows").alias("row_count"),
    ).select("table_name", "column_name", "row_count", F.col("null_count").cast("long"))


def shared_values(df: DataFrame, value: str, holder: str) -> DataFrame:
    """Non-NULL values held by at least two distinct non-NULL holders.

    Columns: the value, ``holders`` (distinct non-NULL holders) and
    ``row_count`` (all rows with the value, NULL holders and repeats included).
    """
    pairs = (
        df.where(F.col(value).isNotNull())
        .groupBy(value, holder)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy(value)
        .agg(F.count(holder).alias("holders"), F.sum("_n").alias("row_count"))
        .where(F.col("holders") >= 2)
    )


def email_key(email: Column) -> Column:
    """An address for comparison: surrounding white space removed, lower-cased."""
    return F.lower(strip_whitespace(email))


def shared_emails(clients: DataFrame) -> DataFrame:
    """Normalised addresses used by at least two client ids: ``email_key, clients, spellings``."""
    keyed = (
        clients.where(F.col("id").isNotNull() & F.col("email").isNotNull())
        .select(email_key(F.col("email")).alias("email_key"), "id", "email")
        .where(F.col("email_key") != "")
        .distinct()
    )
    return (
        keyed.groupBy("email_key")
        .agg(
            F.count_distinct("id").alias("clients"),
            F.count_distinct("email").alias("spellings"),
        )
        .where(F.col("clients") >= 2)
    )


def country_spellings(clients: DataFrame) -> DataFrame:
    """Each exact country text with its folded form, its clients and the spellings of that form."""
    from pyspark.sql import Window

    per_country = (
        clients.where(F.col("country").isNotNull())
        .select("country", "id")
        .distinct()
        .groupBy("country")
        .agg(F.count("id").alias("clients"))
        .withColumn("folded", upper_full(strip_whitespace(F.col("country"))))
    )
    by_folded = Window.partitionBy("folded")
    return per_country.select(
        "country",
        "folded",
        "clients",
        F.count(F.lit(1)).over(by_folded).alias("spellings"),
    )


def top_holders(accounts: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The ``n`` keys with the most rows, ties to the smaller key: ``key, account_rows, rank``.

    The count is a partial aggregate; the ordered limit keeps ``n`` rows per
    task before one small final merge, so no task sees more than that.
    """
    from pyspark.sql import Window

    counts = (
        accounts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("account_rows"))
    )
    top = counts.orderBy(F.col("account_rows").desc(), F.col(key).asc()).limit(n)
    ranked = Window.orderBy(F.col("account_rows").desc(), F.col(key).asc())
    return top.select(key, "account_rows", F.row_number().over(ranked).cast("int").alias("rank"))


def orphan_rows(accounts: DataFrame, clients: DataFrame, key: str = "id") -> DataFrame:
    """Account rows whose key is NULL or matches no client: what an inner join drops.

    A client holding a large share of all card rows is salted over several
    tasks (``operators.joins``), as in the extract itself.
    """
    client_keys = clients.select(key).where(F.col(key).isNotNull())
    return joins.salted_anti_join(accounts, client_keys, key).select(*accounts.columns)


def keys_without_rows(clients: DataFrame, accounts: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-NULL client keys that no account row carries."""
    client_keys = clients.select(key).where(F.col(key).isNotNull()).distinct()
    account_keys = accounts.select(key).where(F.col(key).isNotNull()).distinct()
    return client_keys.join(account_keys, key, "left_anti")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
