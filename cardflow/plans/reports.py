"""Summaries of an extract per country spelling.

Country is grouped exactly as written, so 'POLAND' and ' Poland ' stay apart:
the point is to see which spellings the terms caught.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions.text import check_terms
from cardflow.plans.extract import extract_accounts
from cardflow.sources import tables

# The sketch keeps 2 to the power of this many small counters, for an error of about 1%.
SKETCH_BITS = 13


def counts_by_country(extract: DataFrame) -> DataFrame:
    """Per country text: ``account_rows``, distinct ``clients`` and ``active_rows``."""
    per_client = extract.groupBy("country", "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("active")).alias("_active")
    )
    return per_client.groupBy("country").agg(
        F.sum("_rows").alias("account_rows"),
        F.count("id").alias("clients"),
        F.sum("_active").alias("active_rows"),
    )


def approx_clients_by_country(extract: DataFrame) -> DataFrame:
    """Per country text, an estimate of distinct clients from one pass (a HyperLogLog sketch).

    The sketch is a fixed-size partial aggregate, so no per-country id set is
    ever built or shuffled.
    """
    return extract.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(SKETCH_BITS))).alias("approx_clients")
    )


def extract_counts(
    spark: SparkSession, tables_dir: str, countries: Iterable[str] = schemas.DEFAULT_COUNTRIES
) -> DataFrame:
    """Rows, clients and active accounts of the extract per country spelling."""
    extract = extract_accounts(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), check_terms(countries)
    )
    return counts_by_country(extract)


def extract_clients_estimate(
    spark: SparkSession, tables_dir: str, countries: Iterable[str] = schemas.DEFAULT_COUNTRIES
) -> DataFrame:
    """Estimated distinct clients of the extract per country spelling."""
    extract = extract_accounts(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), check_terms(countries)
    )
    return approx_clients_by_country(extract)


# DuckDB SQL over the stored tables (as views) for the per-country counts.
EXTRACT_COUNTS_BY_COUNTRY_SQL = """
SELECT c.country, count(*) AS account_rows, count(DISTINCT c.id) AS clients,
       count(*) FILTER (WHERE a.a) AS active_rows
FROM client_profiles c JOIN card_accounts a ON c.id = a.id
WHERE contains(upper(c.country), 'POLAND') OR contains(upper(c.country), 'FRANCE')
GROUP BY c.country
"""
