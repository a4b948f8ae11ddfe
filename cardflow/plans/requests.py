"""Batches of extract requests, as operators submit them, checked and run in one job.

A request is ``request_id, terms (array of strings), mode ('contains' or
'regex'), requested_at``. Every request is validated first; invalid ones are
reported with a reason and never run. Valid requests are run together: their
terms are matched against the distinct country texts (far fewer than client
rows), and the matching (request, country) pairs are joined back to clients
and then to their card accounts with equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas, workspace
from cardflow.functions.text import pattern_is_valid, term_matches, upper_full
from cardflow.operators import joins
from cardflow.sources import tables

MODES = ("contains", "regex")

# Term rows aimed at per pass over the distinct countries; more terms run in further passes.
TERMS_PER_PASS = 5_000
# Term rows one pass may broadcast at most (checked by counting).
MAX_TERMS_PER_PASS = 10_000
# Tasks, and so files, that the rows of one request are written by at most.
FILES_PER_REQUEST = 16


def verdict(terms: Column, mode: Column) -> Column:
    """Reason a request is refused, or NULL when it is valid; the first failing rule wins."""
    return (
        F.when(terms.isNull(), F.lit("no_terms"))
        .when(~F.coalesce(mode.isin(*MODES), F.lit(False)), F.lit("bad_mode"))
        .when(F.exists(terms, lambda t: t.isNull()), F.lit("null_term"))
        .when(
            (mode == "regex") & F.exists(terms, lambda t: ~pattern_is_valid(t)),
            F.lit("bad_pattern"),
        )
    )


def validate(requests: DataFrame) -> DataFrame:
    """One row per request: ``request_id, valid, reason`` (reason NULL when valid)."""
    reason = verdict(F.col("terms"), F.col("mode"))
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def request_terms(requests: DataFrame) -> DataFrame:
    """One row per valid request and term: ``request_id, mode, term``.

    A request with an empty list gets one row with a NULL term, which keeps
    every non-NULL country.
    """
    valid = requests.where(verdict(F.col("terms"), F.col("mode")).isNull())
    return valid.select("request_id", "mode", F.explode_outer("terms").alias("term")).distinct()


def _spread_over_passes(terms: DataFrame) -> tuple[DataFrame, int]:
    """Assign every term row a pass so that no pass holds more than ``MAX_TERMS_PER_PASS`` rows.

    Rows are spread by a hash; the largest pass is counted (one small
    aggregate) and the number of passes doubles until the bound holds.
    """
    total = terms.count()
    passes = max(1, -(-total // TERMS_PER_PASS))
    while True:
        numbered = terms.withColumn(
            "_pass", F.pmod(F.xxhash64("mode", "term"), F.lit(passes)).cast("int")
        )
        largest = numbered.groupBy("_pass").count().agg(F.max("count")).first()[0] or 0
        if largest <= MAX_TERMS_PER_PASS:
            return numbered, passes
        passes *= 2


def matching_countries(countries: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (request_id, country) pairs where any term of the request matches the country.

    ``countries`` holds distinct non-NULL ``country`` texts. Term rows are
    broadcast in passes of at most ``MAX_TERMS_PER_PASS`` rows (counted before
    planning), so the broadcast side stays bounded however many requests
    arrive, and no pass ever shuffles the countries against the terms.
    """
    # A term that many requests share is tested once.
    numbered, passes = _spread_over_passes(terms.select("mode", "term").distinct())
    # Upper-case each country and each term once, not once per tested pair.
    countries = countries.select("country", upper_full(F.col("country")).alias("_country_upper"))
    numbered = numbered.withColumn("_term_upper", upper_full(F.col("term")))
    if passes > 1:
        # Several passes read the distinct countries again and again: write them once.
        countries = workspace.cut_lineage(countries)
    test = term_matches(
        F.col("country"), F.col("mode"), F.col("term"), F.col("_country_upper"), F.col("_term_upper")
    )
    parts = []
    for i in range(passes):
        chunk = F.broadcast(numbered.where(F.col("_pass") == i).drop("_pass"))
        parts.append(countries.join(chunk, test).select("mode", "term", "country"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    found = out.alias("found")
    asked = terms.alias("asked")
    same = (F.col("found.mode") == F.col("asked.mode")) & F.col("found.term").eqNullSafe(F.col("asked.term"))
    return found.join(asked, same).select("asked.request_id", "found.country").distinct()


def run_requests(requests: DataFrame, clients: DataFrame, financial: DataFrame) -> DataFrame:
    """Rows of every valid request: ``request_id`` then the extract columns.

    A client row matched by several terms of one request appears once for it.
    """
    countries = clients.select("country").where(F.col("country").isNotNull()).distinct()
    matches = matching_countries(countries, request_terms(requests))
    # One country may hold a large share of all clients: salt it like a hot id.
    selected = joins.salted_inner_join(matches, clients.select("id", "email", "country"), "country")
    accounts = financial.select(
        F.col("id"),
        F.col("cc_t").alias("credit_card_type"),
        F.col("cc_n").alias("credit_card_number"),
        F.col("cc_mc").alias("credit_card_currency"),
        F.col("a").alias("active"),
        F.col("ac_t").alias("account_type"),
    )
    return joins.salted_inner_join(
        selected.select("request_id", "id", "email", "country"), accounts, "id"
    ).select("request_id", *schemas.EXTRACT_COLUMNS)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted request with its verdict and reason."""
    return validate(tables.requests(spark, tables_dir))


def run_request_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate all requests, run the valid ones and write each request's rows to its own folder.

    Layout: ``<output_dir>/request_id=<id>/``, so one request can be read alone;
    the verdict of every request, invalid ones with their reason, is written first, to
    ``<output_dir>-validation``, so it is there even if the run fails.
    Returns the written rows.
    """
    out = output_dir or workspace.new_folder(spark, "requests")
    requests = tables.requests(spark, tables_dir)
    rows = run_requests(requests, tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir))
    validate(requests).write.mode("overwrite").parquet(f"{out}-validation")
    # A request's rows go to a few tasks, so that the number of files does not grow with the tasks.
    slot = F.pmod(F.xxhash64("id", "credit_card_number"), F.lit(FILES_PER_REQUEST))
    rows.repartition("request_id", slot).write.mode("overwrite").partitionBy("request_id").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select("request_id", *schemas.EXTRACT_COLUMNS)


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: whether it ran, and its rows, distinct clients and active accounts."""
    requests = tables.requests(spark, tables_dir)
    rows = run_requests(requests, tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir))
    per_client = rows.groupBy("request_id", "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("active")).alias("_active")
    )
    per_request = per_client.groupBy("request_id").agg(
        F.sum("_rows").alias("rows"),
        F.count("id").alias("clients"),
        F.sum("_active").alias("active_rows"),
    )
    return validate(requests).join(per_request, "request_id", "left").select(
        "request_id",
        "valid",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        F.coalesce("active_rows", F.lit(0)).cast("long").alias("active_rows"),
    )
