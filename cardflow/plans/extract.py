"""The client accounts extract: card accounts of clients in chosen countries.

One DataFrame plan: the client side is reduced to the allowlisted columns and
filtered by country, the account side is renamed by position, and the two are
joined on ``id``. Spark pushes the country filter below the join and prunes the
client scan to three columns. A hot id, such as one corporate client holding a
large share of all cards, is salted over several tasks (``operators.joins``);
for every other id adaptive execution decides: when the filtered client side
turns out small it is broadcast (a size measured at run time), otherwise both
sides shuffle on ``id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas, workspace
from cardflow.operators.transforms import (
    attach_accounts,
    filter_contains_any,
    filter_regex_any,
)
from cardflow.sources import csv_files, tables
from cardflow.sources.feed import parse_lines
from cardflow.functions.text import check_terms, validate_patterns


def extract_accounts(
    clients: DataFrame,
    financial: DataFrame,
    terms: Iterable[str] = schemas.DEFAULT_COUNTRIES,
    regex: bool = False,
) -> DataFrame:
    """Accounts of clients whose country holds a term (or matches a pattern).

    ``clients`` has the client layout's columns, ``financial`` the financial
    layout's (names as delivered). The result has ``EXTRACT_COLUMNS``; it is a
    multiset: repeated client or card rows multiply, inactive accounts stay.
    """
    if regex:
        selected = filter_regex_any(clients, "country", terms)
    else:
        selected = filter_contains_any(clients, "country", check_terms(terms))
    return attach_accounts(selected, financial)


def masked_accounts(extract: DataFrame) -> DataFrame:
    """An extract with personal data reduced: no email, card number cut to its last four digits."""
    number = F.col("credit_card_number").cast("string")
    return extract.select(
        "id",
        "country",
        "credit_card_type",
        F.when(number.isNotNull(), F.substring(number, -4, 4)).alias("card_last4"),
        "credit_card_currency",
        "active",
        "account_type",
    )


def write_extract(extract: DataFrame, output_dir: str) -> None:
    """Write an extract as headerless CSV, replacing the folder's contents."""
    csv_files.write_csv(extract, output_dir)


def read_extract(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read an extract written by ``write_extract`` back with its declared types."""
    schema = (
        "id BIGINT, email STRING, country STRING, credit_card_type STRING, "
        "credit_card_number BIGINT, credit_card_currency STRING, active BOOLEAN, "
        "account_type STRING"
    )
    return csv_files.read_headerless(spark, output_dir, schema)


def check_output_dir(output_dir: str, inputs: Sequence[str]) -> None:
    """Refuse an output folder that equals or contains an input: overwrite would delete it."""
    for path in inputs:
        if workspace.same_or_inside(output_dir, path):
            raise ValueError(f"output folder {output_dir!r} equals or contains input {path!r}")


def run_extract_job(
    spark: SparkSession,
    client_files: str | Sequence[str],
    financial_files: str | Sequence[str],
    output_dir: str,
    countries: Iterable[str] = schemas.DEFAULT_COUNTRIES,
    regex: bool = False,
    preview_rows: int = 0,
) -> DataFrame:
    """The batch job: delivered CSV files in, headerless CSV extract out.

    Inputs, output folder and country terms are run-time parameters. Both feeds
    are read by position with the declared layouts; unreadable fields are NULL.
    The output folder is replaced as a whole and marked complete only after all
    part files are written. Returns the written extract read back.
    ``preview_rows`` > 0 prints that many rows, ordered by id and card number,
    after the write (it reads the written output, not the inputs again).
    """
    client_paths = [client_files] if isinstance(client_files, str) else list(client_files)
    financial_paths = (
        [financial_files] if isinstance(financial_files, str) else list(financial_files)
    )
    check_output_dir(output_dir, client_paths + financial_paths)
    terms = validate_patterns(countries) if regex else check_terms(countries)
    clients = csv_files.read_csv(spark, client_paths, schemas.CLIENTS)
    financial = csv_files.read_csv(spark, financial_paths, schemas.FINANCIAL)
    write_extract(extract_accounts(clients, financial, terms, regex), output_dir)
    written = read_extract(spark, output_dir)
    if preview_rows > 0:
        written.orderBy("id", "credit_card_number").show(preview_rows)
    return written


def run_extract_on_lines(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    countries: Iterable[str] = schemas.DEFAULT_COUNTRIES,
) -> DataFrame:
    """The same job over feeds that landed as line tables (see ``sources.feed``)."""
    clients = parse_lines(lines, schemas.CLIENTS)
    financial = parse_lines(lines, schemas.FINANCIAL)
    write_extract(extract_accounts(clients, financial, check_terms(countries)), output_dir)
    return read_extract(spark, output_dir)


# Jobs over stored typed tables ------------------------------------------------

# Country patterns of the pattern-based extract: starts with 'fr', ends with 'niger', or 'u' any 's' any.
DEFAULT_COUNTRY_PATTERNS = ("^fr", "niger$", "u.s.")


def extract_from_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    countries: Iterable[str] = schemas.DEFAULT_COUNTRIES,
) -> DataFrame:
    """The extract over the stored client and card tables, written as a Parquet table.

    ``output_dir`` names the table folder; by default a fresh folder under the
    session's checkpoint root. Returns the written table.
    """
    terms = check_terms(countries)
    out = output_dir or workspace.new_folder(spark, "extract")
    extract_accounts(tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), terms).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def regex_extract_from_tables(
    spark: SparkSession,
    tables_dir: str,
    patterns: Iterable[str] = DEFAULT_COUNTRY_PATTERNS,
) -> DataFrame:
    """The extract with country patterns instead of literal terms (checked before reading)."""
    return extract_accounts(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), patterns, regex=True
    )


def masked_extract_from_tables(
    spark: SparkSession,
    tables_dir: str,
    countries: Iterable[str] = schemas.DEFAULT_COUNTRIES,
) -> DataFrame:
    """The extract without email and with only the last four digits of each card number."""
    full = extract_accounts(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), check_terms(countries)
    )
    return masked_accounts(full)


# DuckDB SQL over the stored tables (as views) stating what the extracts return.

EXTRACT_POLAND_FRANCE_SQL = """
SELECT c.id, c.email, c.country, a.cc_t AS credit_card_type, a.cc_n AS credit_card_number,
       a.cc_mc AS credit_card_currency, a.a AS active, a.ac_t AS account_type
FROM client_profiles c JOIN card_accounts a ON c.id = a.id
WHERE contains(upper(c.country), 'POLAND') OR contains(upper(c.country), 'FRANCE')
"""

EXTRACT_BY_PATTERNS_SQL = """
SELECT c.id, c.email, c.country, a.cc_t AS credit_card_type, a.cc_n AS credit_card_number,
       a.cc_mc AS credit_card_currency, a.a AS active, a.ac_t AS account_type
FROM client_profiles c JOIN card_accounts a ON c.id = a.id
WHERE regexp_matches(c.country, '^fr', 'i') OR regexp_matches(c.country, 'niger$', 'i')
   OR regexp_matches(c.country, 'u.s.', 'i')
"""

EXTRACT_MASKED_SQL = """
SELECT c.id, c.country, a.cc_t AS credit_card_type,
       right(CAST(a.cc_n AS VARCHAR), 4) AS card_last4,
       a.cc_mc AS credit_card_currency, a.a AS active, a.ac_t AS account_type
FROM client_profiles c JOIN card_accounts a ON c.id = a.id
WHERE contains(upper(c.country), 'POLAND') OR contains(upper(c.country), 'FRANCE')
"""
