"""Single steps of the extract run over the stored tables, one job per step.

Each function takes a session and the folder of stored tables and returns a
lazy DataFrame, so a caller can inspect, write or time one step on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas, workspace
from cardflow.functions.text import upper_full
from cardflow.operators import transforms
from cardflow.sources import csv_files, tables

# Literal country terms of the filter step: 'pol', 'niger' and 'u.s.'.
DEFAULT_FILTER_TERMS = ("pol", "niger", "u.s.")
# Country patterns of the pattern filter step: starts with 'fr', ends with 'niger', 'u' any 's' any.
DEFAULT_FILTER_PATTERNS = ("^fr", "niger$", "u.s.")
# Case-sensitive pattern of the pattern test: 'land' anywhere or 'Fr' at the start.
DEFAULT_TEST_PATTERN = "land|^Fr"


def allowlisted_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client rows reduced to id, email and country (the scan reads only those)."""
    return transforms.project_allowlist(tables.clients(spark, tables_dir))


def renamed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card accounts with readable column names, renamed by position."""
    return transforms.rename_positional(tables.accounts(spark, tables_dir), schemas.ACCOUNT_NAMES)


def clients_matching_terms(
    spark: SparkSession, tables_dir: str, terms: Iterable[str] = DEFAULT_FILTER_TERMS
) -> DataFrame:
    """Client id and country where the country holds any literal term, ignoring case."""
    clients = tables.clients(spark, tables_dir).select("id", "country")
    return transforms.filter_contains_any(clients, "country", terms)


def clients_matching_patterns(
    spark: SparkSession, tables_dir: str, patterns: Iterable[str] = DEFAULT_FILTER_PATTERNS
) -> DataFrame:
    """Client id and country where the country matches any pattern, ignoring case."""
    clients = tables.clients(spark, tables_dir).select("id", "country")
    return transforms.filter_regex_any(clients, "country", patterns)


def clients_joined_to_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every allowlisted client row joined to every renamed card row with the same id."""
    return transforms.attach_accounts(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir)
    )


def account_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` renamed card rows with the smallest card numbers, ascending."""
    return transforms.preview(renamed_accounts(spark, tables_dir), n, "credit_card_number")


def country_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's country upper-cased with the full Unicode mapping."""
    clients = tables.clients(spark, tables_dir)
    return clients.select("id", upper_full(F.col("country")).alias("country_upper"))


def country_pattern_test(
    spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TEST_PATTERN
) -> DataFrame:
    """Each client's country tested against a case-sensitive pattern (NULL stays NULL)."""
    from cardflow.functions.text import check_terms

    check_terms([pattern], "pattern")
    clients = tables.clients(spark, tables_dir)
    return clients.select("id", F.col("country").rlike(pattern).alias("matched"))


def active_accounts_sink(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all renamed accounts as headerless CSV, overwrite with the active ones, read back.

    Shows the sink's contract: the second write replaces everything the first
    left in the folder, and no header line is written.
    """
    out = output_dir or workspace.new_folder(spark, "active-accounts")
    accounts = renamed_accounts(spark, tables_dir)
    csv_files.write_csv(accounts, out)
    csv_files.write_csv(accounts.where(F.col("active")), out)
    schema = (
        "id BIGINT, credit_card_type STRING, credit_card_number BIGINT, "
        "credit_card_currency STRING, active BOOLEAN, account_type STRING"
    )
    return csv_files.read_headerless(spark, out, schema)


# DuckDB SQL over the stored tables (as views) stating what each step returns.

ALLOWLISTED_CLIENTS_SQL = "SELECT id, email, country FROM client_profiles"

RENAMED_ACCOUNTS_SQL = """
SELECT id, cc_t AS credit_card_type, cc_n AS credit_card_number,
       cc_mc AS credit_card_currency, a AS active, ac_t AS account_type
FROM card_accounts
"""

CLIENTS_MATCHING_TERMS_SQL = """
SELECT id, country FROM client_profiles
WHERE contains(upper(country), 'POL') OR contains(upper(country), 'NIGER')
   OR contains(upper(country), 'U.S.')
"""

CLIENTS_MATCHING_PATTERNS_SQL = """
SELECT id, country FROM client_profiles
WHERE regexp_matches(country, '^fr', 'i') OR regexp_matches(country, 'niger$', 'i')
   OR regexp_matches(country, 'u.s.', 'i')
"""

CLIENTS_JOINED_TO_ACCOUNTS_SQL = """
SELECT c.id, c.email, c.country, a.cc_t AS credit_card_type, a.cc_n AS credit_card_number,
       a.cc_mc AS credit_card_currency, a.a AS active, a.ac_t AS account_type
FROM client_profiles c JOIN card_accounts a ON c.id = a.id
"""

SMALLEST_CARD_NUMBERS_SQL = """
SELECT id, cc_t AS credit_card_type, cc_n AS credit_card_number,
       cc_mc AS credit_card_currency, a AS active, ac_t AS account_type
FROM card_accounts WHERE cc_n IS NOT NULL
ORDER BY cc_n LIMIT 20
"""

COUNTRY_UPPER_SQL = "SELECT id, upper(country) AS country_upper FROM client_profiles"

COUNTRY_PATTERN_TEST_SQL = (
    "SELECT id, regexp_matches(country, 'land|^Fr') AS matched FROM client_profiles"
)

# What the folder holds after the overwrite: the active rows, values unchanged.
ACTIVE_ACCOUNTS_SQL = """
SELECT id, cc_t AS credit_card_type, cc_n AS credit_card_number,
       cc_mc AS credit_card_currency, a AS active, ac_t AS account_type
FROM card_accounts WHERE a
"""
