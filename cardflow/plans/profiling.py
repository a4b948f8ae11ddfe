"""Data-quality jobs over the stored client and card tables.

They answer the questions to ask before trusting an extract: which rows are
copies, which ids carry conflicting records, which card rows the join drops,
where the key skew is, how country and email are spelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators import graph, quality
from cardflow.sources import tables


def client_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows(tables.clients(spark, tables_dir))


def clients_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with exact repeated rows removed."""
    return quality.dedup_exact(tables.clients(spark, tables_dir))


def accounts_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card table with exact repeated rows removed."""
    return quality.dedup_exact(tables.accounts(spark, tables_dir))


def client_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids with differing records, which an extract would join several times."""
    return quality.conflicting_ids(tables.clients(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and NULL counts of every column of both tables (one scan per table)."""
    return quality.union_all(
        [
            quality.null_profile(tables.clients(spark, tables_dir), tables.CLIENT_PROFILES),
            quality.null_profile(tables.accounts(spark, tables_dir), tables.CARD_ACCOUNTS),
        ]
    )


def reused_card_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card numbers held under more than one client id: ``cc_n, holders, row_count``."""
    return quality.shared_values(tables.accounts(spark, tables_dir), "cc_n", "id")


def shared_card_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids linked directly or through chains of shared card numbers."""
    return graph.connected_groups(tables.accounts(spark, tables_dir), "id", "cc_n")


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised email addresses used by more than one client id."""
    return quality.shared_emails(tables.clients(spark, tables_dir))


def country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact country text with its folded form, clients and sibling spellings."""
    return quality.country_spellings(tables.clients(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` client ids holding the most card rows, ranked."""
    return quality.top_holders(tables.accounts(spark, tables_dir), n)


def orphan_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows the extract join drops silently: NULL id or an id no client has."""
    return quality.orphan_rows(
        tables.accounts(spark, tables_dir), tables.clients(spark, tables_dir)
    )


def clients_without_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids that hold no card row at all."""
    return quality.keys_without_rows(
        tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir)
    )


# DuckDB SQL over the stored tables (as views) stating what each report returns.

DISTINCT_CLIENTS_SQL = "SELECT DISTINCT * FROM client_profiles"

DISTINCT_ACCOUNTS_SQL = "SELECT DISTINCT * FROM card_accounts"

DUPLICATE_CLIENT_ROWS_SQL = """
SELECT id, first_name, last_name, email, gender, country, phone, birthdate, count(*) AS copies
FROM client_profiles
GROUP BY id, first_name, last_name, email, gender, country, phone, birthdate
HAVING count(*) >= 2
"""

CONFLICTING_CLIENT_IDS_SQL = """
SELECT id, count(*) AS versions, sum(n) AS row_count
FROM (SELECT id, first_name, last_name, email, gender, country, phone, birthdate, count(*) AS n
      FROM client_profiles WHERE id IS NOT NULL
      GROUP BY id, first_name, last_name, email, gender, country, phone, birthdate)
GROUP BY id HAVING count(*) >= 2
"""

NULL_PROFILE_SQL = """
SELECT 'client_profiles' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) - count(first_name) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) - count(last_name) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count FROM client_profiles
UNION ALL
SELECT 'client_profiles' AS table_name, 'birthdate' AS column_name, count(*) AS row_count, count(*) - count(birthdate) AS null_count FROM client_profiles
UNION ALL
SELECT 'card_accounts', 'id', count(*), count(*) - count(id) FROM card_accounts
UNION ALL
SELECT 'card_accounts', 'cc_t', count(*), count(*) - count(cc_t) FROM card_accounts
UNION ALL
SELECT 'card_accounts', 'cc_n', count(*), count(*) - count(cc_n) FROM card_accounts
UNION ALL
SELECT 'card_accounts', 'cc_mc', count(*), count(*) - count(cc_mc) FROM card_accounts
UNION ALL
SELECT 'card_accounts', 'a', count(*), count(*) - count(a) FROM card_accounts
UNION ALL
SELECT 'card_accounts', 'ac_t', count(*), count(*) - count(ac_t) FROM card_accounts
"""

REUSED_CARD_NUMBERS_SQL = """
SELECT cc_n, count(DISTINCT id) AS holders, count(*) AS row_count
FROM card_accounts WHERE cc_n IS NOT NULL
GROUP BY cc_n HAVING count(DISTINCT id) >= 2
"""

TOP_CLIENTS_SQL = """
SELECT id, count(*) AS account_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, id) AS INTEGER) AS rank
FROM card_accounts WHERE id IS NOT NULL
GROUP BY id
QUALIFY rank <= 10
"""

ORPHAN_ACCOUNTS_SQL = """
SELECT a.* FROM card_accounts a
WHERE a.id IS NULL OR NOT EXISTS (SELECT 1 FROM client_profiles c WHERE c.id = a.id)
"""

CLIENTS_WITHOUT_ACCOUNTS_SQL = """
SELECT DISTINCT c.id FROM client_profiles c
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_accounts a WHERE a.id = c.id)
"""

SHARED_EMAILS_SQL = """
SELECT email_key, count(DISTINCT id) AS clients, count(DISTINCT email) AS spellings
FROM (SELECT id, email, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key
      FROM client_profiles WHERE id IS NOT NULL AND email IS NOT NULL)
WHERE email_key <> ''
GROUP BY email_key HAVING count(DISTINCT id) >= 2
"""

COUNTRY_SPELLINGS_SQL = """
WITH per_country AS (
  SELECT country, count(DISTINCT id) AS clients FROM client_profiles
  WHERE country IS NOT NULL GROUP BY country)
SELECT country, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS folded, clients,
       count(*) OVER (PARTITION BY upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g'))) AS spellings
FROM per_country
"""

# Groups through shared cards, by reachability over (id, id) links of each shared card.
# Links go both ways, so every linked id reaches itself and its group holds it.
SHARED_CARD_GROUPS_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT id, cc_n FROM card_accounts WHERE id IS NOT NULL AND cc_n IS NOT NULL),
links AS (SELECT a.id AS src, b.id AS dst FROM edges a JOIN edges b USING (cc_n) WHERE a.id <> b.id),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src
"""
