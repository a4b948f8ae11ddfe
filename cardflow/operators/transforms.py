"""Composable ``DataFrame -> DataFrame`` steps of the extract.

Each step is a lazy transformation built from Spark built-ins, meant for
``df.transform``. None of them moves data on its own; Catalyst merges the
projections, pushes the filters below the join and prunes the scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators import joins
from cardflow.functions.text import contains_any, matches_any


def project_allowlist(clients: DataFrame, keep: Sequence[str] = schemas.CLIENT_ALLOWLIST) -> DataFrame:
    """Keep only the allowed client columns, in the given order.

    The result is not anonymous: the email address stays.
    """
    missing = [c for c in keep if c not in clients.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return clients.select(*keep)


def check_names(df: DataFrame, new_names: Sequence[str]) -> list[str]:
    """Refuse a name list of the wrong length or with a repeated name."""
    if new_names is None or isinstance(new_names, (str, bytes)):
        raise TypeError("new_names must be a list of column names")
    names = list(new_names)
    if len(names) != len(df.columns):
        raise ValueError(
            f"{len(names)} names given for {len(df.columns)} columns: {names} vs {df.columns}"
        )
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"repeated column names: {repeated}")
    return names


def rename_positional(df: DataFrame, new_names: Sequence[str] = schemas.ACCOUNT_NAMES) -> DataFrame:
    """Rename every column by position in one projection; values, types and order stay.

    A permutation of the existing names (a swap) renames by position, never by
    chained name lookups. The check runs before any data is read.
    """
    return df.toDF(*check_names(df, new_names))


def filter_contains_any(df: DataFrame, column: str, terms: Iterable[str]) -> DataFrame:
    """Rows whose column holds any term as literal text, ignoring case.

    NULL values are dropped; a row hit by several terms appears once; an empty
    list or an empty term keeps every non-NULL value.
    """
    return df.where(contains_any(F.col(column), terms))


def filter_regex_any(df: DataFrame, column: str, patterns: Iterable[str]) -> DataFrame:
    """Rows whose column matches any Java regular expression, ignoring case.

    Patterns are searched anywhere in the value; ``^`` and ``$`` anchor at the
    ends of the whole text. Invalid patterns are refused before any data is read.
    """
    return df.where(matches_any(F.col(column), patterns))


def join_inner_using(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Inner equi-join on one key: the key once and first, then left, then right columns.

    NULL and unmatched keys vanish; repeated keys multiply. Spark picks the join
    strategy at run time (broadcast when one side turns out small, otherwise a
    shuffle join whose skewed partitions adaptive execution splits).
    """
    return left.join(right, [key], "inner")


def attach_accounts(
    clients: DataFrame, financial: DataFrame, rows_per_task: int = joins.ROWS_PER_TASK
) -> DataFrame:
    """Join allowlisted clients to their renamed card accounts, in extract column order.

    A client holding more than ``rows_per_task`` card rows has its rows split
    over several tasks (see ``operators.joins``); the result is the plain inner join's.
    """
    accounts = rename_positional(
        financial.select(*schemas.FINANCIAL.names), schemas.ACCOUNT_NAMES
    )
    return joins.salted_inner_join(
        project_allowlist(clients), accounts, "id", rows_per_task
    ).select(*schemas.EXTRACT_COLUMNS)


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """A repeatable preview: the first ``n`` rows by ``order_by`` (NULL keys left out).

    Spark plans an ordered limit as a per-partition top-n followed by one small
    merge, so no full sort of the input happens.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if order_by is None:
        return df.limit(n)
    return df.where(F.col(order_by).isNotNull()).orderBy(F.col(order_by).asc()).limit(n)
