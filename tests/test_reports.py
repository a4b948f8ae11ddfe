"""Quality reports, audits and summaries, against DuckDB SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from cardflow import schemas
from cardflow.operators import graph
from cardflow.plans import basics, extract, profiling, reports

import brute

FOLDERS = ["small", "odd"]
TABLES = ("client_profiles", "card_accounts", "feed_lines", "feed_deliveries", "extract_requests")


def normalise(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sql_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(normalise(x) for x in r) for r in cur.fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_is_the_smallest_card_numbers(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = basics.account_preview(spark, path).collect()
    numbers = sorted(a["cc_n"] for a in brute.load(path, "card_accounts") if a["cc_n"] is not None)
    assert [r.credit_card_number for r in got] == numbers[:20]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_clients_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r.country: r.clients for r in reports.extract_counts(spark, path).collect()}
    approx = {r.country: r.approx_clients for r in reports.extract_clients_estimate(spark, path).collect()}
    assert set(exact) == set(approx)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_card_groups(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in profiling.shared_card_groups(spark, path).collect())
    assert got == brute.multiset(brute.components(brute.load(path, "card_accounts")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_card_groups_with_hot_keys_salted(spark, request, folder):
    from cardflow.sources import tables

    path = request.getfixturevalue(folder)
    got = Counter(
        tuple(r) for r in graph.connected_groups(tables.accounts(spark, path), rows_per_task=2).collect()
    )
    assert got == brute.multiset(brute.components(brute.load(path, "card_accounts")))


def test_groups_follow_long_chains(spark):
    # Made-up chain: id i shares card 1000+i with id i+1, so all 30 ids form one group.
    rows = [(i, 1000 + i) for i in range(30)] + [(i + 1, 1000 + i) for i in range(30)]
    rows += [(500, 9), (501, 9), (502, None), (None, 9)]
    df = spark.createDataFrame(rows, "id long, cc_n long")
    got = {r.id: (r.group_id, r.group_size) for r in graph.connected_groups(df).collect()}
    assert got == {**{i: (0, 31) for i in range(31)}, 500: (500, 2), 501: (500, 2)}


def test_extract_columns(spark, small):
    assert extract.extract_from_tables(spark, small).columns == list(schemas.EXTRACT_COLUMNS)
