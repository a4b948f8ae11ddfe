"""Counts of clients and accounts over time and by group, against tables merged anew in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from cardflow.plans import portfolio

import brute

FOLDERS = ["small", "odd"]
TABLES = ("client_profiles", "card_accounts", "feed_lines")


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_portfolio(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in portfolio.account_portfolio_weekly(spark, path).collect())
    assert got == brute.multiset(brute.portfolio(*(brute.load(path, n) for n in TABLES)))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("smallest", [3, 10])
def test_statistics_release(spark, request, folder, smallest):
    path = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in portfolio.client_statistics_release(spark, path, smallest).collect())
    assert got == brute.multiset(brute.statistics(*(brute.load(path, n) for n in TABLES), smallest))


def test_small_groups_are_released_with_less_detail(spark):
    # Clients made up for this test: two of one year, one of another, one alone in a country.
    clients = spark.sql("""
        SELECT * FROM VALUES (1L, ' France', 'F', timestamp'1990-01-01'), (2L, 'FRANCE', 'f', timestamp'1990-12-31'),
          (3L, 'france', NULL, NULL), (4L, 'France', '', NULL), (5L, 'France', 'M', NULL), (6L, NULL, 'M', NULL)
        AS t(id, country, gender, birthdate)""")
    accounts = spark.sql("SELECT * FROM VALUES (1L, true), (1L, NULL), (5L, false), (6L, true), (9L, true) AS t(id, a)")
    got = {tuple(r) for r in portfolio.statistics_release(clients, accounts, 2).collect()}
    assert got == {(3, "FRANCE", "F", 1990, 2, 2, 1), (3, "FRANCE", "", None, 2, 0, 0), (0, None, None, None, 2, 2, 1)}
    assert portfolio.statistics_release(clients.limit(0), accounts, 2).count() == 0
