"""Extract requests: validation, running a batch, and the per-request summary."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from cardflow.plans import requests
from cardflow.sources import tables

import brute

FOLDERS = ["small", "odd"]

REQUEST_SCHEMA = "request_id bigint, terms array<string>, mode string, requested_at timestamp"


def expected_verdict(terms, mode):
    if terms is None:
        return "no_terms"
    if mode not in ("contains", "regex"):
        return "bad_mode"
    if any(t is None for t in terms):
        return "null_term"
    if mode == "regex":
        for t in terms:
            try:
                re.compile(t)
            except re.error:
                return "bad_pattern"
    return None


def expected_rows(reqs, clients, accounts):
    """Rows of every valid request, using Python's re for the patterns in these tables."""
    by_id = {}
    for a in accounts:
        if a["id"] is not None:
            by_id.setdefault(a["id"], []).append(a)
    out = []
    for q in reqs:
        if expected_verdict(q["terms"], q["mode"]) is not None:
            continue
        terms = q["terms"]
        for c in clients:
            country = c["country"]
            if country is None or c["id"] is None:
                continue
            if not terms or any(t == "" for t in terms):
                hit = True
            elif q["mode"] == "contains":
                hit = brute.contains_any(country, terms)
            else:
                hit = any(re.search(t, country, re.IGNORECASE) for t in terms)
            if hit:
                for a in by_id.get(c["id"], []):
                    out.append((q["request_id"], c["id"], c["email"], country, a["cc_t"], a["cc_n"], a["cc_mc"], a["a"], a["ac_t"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.request_id: (r.valid, r.reason) for r in requests.validation_report(spark, path).collect()}
    for q in brute.load(path, "extract_requests"):
        why = expected_verdict(q["terms"], q["mode"])
        assert got[q["request_id"]] == (why is None, why)


def test_validation_rules_in_order(spark):
    now = dt.datetime(2026, 7, 1)
    # Made-up requests covering each rule.
    rows = [
        (1, None, "regex", now),
        (2, ["x"], "CONTAINS", now),
        (3, ["x", None], "contains", now),
        (4, ["ok", "("], "regex", now),
        (5, ["("], "contains", now),
        (6, [], "regex", now),
        (7, None, "bogus", now),
        (8, ["a", "a", " padded ", ""], "contains", now),
    ]
    df = spark.createDataFrame(rows, REQUEST_SCHEMA)
    got = {r.request_id: r.reason for r in requests.validate(df).collect()}
    assert got == {
        1: "no_terms",
        2: "bad_mode",
        3: "null_term",
        4: "bad_pattern",
        5: None,
        6: None,
        7: "no_terms",
        8: None,
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_rows(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in requests.run_request_batch(spark, path, scratch).collect())
    expected = brute.multiset(
        expected_rows(
            brute.load(path, "extract_requests"),
            brute.load(path, "client_profiles"),
            brute.load(path, "card_accounts"),
        )
    )
    assert got == expected


def test_each_request_can_be_read_alone(spark, small, scratch):
    requests.run_request_batch(spark, small, scratch)
    alone = spark.read.parquet(f"{scratch}/request_id=1000")
    assert alone.count() > 0 and "request_id" not in alone.columns


def test_many_terms_run_in_several_passes(spark, small, monkeypatch):
    monkeypatch.setattr(requests, "TERMS_PER_PASS", 3)
    monkeypatch.setattr(requests, "MAX_TERMS_PER_PASS", 4)
    reqs = tables.requests(spark, small)
    clients = tables.clients(spark, small)
    accounts = tables.accounts(spark, small)
    got = Counter(tuple(r) for r in requests.run_requests(reqs, clients, accounts).collect())
    monkeypatch.setattr(requests, "TERMS_PER_PASS", 5000)
    monkeypatch.setattr(requests, "MAX_TERMS_PER_PASS", 10000)
    expected = Counter(tuple(r) for r in requests.run_requests(reqs, clients, accounts).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    reqs = brute.load(path, "extract_requests")
    rows = expected_rows(reqs, brute.load(path, "client_profiles"), brute.load(path, "card_accounts"))
    got = {r.request_id: tuple(r)[1:] for r in requests.request_counts(spark, path).collect()}
    for q in reqs:
        mine = [r for r in rows if r[0] == q["request_id"]]
        valid = expected_verdict(q["terms"], q["mode"]) is None
        expected = (valid, len(mine), len({r[1] for r in mine}), sum(1 for r in mine if r[7] is True))
        assert got[q["request_id"]] == expected


def test_batch_reports_invalid_requests_beside_the_rows(spark, small, scratch):
    rows = requests.run_request_batch(spark, small, scratch)
    report = {r.request_id: r.reason for r in spark.read.parquet(f"{scratch}-validation").collect()}
    invalid = {i for i, why in report.items() if why is not None}
    assert invalid and not invalid & {r.request_id for r in rows.collect()}
