"""The physical plans stay the way they were designed: pruned scans, no Python, no cartesian products."""

from __future__ import annotations

import pytest

from cardflow.plans import basics, extract, feeds, profiling, requests


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_allowlist_reads_three_columns(spark, small):
    text = plan_text(basics.allowlisted_clients(spark, small))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "first_name" not in schema_line and "phone" not in schema_line
    assert "email" in schema_line and "country" in schema_line


def test_extract_prunes_and_pushes_the_null_key_filter(spark, small):
    df = extract.regex_extract_from_tables(spark, small)
    text = plan_text(df)
    assert "IsNotNull(id)" in text
    assert "first_name" not in text and "birthdate" not in text


@pytest.mark.parametrize(
    "job",
    [
        basics.clients_joined_to_accounts,
        extract.masked_extract_from_tables,
        feeds.client_records,
        feeds.file_inventory,
        profiling.client_id_conflicts,
        requests.validation_report,
    ],
)
def test_no_python_and_no_cartesian_product(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in text


def test_request_terms_are_the_broadcast_side(spark, small):
    reqs = requests.request_terms(requests.tables.requests(spark, small))
    countries = requests.tables.clients(spark, small).select("country").distinct()
    text = plan_text(requests.matching_countries(countries, reqs))
    assert "BroadcastNestedLoopJoin" in text and "CartesianProduct" not in text


def test_hot_ids_are_joined_on_id_and_salt(spark, small):
    from cardflow.operators import transforms

    clients = requests.tables.clients(spark, small)
    accounts = requests.tables.accounts(spark, small)
    text = plan_text(transforms.attach_accounts(clients, accounts, rows_per_task=50))
    assert "_salt" in text and "explode(sequence" in text
    assert "CartesianProduct" not in text


def test_without_rejected_files_no_verdict_join_is_planned(spark):
    import datetime as dt

    from cardflow import schemas
    from cardflow.sources import feed

    cut = dt.datetime(2026, 1, 5)
    # Made-up delivery with a correct header.
    rows = [("a.csv", "financial", cut, cut, 1, "id,cc_t,cc_n,cc_mc,a,ac_t"),
            ("a.csv", "financial", cut, cut, 2, "1,visa,1,EUR,true,M")]
    lines = spark.createDataFrame(rows, schemas.FEED_LINE_SCHEMA)
    text = plan_text(feed.classify_lines(lines, schemas.FINANCIAL))
    assert "Join" not in text
