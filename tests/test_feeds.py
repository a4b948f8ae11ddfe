"""Reading landed feed lines, checked against plain-Python readings of the same lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions import parsing
from cardflow.operators import recovery
from cardflow.plans import feeds
from cardflow.sources import feed, tables, versioned

import brute

FOLDERS = ["small", "odd"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def crafted(spark):
    # Made-up lines for the test, covering quoting, padding, short and long rows and bad values.
    lines = [
        ("c1.csv", "clients", 1, "id,first_name,last_name,email,gender,country,phone,birthdate"),
        ("c1.csv", "clients", 2, '1,A,B,a@x,F,"Corsica, france",555,1990-04-05'),
        ("c1.csv", "clients", 3, ' 6,A,B,a@x,F,Poland,555,1990-04-05 06:07:08'),
        ("c1.csv", "clients", 4, "6.0,A,B,a@x,F,Poland,555,1990-04-05T06:07:08"),
        ("c1.csv", "clients", 5, "n/a,A,B,a@x,F,Poland,555,4/5/1990"),
        ("c1.csv", "clients", 6, "99999999999999999999,A"),
        ("c1.csv", "clients", 7, ""),
        ("c1.csv", "clients", 8, '+007,"say \\"hi\\"",,,,,,1990-02-30,extra,fields'),
        ("c1.csv", "clients", 9, "   "),
        ("c1.csv", "clients", 10, "8,A,B,a@x,F, Poland ,555,"),
        ("f1.csv", "financial", 1, "ID, CC_T, CC_N, CC_MC, A, AC_T"),
        ("f1.csv", "financial", 2, "17,visa,0123,EUR,TRUE,M"),
        ("f1.csv", "financial", 3, "17,visa,5072 334885445035,EUR,yes, M"),
        ("f1.csv", "financial", 4, "18,mastercard ,9999999999999999999,eur,False,xl"),
        ("f1.csv", "financial", 5, "19,jcb,123,EUR,1,L,,x"),
        ("f1.csv", "financial", 6, "20,jcb,123,EUR,false"),
        ("f2.csv", "financial", 1, "id,cc_n,cc_t,cc_mc,a,ac_t"),
        ("f2.csv", "financial", 2, "21,jcb,123,EUR,true,L"),
        ("f3.csv", "financial", 2, "22,jcb,124,EUR,true,L"),
    ]
    cut = dt.datetime(2026, 1, 5)
    data = [(f, fd, cut, cut, n, line) for f, fd, n, line in lines]
    return spark.createDataFrame(data, schemas.FEED_LINE_SCHEMA)


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_readers_on_edge_values(spark):
    values = ["6", " 6", "6.0", "+007", "-3", "n/a", "99999999999999999999", "9223372036854775807", ""]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parsing.read_long(df.t)).collect()]
    assert got == [6, None, None, 7, -3, None, None, 9223372036854775807, None]
    flags = ["true", "TRUE", "False", "1", "yes", "no", ""]
    df = spark.createDataFrame([(v,) for v in flags], "t string")
    assert [r[0] for r in df.select(parsing.read_boolean(df.t)).collect()] == [
        True, True, False, None, None, None, None,
    ]
    stamps = ["1990-04-05", "1990-04-05 06:07:08", "1990-04-05T06:07:08", "4/5/1990", "1990-02-30", " 1990-04-05"]
    df = spark.createDataFrame([(v,) for v in stamps], "t string")
    assert [r[0] for r in df.select(parsing.read_timestamp(df.t)).collect()] == [
        dt.datetime(1990, 4, 5),
        dt.datetime(1990, 4, 5, 6, 7, 8),
        dt.datetime(1990, 4, 5, 6, 7, 8),
        None,
        None,
        None,
    ]


def test_timestamps_do_not_follow_the_session_zone(spark):
    df = spark.createDataFrame([("1990-04-05 06:07:08",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = df.select(parsing.read_timestamp(df.t).cast("long")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(1990, 4, 5, 6, 7, 8, tzinfo=dt.timezone.utc).timestamp())


def test_crafted_lines_match_the_plain_reading(spark, crafted):
    lines = as_dicts(crafted)
    for layout in (schemas.CLIENTS, schemas.FINANCIAL):
        got = rows(feed.parse_lines(crafted, layout))
        assert got == brute.multiset(brute.scan(lines, layout.feed))
    assert rows(feed.malformed_records(crafted)) == brute.multiset(brute.malformed(lines))
    assert rows(feed.quarantined_lines(crafted)) == brute.multiset(brute.quarantine(lines))


def test_crafted_reasons(spark, crafted):
    got = {(r.file_name, r.line_no): r.reason for r in feed.quarantined_lines(crafted).collect()}
    assert got[("c1.csv", 3)] == "bad_id"
    assert got[("c1.csv", 6)] == "field_count"
    assert got[("c1.csv", 8)] == "field_count"
    assert got[("c1.csv", 9)] == "field_count"
    assert got[("f1.csv", 3)] == "bad_cc_n"
    assert got[("f1.csv", 4)] == "bad_cc_n"
    assert got[("f2.csv", 2)] == "bad_header"
    assert got[("f3.csv", 2)] == "bad_header"
    assert ("c1.csv", 2) not in got and ("f1.csv", 2) not in got and ("c1.csv", 10) not in got


def test_quoted_fields_keep_commas_and_quotes(spark, crafted):
    parsed = {r.line_no: r for r in feed.parse_lines(crafted, schemas.CLIENTS).collect()}
    assert parsed[2].country == "Corsica, france"
    assert parsed[8].first_name == 'say "hi"'
    assert parsed[8].id == 7
    assert parsed[10].country == " Poland "
    assert parsed[10].birthdate is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_scans_match_the_plain_reading(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = brute.load(path, "feed_lines")
    stored = tables.feed_lines(spark, path)
    for layout in (schemas.CLIENTS, schemas.FINANCIAL):
        assert rows(feed.parse_lines(stored, layout)) == brute.multiset(brute.scan(lines, layout.feed))
    assert rows(feed.malformed_records(stored)) == brute.multiset(brute.malformed(lines))
    assert rows(feed.quarantined_lines(stored)) == brute.multiset(brute.quarantine(lines))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_split_is_a_partition(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    stored = tables.feed_lines(spark, path)
    written = feeds.split_clean_and_quarantine(stored, scratch)
    for layout in (schemas.CLIENTS, schemas.FINANCIAL):
        clean = feeds.clean_table(spark, written[layout.feed], layout)
        quarantined = feeds.quarantine_table(spark, written).where(f"feed = '{layout.feed}'")
        keys = Counter((r.file_name, r.line_no) for r in clean.collect()) + Counter(
            (r.file_name, r.line_no) for r in quarantined.collect()
        )
        expected = Counter((r.file_name, r.line_no) for r in feed.data_lines(stored, layout.feed).collect())
        assert keys == expected


def test_long_and_unclosed_quoted_fields(spark):
    """Made-up lines: a quoted field of any length is one field; one that never closes takes the rest."""
    long_name = "x, " * 70_000
    lines = [f'1,"{long_name}",Lee,a@x,F,Norway,5,1990-01-01', '1,"Ann,Lee,a@x,F,Norway,5,1990-01-01', 'a,"b\\",c",d']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(feed.field_count(F.col("line"))).collect()] == [8, 2, 3]


def test_a_record_with_an_unclosed_quote_is_quarantined(spark):
    head = ",".join(schemas.CLIENTS.names)
    t = dt.datetime(2026, 1, 5)
    rows = [
        ("f.csv", "clients", t, t, 1, head),
        ("f.csv", "clients", t, t, 2, '1,"Ann,Lee,a@x,F,Norway,5,1990-01-01'),
        ("g.csv", "clients", t, t, 2, "2,Bo,Lee,b@x,F,Norway,5,1990-01-01"),
    ]
    lines = spark.createDataFrame(rows, schemas.FEED_LINE_SCHEMA)
    got = {(r.file_name, r.line_no): r.reason for r in feed.quarantined_lines(lines).collect()}
    assert got == {("f.csv", 2): "field_count", ("g.csv", 2): "bad_header"}
    assert feed.clean_rows(lines, schemas.CLIENTS).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reordered_files_are_recovered_once(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    lines = brute.load(path, "feed_lines")
    expected = brute.multiset(brute.reordered_clients(lines))
    assert expected
    for _ in range(2):
        got = feeds.recover_reordered_clients(spark, path, scratch)
        assert Counter(tuple(r) for r in got.collect()) == expected
    left = versioned.read_current(spark, f"{scratch}/quarantine").collect()
    found = {r[:2] for r in expected}
    assert Counter(tuple(r) for r in left) == brute.multiset(r for r in brute.quarantine(lines) if r[:2] not in found)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unidentified_lines_are_recovered_once(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    quarantine = brute.quarantine(brute.load(path, "feed_lines"))
    first, again = (rows(feeds.recover_unidentified(spark, path, scratch)) for _ in range(2))
    assert first == again
    found = {r[:2] for r in first}
    assert found and found <= {r[:2] for r in quarantine if r[4] == "bad_id"}
    left = versioned.read_current(spark, f"{scratch}/quarantine")
    assert rows(left) == brute.multiset(r for r in quarantine if r[:2] not in found)
    typed = [versioned.read_current(spark, f"{scratch}/{name}") for name in ("clients", "financial")]
    assert [df.columns[3:] for df in typed] == [schemas.CLIENTS.names, schemas.FINANCIAL.names]
    assert {tuple(r) for df in typed for r in df.select("file_name", "line_no").collect()} == found


def test_lines_belong_to_the_only_client_that_agrees(spark):
    # Records made up for this test.
    versions = spark.createDataFrame(
        [(1, "a", "b", "c"), (1, "a", "b", "x"), (2, "a", "y", "c"), (3, "p", "q", None), (None, "p", "q", "r")],
        "id long, f string, g string, h string",
    )
    unknown = spark.createDataFrame(
        [(1, "a", "b", None), (2, "a", None, "c"), (3, "p", "q", "r"), (4, "p", None, None), (5, "b", "a", "z")],
        "line long, f string, g string, h string",
    )
    found = recovery.owners(unknown, versions, ("f", "g", "h"), 2, ["line"])
    assert {tuple(r) for r in found.collect()} == {(1, 1), (3, 3)}
