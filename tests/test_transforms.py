"""The extract's single steps on small tables built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.testing import assertDataFrameEqual

from cardflow import schemas
from cardflow.operators import transforms

# Made-up cards and countries.
ACCOUNT_ROWS = [
    (71, "visa", 4000000000000002, "NOK", True, "M"),
    (71, "visa", 4000000000000002, "NOK", True, "M"),
    (12, None, None, "isk", None, " L"),
]

COUNTRIES = [
    (1, "Norway"),
    (2, "NORWAY"),
    (3, " norway "),
    (4, "Sweden/Norway"),
    (5, "norwayish"),
]


def test_rename_keeps_values_and_order(spark):
    df = spark.createDataFrame(ACCOUNT_ROWS, ["id", "cc_t", "cc_n", "cc_mc", "a", "ac_t"])
    out = transforms.rename_positional(df, schemas.ACCOUNT_NAMES)
    expected = spark.createDataFrame(ACCOUNT_ROWS, list(schemas.ACCOUNT_NAMES))
    assert out.columns == list(schemas.ACCOUNT_NAMES)
    assertDataFrameEqual(out, expected, checkRowOrder=True)


def test_rename_swap_is_positional(spark):
    df = spark.createDataFrame([(1, "x")], ["a", "b"])
    out = transforms.rename_positional(df, ["b", "a"])
    assert out.columns == ["b", "a"]
    assert out.collect()[0] == (1, "x")


@pytest.mark.parametrize("names", [["a"], ["a", "b", "c"], ["a", "a"]])
def test_rename_refuses_bad_name_lists(spark, names):
    df = spark.createDataFrame([(1, "x")], ["a", "b"])
    with pytest.raises(ValueError):
        transforms.rename_positional(df, names)


def test_rename_refuses_bare_string(spark):
    df = spark.createDataFrame([(1, "x")], ["a", "b"])
    with pytest.raises(TypeError):
        transforms.rename_positional(df, "ab")


def test_filter_ignores_case_and_keeps_longer_values(spark):
    df = spark.createDataFrame(COUNTRIES, ["id", "country"])
    out = transforms.filter_contains_any(df, "country", ["nOrWaY"])
    assertDataFrameEqual(out, df)


def test_filter_needs_the_whole_term(spark):
    df = spark.createDataFrame(COUNTRIES, ["id", "country"])
    out = transforms.filter_contains_any(df, "country", ["norwayi"])
    assert [r.id for r in out.collect()] == [5]


def test_filter_terms_are_ored_without_repeating_rows(spark):
    rows = [(1, "Iceland and Greenland"), (2, "Greenland"), (3, "Green"), (4, "ICELAND")]
    df = spark.createDataFrame(rows, ["id", "country"])
    out = transforms.filter_contains_any(df, "country", ["iceland", "greenland", "land"])
    assert sorted(r.id for r in out.collect()) == [1, 2, 4]


def test_filter_matches_away_from_the_start(spark):
    df = spark.createDataFrame([(1, "Nigeria"), (2, "Romania"), (3, "Peru")], ["id", "country"])
    out = transforms.filter_contains_any(df, "country", ["Niger", "oman"])
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_filter_drops_null_and_keeps_repeats(spark):
    df = spark.createDataFrame(
        [(1, "Poland"), (1, "Poland"), (2, None), (None, "France")], "id long, country string"
    )
    out = transforms.filter_contains_any(df, "country", ["poland", "FRANCE"])
    assert sorted((r.id or 0) for r in out.collect()) == [0, 1, 1]


@pytest.mark.parametrize("terms", [[], [""], ["", "zzz"]])
def test_empty_list_or_empty_term_keeps_every_non_null(spark, terms):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "")], "id long, country string")
    out = transforms.filter_contains_any(df, "country", terms)
    assert sorted(r.id for r in out.collect()) == [1, 3]


@pytest.mark.parametrize("terms", [None, "Poland", ["Poland", None]])
def test_filter_refuses_non_lists(spark, terms):
    df = spark.createDataFrame([(1, "x")], ["id", "country"])
    with pytest.raises(TypeError):
        transforms.filter_contains_any(df, "country", terms)


def test_terms_are_literal(spark):
    df = spark.createDataFrame(
        [(1, "Russia"), (2, "U.S. Virgin Islands"), (3, "Cocos (Keeling) Islands")],
        ["id", "country"],
    )
    out = transforms.filter_contains_any(df, "country", ["U.S.", "Cocos (Keeling) Islands"])
    assert sorted(r.id for r in out.collect()) == [2, 3]


def test_full_unicode_upper_case(spark):
    df = spark.createDataFrame([(1, "Straße"), (2, "Réunion"), (3, "Strasbourg")], ["id", "country"])
    assert sorted(r.id for r in transforms.filter_contains_any(df, "country", ["strasse"]).collect()) == [1]
    assert sorted(r.id for r in transforms.filter_contains_any(df, "country", ["RÉUNION"]).collect()) == [2]


def test_many_terms_do_not_overflow(spark):
    df = spark.createDataFrame([(1, "needle 1999"), (2, "hay")], ["id", "country"])
    terms = [f"needle {i}" for i in range(2000)]
    out = transforms.filter_contains_any(df, "country", terms)
    assert [r.id for r in out.collect()] == [1]


def test_regex_metacharacters_are_active(spark):
    df = spark.createDataFrame(
        [(1, "Russia"), (2, "U.S. Virgin Islands"), (3, "Poland")], ["id", "country"]
    )
    out = transforms.filter_regex_any(df, "country", ["u.s."])
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_regex_escapes_keep_their_meaning(spark):
    df = spark.createDataFrame([(1, "NATION_12"), (2, "Poland")], ["id", "country"])
    assert [r.id for r in transforms.filter_regex_any(df, "country", [r"\d"]).collect()] == [1]


def test_regex_anchors_and_case(spark):
    df = spark.createDataFrame(
        [(1, "France"), (2, " France"), (3, "NIGER"), (4, "Nigeria"), (5, "côte")],
        ["id", "country"],
    )
    out = transforms.filter_regex_any(df, "country", ["^fr", "niger$", "CÔTE"])
    assert sorted(r.id for r in out.collect()) == [1, 3, 5]


def test_invalid_pattern_is_refused_before_reading(spark):
    df = spark.createDataFrame([(1, "x")], ["id", "country"])
    with pytest.raises(ValueError):
        transforms.filter_regex_any(df, "country", ["("])


def test_join_multiplies_repeats_and_drops_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id long, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (3, "w")], "id long, r string")
    out = transforms.join_inner_using(left, right)
    assert out.columns == ["id", "l", "r"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "a", "x"),
        (1, "a", "y"),
        (1, "b", "x"),
        (1, "b", "y"),
    ]


def test_allowlist_keeps_three_columns_and_refuses_missing(spark):
    df = spark.createDataFrame(
        [(1, "A", "B", "a@x", "F", "Poland", "1", None)], schemas.CLIENTS.schema
    )
    assert transforms.project_allowlist(df).columns == ["id", "email", "country"]
    with pytest.raises(ValueError):
        transforms.project_allowlist(df.drop("email"))


def test_preview_orders_and_leaves_out_null_keys(spark):
    df = spark.createDataFrame([(i, 100 - i if i % 7 else None) for i in range(60)], "id long, k long")
    out = transforms.preview(df, 20, "k").collect()
    assert len(out) == 20
    keys = [r.k for r in out]
    assert keys == sorted(keys) and None not in keys
    assert keys[0] == 100 - 59


def test_salted_join_equals_the_plain_join(spark, small):
    from collections import Counter

    from cardflow.operators import joins
    from cardflow.sources import tables

    clients = tables.clients(spark, small)
    accounts = tables.accounts(spark, small)
    plain = transforms.attach_accounts(clients, accounts, rows_per_task=10**9)
    assert joins.hot_keys(accounts, "id", 50), "the small tables have a client with more than 50 card rows"
    salted = transforms.attach_accounts(clients, accounts, rows_per_task=50)
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in plain.collect())


def test_salted_join_with_repeated_rows_on_both_sides(spark):
    from collections import Counter

    from cardflow.operators import joins

    small = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "id long, s string")
    rows = [(1, i % 3) for i in range(40)] + [(2, 0), (2, 0), (None, 1), (3, 1)]
    big = spark.createDataFrame(rows, "id long, v long")
    got = joins.salted_inner_join(small, big, "id", rows_per_task=4)
    expected = small.join(big, ["id"], "inner")
    assert got.columns == expected.columns
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_salted_anti_join_equals_the_plain_anti_join(spark):
    from collections import Counter

    from cardflow.operators import joins

    big = spark.createDataFrame(
        [(1, i) for i in range(30)] + [(2, 0), (None, 5), (None, 5), (3, 1)], "id long, v long"
    )
    small = spark.createDataFrame([(2,), (2,), (None,), (4,)], "id long")
    got = joins.salted_anti_join(big, small, "id", rows_per_task=4)
    expected = big.join(small, ["id"], "left_anti")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())
    small_with_hot = small.union(spark.createDataFrame([(1,)], "id long"))
    got = joins.salted_anti_join(big, small_with_hot, "id", rows_per_task=4)
    expected = big.join(small_with_hot, ["id"], "left_anti")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_copies_of_a_row_spread_over_the_buckets(spark):
    from cardflow.operators import joins

    big = spark.createDataFrame([(1, "same")] * 1000 + [(2, "other")] * 5, "id long, v string").repartition(40)
    hot = joins.hot_keys(big, "id", 100)
    assert [r["_buckets"] for r in hot.collect()] == [10]
    sizes = {r["_salt"]: r["count"] for r in joins._dealt(big, ["id"], hot).where("id = 1").groupBy("_salt").count().collect()}
    assert len(sizes) >= 8 and max(sizes.values()) <= 300
