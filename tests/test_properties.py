"""Property checks: the term filter agrees with Python's substring test, renames take any permutation."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardflow.operators import transforms
from cardflow.sources import feed
from cardflow import schemas

import brute

ASCII_TEXT = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), ASCII_TEXT), min_size=1, max_size=30),
       terms=st.lists(ASCII_TEXT, max_size=4))
def test_contains_any_is_a_substring_test(spark, values, terms):
    df = spark.createDataFrame(list(enumerate(values)), "id long, country string")
    got = sorted(r.id for r in transforms.filter_contains_any(df, "country", terms).collect())
    expected = sorted(i for i, v in enumerate(values) if brute.contains_any(v, terms))
    assert got == expected


@SETTINGS
@given(order=st.permutations(list(range(6))))
def test_rename_takes_any_permutation(spark, order):
    names = ["c0", "c1", "c2", "c3", "c4", "c5"]
    df = spark.createDataFrame([tuple(range(6))], names)
    new = [names[i] for i in order]
    out = transforms.rename_positional(df, new)
    assert out.columns == new
    assert tuple(out.collect()[0]) == tuple(range(6))


FIELD = st.one_of(
    st.text(alphabet="ab ,1", max_size=5),
    st.text(alphabet='ab ,1"', max_size=5).map(lambda s: '"' + s.replace('"', '\\"') + '"'),
)


@SETTINGS
@given(lines=st.lists(st.lists(FIELD, min_size=1, max_size=8).map(",".join), min_size=1, max_size=20))
def test_split_agrees_with_the_plain_splitter(spark, lines):
    rows = [("f", "financial", None, None, i + 2, line) for i, line in enumerate(lines)]
    rows.append(("f", "financial", None, None, 1, "id,cc_t,cc_n,cc_mc,a,ac_t"))
    df = spark.createDataFrame(rows, schemas.FEED_LINE_SCHEMA)
    got = sorted(tuple(r) for r in feed.parse_lines(df, schemas.FINANCIAL).collect())
    plain = [{"file_name": r[0], "feed": r[1], "line_no": r[4], "line": r[5]} for r in rows]
    assert got == sorted(brute.scan(plain, "financial"))
    counts = {r.line_no: r.n for r in df.select("line_no", feed.field_count(df.line).alias("n")).collect()}
    for r in plain:
        if r["line_no"] > 1 and r["line"] != "":
            assert counts[r["line_no"]] == len(brute.split_csv(r["line"]))
