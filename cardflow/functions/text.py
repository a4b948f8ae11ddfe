"""Case-insensitive term and pattern tests on text columns.

Terms are matched literally: both sides are upper-cased with the full Unicode
mapping (so 'strasse' finds 'Straße') and the term must occur somewhere in the
value. Patterns are Java regular expressions searched anywhere in the value with
Unicode case folding. NULL values never match.

A list becomes one OR of simple predicates, built as a balanced tree: constants stay
constants, so a pattern is compiled once, and long lists do not nest deeply.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Inline flags for case-insensitive matching with Unicode case folding.
CASE_INSENSITIVE_UNICODE = "(?iu)"


def check_terms(terms: Iterable[str] | None, what: str = "terms") -> list[str]:
    """Return the terms as a list, refusing None, a bare string and NULL elements."""
    if terms is None:
        raise TypeError(f"{what} must be a list of strings, not None")
    if isinstance(terms, (str, bytes)):
        raise TypeError(f"{what} must be a list of strings, not one string")
    out = list(terms)
    for t in out:
        if not isinstance(t, str):
            raise TypeError(f"every element of {what} must be a string, got {t!r}")
    return out


# White space as Python's str.strip() sees it: ASCII and Unicode spaces, separators and controls 1C-1F.
WHITESPACE_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def upper_full(c: Column) -> Column:
    """Upper-case with the full Unicode mapping ('ß' becomes 'SS')."""
    return F.upper(c)


def contains_any(c: Column, terms: Iterable[str]) -> Column:
    """True when the value holds any term, ignoring case; NULL for a NULL value.

    An empty list or an empty term keeps every non-NULL value.
    """
    terms = check_terms(terms)
    if not terms or any(t == "" for t in terms):
        return c.isNotNull()
    value = upper_full(c)
    # Terms are upper-cased by Spark too (folded to constants by the optimizer),
    # so both sides use the same Unicode mapping.
    return _any_of([value.contains(upper_full(F.lit(t))) for t in sorted(set(terms))])


def _any_of(tests: list[Column]) -> Column:
    """The tests joined by OR as a balanced tree."""
    while len(tests) > 1:
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) // 2 * 2:]
    return tests[0]


def validate_patterns(patterns: Iterable[str]) -> list[str]:
    """Compile every pattern as a Java regular expression; raise ValueError on the first bad one.

    Runs before any data is read, so a bad request fails fast. The patterns are
    the caller's argument list; they are compiled by the same JVM regex engine
    the filter uses, through one small Spark query.
    """
    patterns = check_terms(patterns, "patterns")
    if not patterns:
        return patterns
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("an active SparkSession is needed to check patterns")
    checked = spark.createDataFrame([(i, p) for i, p in enumerate(patterns)], "i int, p string")
    bad = checked.where(~pattern_is_valid(F.col("p"))).orderBy("i").limit(1).collect()
    if bad:
        raise ValueError(f"not a valid regular expression: {bad[0]['p']!r}")
    return patterns


def matches_any(c: Column, patterns: Iterable[str]) -> Column:
    """True when any pattern is found in the value, ignoring case; NULL for a NULL value.

    Each pattern is tested on its own, so alternation or groups inside one
    pattern never leak into another. An empty list keeps every non-NULL value.
    """
    patterns = validate_patterns(patterns)
    if not patterns:
        return c.isNotNull()
    return _any_of([c.rlike(CASE_INSENSITIVE_UNICODE + p) for p in sorted(set(patterns))])


def pattern_is_valid(pattern: Column) -> Column:
    """Column test: true when the text compiles as a Java regular expression.

    Evaluated on the executors, so a whole table of submitted patterns can be
    checked without collecting it.
    """
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        F.concat(F.lit(CASE_INSENSITIVE_UNICODE), pattern),
    )
    return compiled.isNotNull()


def term_matches(
    value: Column,
    mode: Column,
    term: Column,
    value_upper: Column | None = None,
    term_upper: Column | None = None,
) -> Column:
    """Column test of one (mode, term) pair against a value, for term tables.

    mode 'contains': the upper-cased value holds the upper-cased term.
    mode 'regex': the pattern is found with case folding.
    A NULL term (an empty request) or an empty term keeps every non-NULL value.
    ``value_upper`` and ``term_upper`` may carry the upper-cased texts already
    computed once per row, so a join testing many pairs does not redo them.
    """
    keep_all = term.isNull() | (term == "")
    value_upper = upper_full(value) if value_upper is None else value_upper
    term_upper = upper_full(term) if term_upper is None else term_upper
    contains = value_upper.contains(term_upper)
    regex = F.regexp_like(value, F.concat(F.lit(CASE_INSENSITIVE_UNICODE), term))
    return value.isNotNull() & (
        keep_all | F.when(mode == "regex", regex).otherwise(contains)
    )
