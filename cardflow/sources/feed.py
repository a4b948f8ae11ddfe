"""Reading delivered CSV feeds that have landed as one row per physical line.

A landed feed is a DataFrame with the columns of ``schemas.FEED_LINE_SCHEMA``:
``file_name, feed, cut_at, arrived_at, line_no, line``. Line 1 of every file is
its header. Keeping the line number lets every typed row point back to the
exact line it came from, which the quarantine and the audits need.

Splitting uses Spark's own CSV parser through ``from_csv`` (comma separator,
double-quote quoting, backslash escape), so a line splits exactly as
``spark.read.csv`` would split it. Fields are split as text first and then read
with the strict readers of ``cardflow.functions.parsing``; that way an
unreadable field becomes NULL without failing the job, and the raw text stays
available to tell an empty field from an unreadable one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions.parsing import read_field
from cardflow.functions.text import strip_whitespace
from cardflow.schemas import FeedLayout

# Options of the delivered CSV dialect, as Spark's CSV reader names them.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

# A field that starts with a double quote runs to the closing quote, or to the end of the line
# when there is none; \" inside is a quote. The possessive groups keep long fields off the stack.
_QUOTED_FIELD = r'(^|,)"(?:[^"\\]++|\\.?)*+(?:"|$)'

_RAW = "_raw"

# Rejected files are broadcast to the line scan when there are at most this many.
MAX_BROADCAST_FILES = 50_000


def data_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Lines that carry records: not the header (line 1) and not empty."""
    out = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    if feed is not None:
        out = out.where(F.col("feed") == feed)
    return out


def field_count(line: Column) -> Column:
    """Number of fields in a line, counting commas inside quoted fields as text."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, ",", -1)).cast("long")


def split_fields(line: Column, layout: FeedLayout) -> Column:
    """Struct of the layout's fields as text; missing fields NULL, extra ones dropped.

    The struct comes out of an exploded one-element array, so that Spark parses each line once
    and does not copy the parser into every later filter and column.
    """
    return F.explode(F.array(F.from_csv(line, layout.string_schema.simpleString(), CSV_OPTIONS)))


def _typed(layout: FeedLayout) -> list[Column]:
    return [
        read_field(F.col(f"{_RAW}.{name}"), kind).alias(name) for name, kind in layout.fields
    ]


def parse_lines(lines: DataFrame, layout: FeedLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of a feed's data lines, bound by position, one per line.

    Returns ``file_name, line_no`` followed by the layout's fields, then the
    columns named in ``keep`` (for example ``cut_at``). Unreadable fields are
    NULL; the row is always kept.
    """
    src = data_lines(lines, layout.feed)
    return src.select(
        "file_name",
        "line_no",
        split_fields(F.col("line"), layout).alias(_RAW),
        *keep,
    ).select("file_name", "line_no", *_typed(layout), *keep)


def header_names_ok(header: Column, feed: Column) -> Column:
    """True when the header, split at commas, trimmed and lower-cased, is the declared one."""
    normalised = F.array_join(
        F.transform(
            F.split(header, ",", -1),
            lambda name: F.lower(strip_whitespace(name)),
        ),
        ",",
    )
    expected = F.coalesce(
        *[F.when(feed == f, F.lit(lay.header)) for f, lay in schemas.LAYOUTS.items()]
    )
    return F.coalesce(normalised == expected, F.lit(False))


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: its feed, header text and whether the header is as declared.

    Only line 1 of each file is read, so this is a narrow scan plus a filter.
    """
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        "feed",
        F.col("line").alias("header"),
        header_names_ok(F.col("line"), F.col("feed")).alias("header_ok"),
    )


def _reason(layout: FeedLayout, header_ok: Column) -> Column:
    """First failing check of a data line, or NULL when the line is clean."""
    reason = F.when(~F.coalesce(header_ok, F.lit(False)), F.lit("bad_header")).when(
        F.col("_fields") != layout.width, F.lit("field_count")
    )
    for name, kind in layout.fields:
        if kind == schemas.STRING:
            continue
        reason = reason.when(
            F.col(f"{_RAW}.{name}").isNotNull() & F.col(name).isNull(), F.lit(f"bad_{name}")
        )
    return reason


def rejected_files(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Files whose lines cannot be trusted by position: ``file_name``.

    A file is rejected when its line 1 is not the declared header, or when it
    has no line 1 at all. Header texts are read with a filter on the line number, and
    missing ones are found by a grouped pass that never reads the text (one small row
    per file and task). The result holds one row per rejected file, normally a handful.
    """
    src = lines if feed is None else lines.where(F.col("feed") == feed)
    wrong = header_check(src).where(~F.col("header_ok")).select("file_name")
    headless = (
        src.groupBy("file_name", "feed")
        .agg(F.bool_or(F.col("line_no") == 1).alias("_has_header"))
        .where(~F.coalesce("_has_header", F.lit(False)))
        .select("file_name")
    )
    return wrong.unionByName(headless).distinct()


def _few_files(files: DataFrame) -> tuple[DataFrame, int]:
    """A list of files, found once and marked for broadcast when it is short, and its length up to that bound."""
    rows = files.limit(MAX_BROADCAST_FILES + 1).collect()
    if len(rows) <= MAX_BROADCAST_FILES:
        files = F.broadcast(files.sparkSession.createDataFrame(rows, files.schema))
    return files, len(rows)


def with_file_verdict(rows: DataFrame, lines: DataFrame, feed: str | None = None) -> DataFrame:
    """``rows`` (with ``file_name``) plus ``header_ok``, false for lines of rejected files.

    The rejected files are listed once. With none, no join is planned at all; up to
    ``MAX_BROADCAST_FILES`` names are sent to every task, so the line table is never
    shuffled for this test; beyond that bound Spark plans an ordinary join.
    """
    rejected, found = _few_files(rejected_files(lines, feed))
    if not found:
        return rows.withColumn("header_ok", F.lit(True))
    return rows.join(rejected.withColumn("_rejected", F.lit(True)), "file_name", "left").withColumn(
        "header_ok", F.col("_rejected").isNull()
    ).drop("_rejected")


def classify_lines(lines: DataFrame, layout: FeedLayout, files_checked: bool = False) -> DataFrame:
    """Every data line of a feed, typed, with ``reason`` (NULL when the line is clean).

    Columns: ``file_name, line_no, feed, line, cut_at, arrived_at``, the typed
    fields of the layout, and ``reason``. ``files_checked`` says the lines were
    already cut to files with a good header, so that test is not repeated.
    """
    rows = data_lines(lines, layout.feed).select(
        "file_name",
        "line_no",
        "feed",
        "line",
        "cut_at",
        "arrived_at",
        split_fields(F.col("line"), layout).alias(_RAW),
        field_count(F.col("line")).alias("_fields"),
    )
    typed = rows.select("*", *_typed(layout))
    if files_checked:
        judged = typed.withColumn("header_ok", F.lit(True))
    else:
        judged = with_file_verdict(typed, lines, layout.feed)
    return judged.select(
        "file_name",
        "line_no",
        "feed",
        "line",
        "cut_at",
        "arrived_at",
        *layout.names,
        _reason(layout, F.col("header_ok")).alias("reason"),
    )


def clean_rows(lines: DataFrame, layout: FeedLayout, files_checked: bool = False) -> DataFrame:
    """Typed rows of the lines that pass every check, with their delivery columns."""
    return (
        classify_lines(lines, layout, files_checked)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines of both feeds that fail a check: ``file_name, line_no, feed, line, reason``."""
    parts = [
        classify_lines(lines, layout)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "feed", "line", "reason")
        for layout in schemas.LAYOUTS.values()
    ]
    return parts[0].unionByName(parts[1])


def malformed_records(lines: DataFrame, layout: FeedLayout = schemas.FINANCIAL) -> DataFrame:
    """Data lines a permissive read keeps only partly: wrong field count or an unreadable field.

    Rows carry the fields as the permissive read gives them.
    """
    rows = data_lines(lines, layout.feed).select(
        "file_name",
        "line_no",
        split_fields(F.col("line"), layout).alias(_RAW),
        field_count(F.col("line")).alias("_fields"),
    )
    typed = rows.select("*", *_typed(layout))
    broken = F.col("_fields") != layout.width
    for name in layout.typed_fields():
        broken = broken | (F.col(f"{_RAW}.{name}").isNotNull() & F.col(name).isNull())
    return typed.where(broken).select("file_name", "line_no", *layout.names)


def reordered_rows(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Clean typed rows of the files that hold the declared columns in another order.

    Their headers fail the check by position but name every declared column once, so each field is
    read as the column its file's header names. Columns: ``file_name, line_no, cut_at`` and the
    layout's. Lines that fail a check all the same are left out.
    """
    names = F.transform(F.split("line", ",", -1), lambda name: F.lower(strip_whitespace(name)))
    headers = lines.where((F.col("line_no") == 1) & (F.col("feed") == layout.feed)).select(
        "file_name", names.alias("_names")
    ).where(
        (F.sort_array("_names") == F.lit(sorted(layout.names))) & (F.col("_names") != F.lit(list(layout.names)))
    )
    headers, _ = _few_files(headers)
    rows = data_lines(lines, layout.feed).join(headers, "file_name").select(
        "file_name", "line_no", "cut_at", "_names",
        split_fields(F.col("line"), layout).alias("_given"), field_count(F.col("line")).alias("_fields"),
    )
    given = F.array(*[F.col("_given")[name] for name in layout.names])
    named = F.struct(*[F.element_at(given, F.array_position("_names", name).cast("int")).alias(name) for name in layout.names])
    return (
        rows.withColumn(_RAW, named).select("*", *_typed(layout)).where(_reason(layout, F.lit(True)).isNull())
        .select("file_name", "line_no", "cut_at", *layout.names)
    )
