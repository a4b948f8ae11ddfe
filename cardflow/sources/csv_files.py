"""CSV files on storage: the delivered inputs and the headerless extract output.

Reading binds fields by position against a declared layout. The header line of
each file is skipped, never matched, so a file whose columns were reordered is
read by position without an error; ``feed.header_check`` is the place to catch
that. Fields are read as text by Spark's CSV reader and then typed with the
same strict readers the line-based path uses, so both paths agree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.parsing import read_field
from cardflow.schemas import FeedLayout
from cardflow.sources.feed import CSV_OPTIONS


def _as_list(paths: str | Iterable[str]) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    out = list(paths)
    if not out:
        raise ValueError("at least one input path is needed")
    return out


def read_csv(
    spark: SparkSession,
    paths: str | Iterable[str],
    layout: FeedLayout,
    with_file_name: bool = False,
    **options: str,
) -> DataFrame:
    """Read delivered CSV files with a header line into the layout's typed columns.

    Short rows are padded with NULL, extra fields dropped, blank lines skipped,
    and a field that cannot be read is NULL (the record is kept). The first line of
    a file is its header, also when it is blank. Extra reader options (for example
    ``multiLine``) pass through to Spark.
    """
    paths = _as_list(paths)

    def records(header: bool) -> DataFrame:
        reader = (
            spark.read.options(**CSV_OPTIONS)
            .option("header", header)
            .option("enforceSchema", True)
            .option("recursiveFileLookup", True)
            .options(**options)
            .schema(layout.string_schema)
        )
        return reader.csv(paths).select("*", F.col("_metadata.file_path").alias("source_file"))

    raw = records(header=True)
    headless = _files_with_blank_header(spark, paths)
    if not headless.isEmpty():
        # Spark takes the first line with text for the header, which in these files is a record.
        raw = raw.join(headless, "source_file", "left_anti").unionByName(
            records(header=False).join(headless, "source_file", "left_semi")
        )
    cols = [read_field(F.col(name), kind).alias(name) for name, kind in layout.fields]
    return raw.select(*cols, *(["source_file"] if with_file_name else []))


def _files_with_blank_header(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``source_file`` of the files whose first line is blank.

    The lines at the start of a file lie in one split and get rising numbers there, so the
    smallest number is the first line's. Its last bit says whether the line is blank.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(paths)
    blank = (~F.col("value").rlike(r"[^\x00-\x20]")).cast("long")
    return (
        lines.select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split"),
            (F.monotonically_increasing_id() * 2 + blank).alias("at"),
        )
        .where("split = 0").groupBy("source_file").agg(F.min("at").alias("first"))
        .where("first % 2 = 1").select("source_file")
    )


# Text is written as it is: surrounding spaces are kept, NULL is an empty field and
# an empty string is a quoted empty field ("").
WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading it back: only an empty unquoted field is NULL, so "" stays an empty string.
# The NULL marker is a control character that delivered text never holds.
READ_BACK_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "header": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    # Quoted text may hold line breaks. Part files are task-sized, so not splitting them costs little.
    "multiLine": "true",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write rows as comma-separated text without a header, replacing the folder.

    Everything already in the folder is removed. Spark's commit protocol writes
    ``_SUCCESS`` only after every part file is in place, so a reader can tell a
    complete output from a broken one, and an empty result still leaves a
    complete, empty output. Text values keep their surrounding spaces.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).options(**options).csv(path)


def read_headerless(spark: SparkSession, path: str, schema, **options: str) -> DataFrame:
    """Read back headerless output written by ``write_csv`` with a declared schema."""
    return spark.read.options(**READ_BACK_OPTIONS).options(**options).schema(schema).csv(path)
