"""Finding the record that a delivered line belongs to when its id cannot be read."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import schemas, workspace
from cardflow.schemas import FeedLayout
from cardflow.sources import feed

# What tells clients apart, and how many of these fields a line must share with one version of a client.
PERSONAL = ("first_name", "last_name", "email", "phone", "birthdate")
SHARED = 3


def _marks(df: DataFrame, fields: Sequence[str], shared: int, *keep: str) -> DataFrame:
    """``keep`` and ``mark``: one row for every choice of ``shared`` fields of a row without a NULL.

    Two rows have a mark in common exactly when they agree in at least ``shared`` fields. A mark
    is a digest of 128 bits, so a long text does not travel several times.
    """
    choices = []
    for chosen in itertools.combinations(fields, shared):
        named = [F.lit(",".join(chosen)), *map(F.col, chosen)]
        mark = F.struct(F.xxhash64(*named).alias("a"), F.xxhash64(*reversed(named), F.lit(1)).alias("b"))
        present = F.lit(True)
        for c in chosen:
            present = present & F.col(c).isNotNull()
        choices.append(F.when(present, mark))
    return df.select(*keep, F.explode(F.array_compact(F.array(*choices))).alias("mark"))


def owners(unknown: DataFrame, versions: DataFrame, fields: Sequence[str], shared: int, line: Sequence[str]) -> DataFrame:
    """The columns ``line`` and ``id``: whose versions agree with a row in ``shared`` fields, if it is one id only.

    ``versions`` has ``id`` and the fields. Each mark is reduced to the smallest and the largest id
    that has it, with partial sums before the shuffle, so a mark that many clients share costs one row.
    """
    asked = _marks(unknown, fields, shared, *line)
    holders = _marks(versions.where("id IS NOT NULL"), fields, shared, "id").groupBy("mark").agg(
        F.min("id").alias("_least"), F.max("id").alias("_most")
    )
    return asked.join(holders, "mark").groupBy(*line).agg(
        F.min("_least").alias("id"), F.max("_most").alias("_most")
    ).where(F.col("id") == F.col("_most")).drop("_most")


def identified_lines(clients: DataFrame, accounts: DataFrame, lines: DataFrame) -> dict[FeedLayout, DataFrame]:
    """For each feed, the records of lines quarantined for their id that belong to exactly one client.

    A client line belongs to a client if one version of it, stored or delivered, has at least three
    of its names, email, phone and birth date; a financial line, if an account of the client has its
    card number. NULL equals nothing. Columns: ``file_name, line_no, cut_at`` and the layout's.
    """
    out = {}
    for layout, stored, fields, shared, needed in (
        (schemas.CLIENTS, clients, PERSONAL, SHARED, ["id"]), (schemas.FINANCIAL, accounts, ("cc_n",), 1, ["id", "cc_n"]),
    ):
        # Written once: the lines to recover and the versions both come from it.
        delivered = workspace.written(
            feed.classify_lines(lines, layout).where("reason IS NULL OR reason = 'bad_id'")
            .select("file_name", "line_no", "cut_at", *layout.names, "reason"), f"judged-{layout.feed}",
        )
        unknown = delivered.where("reason = 'bad_id'")
        versions = stored.select("id", *fields).unionByName(delivered.where("reason IS NULL").select("id", *fields))
        line = ["file_name", "line_no"]
        found = owners(unknown, versions.dropna(subset=needed), fields, shared, line)
        out[layout] = unknown.drop("id", "reason").dropDuplicates(line).join(found, line).select(
            *line, "cut_at", *layout.names
        )
    return out
