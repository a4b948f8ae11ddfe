"""Every row with the one that follows it by id, for tables of any size.

Rows go to ranges of ids with about as many rows each, which are sorted on their own. The last row
of a range finds its successor as a guest, a copy of the next range's first row, so every text is
shuffled once. The driver knows one limit for each range, as in any sort by range.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts, about, and ranges whose first rows are sent to every task at most.
RANGE_ROWS = 10_000
BROADCAST_RANGES = 1_000_000


def in_ranges(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows with a ``range`` that rises with ``key`` and has about ``RANGE_ROWS`` rows; null for a null key."""
    ranges = max(2, math.ceil(rows.count() / RANGE_ROWS))
    shares = F.lit(np.arange(1, ranges) / ranges)
    limits = rows.agg(F.percentile_approx(key, shares, max(10_000, 4 * ranges))).first()[0]
    splits = [-math.inf, *sorted({float(x) for x in limits or [0]}), math.inf]
    placed = Bucketizer(splits=splits, inputCol=key, outputCol="range", handleInvalid="keep").transform(rows)
    return placed.withColumn("range", F.when(F.col(key).isNotNull(), F.col("range").cast("long")))


def with_next(rows: DataFrame, carried: list[str], key: str = "doc_id") -> DataFrame:
    """``key`` and the ``carried`` columns of every row, and those of the next row as ``next_*``.

    The first row follows the last. Rows with one key follow each other in any order; those
    without a key come among themselves, before all others.
    """
    placed = in_ranges(rows, key)
    firsts = placed.groupBy("range").agg(F.min(key).alias(key))
    # One row for each range: the range before it, or the last one for the first.
    order = Window.orderBy("range")
    before = firsts.select(
        key, F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy())).alias("guest_of")
    )
    if before.count() <= BROADCAST_RANGES:
        before = F.broadcast(before)
    copies = F.array_compact(F.array(
        F.struct(F.col("range").alias("at"), F.lit(False).alias("guest")),
        F.when(F.col("guest_of").isNotNull(), F.struct(F.col("guest_of").alias("at"), F.lit(True).alias("guest"))),
    ))
    dealt = placed.join(before, key, "left").select(key, *carried, F.inline(copies))
    following = Window.partitionBy("at").orderBy("guest", key)
    return dealt.select(
        key, *carried, "guest", *[F.lead(c).over(following).alias(f"next_{c}") for c in carried]
    ).where(~F.col("guest")).drop("guest")
