"""An equi-join that splits hot keys across tasks by salting.

One client may hold a large share of all card rows. In a shuffle join every
row of a key meets in one task, so such a key makes one task as large as a
big fraction of the input. Here a sketch of bounded size finds the keys with
more than ``rows_per_task`` rows on the large side; one small sketch per task is
all that is shuffled for it. Such a key gets ``ceil(rows / rows_per_task)`` salt
buckets: each of its large-side rows goes to one of them, and its small-side rows
are copied once per bucket. Every pair still meets exactly once, so the result is
the plain inner join's, row for row, whatever the sketch says.

The bucket follows from the row and from the partition it comes from. Copies of
one row therefore spread over the buckets, and a retried task still rebuilds
the same ones.

Keys that are not hot get salt 0 on both sides and behave as in a plain join;
Spark's adaptive execution still decides between broadcast and shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Large-side rows of one key that one task should handle at most.
ROWS_PER_TASK = 2_000_000
# Hot keys that are split up, the most frequent first, and keys that the sketch keeps track of.
MOST_HOT_KEYS = 10_000
TRACKED_KEYS = 100_000

_SALT = "_salt"
_HASH = "_hash"
_BUCKETS = "_buckets"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hashed(keys: list[str]) -> Column:
    """One number for the key columns; two keys that share it are merely split alike. NULL without a key."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.when(present, F.xxhash64(*keys))


def hot_keys(big: DataFrame, key: str | Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame | None:
    """The hot keys of ``big`` for one or several joins: hashes and buckets, or None when there are none.

    At most ``MOST_HOT_KEYS`` rows, which every join sends to all tasks.
    """
    found = big.select(_hashed(_keys(key)).alias(_HASH)).where(F.col(_HASH).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(_HASH), F.lit(MOST_HOT_KEYS), F.lit(TRACKED_KEYS))
    ).first()[0]
    hot = [(x["item"], -(-x["count"] // rows_per_task)) for x in found or () if x["count"] > rows_per_task]
    return big.sparkSession.createDataFrame(hot, f"{_HASH} long, {_BUCKETS} int") if hot else None


def _with_buckets(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    return df.withColumn(_HASH, _hashed(keys)).join(F.broadcast(hot), _HASH, "left")


def _dealt(big: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """The large side, each row with the bucket it goes to."""
    row = F.xxhash64(F.spark_partition_id(), *big.columns)
    salt = F.coalesce(F.pmod(row, F.col(_BUCKETS).cast("long")), F.lit(0)).cast("int")
    return _with_buckets(big, keys, hot).select(*big.columns, salt.alias(_SALT))


def _copied(small: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """The small side, each row once for every bucket of its key."""
    buckets = F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1)
    return _with_buckets(small, keys, hot).select(*small.columns, F.explode(buckets).alias(_SALT))


def salted_inner_join(
    small: DataFrame,
    big: DataFrame,
    key: str | Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``small.join(big, keys, "inner")`` with hot keys of ``big`` split into buckets.

    Output columns: the keys, then the other columns of ``small``, then those of ``big``.
    """
    return join_with_hot_keys(small, big, key, hot_keys(big, key, rows_per_task))


def join_with_hot_keys(
    small: DataFrame, big: DataFrame, key: str | Sequence[str], hot: DataFrame | None
) -> DataFrame:
    """The salted inner join for hot keys found beforehand (a plain join when ``hot`` is None)."""
    keys = _keys(key)
    if hot is None:
        return small.join(big, keys, "inner")
    return _copied(small, keys, hot).join(_dealt(big, keys, hot), [*keys, _SALT], "inner").drop(_SALT)


def salted_anti_join(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``big.join(small, keys, "left_anti")`` with hot keys of ``big`` split into buckets.

    Rows of ``big`` whose keys match no row of ``small`` (rows with a NULL key
    included, as in any anti join). Only the key columns of ``small`` are used.
    """
    keys = _keys(key)
    known, hot = small.select(*keys).distinct(), hot_keys(big, keys, rows_per_task)
    if hot is None:
        return big.join(known, keys, "left_anti")
    return _dealt(big, keys, hot).join(_copied(known, keys, hot), [*keys, _SALT], "left_anti").select(*big.columns)
