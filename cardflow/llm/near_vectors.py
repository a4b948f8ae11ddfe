"""Near-duplicate embeddings by counting collisions on random lines.

Two vectors that point almost the same way also fall close together on almost every line
they are projected on. Vectors of one label are cut into blocks and every two blocks meet
in one task. There each line's values are sorted, every vector takes those within a window
around its own value, and the number of lines on which two vectors meet is counted. Pairs
with enough collisions are checked by their cosine in double precision. Window and count
follow from the wanted cosine and recall, so they do not depend on the data.

Equal vectors are handled once, as one vector with a number of copies. A task returns one
row for each vector at most, never its pairs: the number of linked vectors, and the smallest
id of the group it belongs to within the two blocks. These groups are then joined up.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.operators import graph

LEAST_COSINE = 0.93
# Random lines, the window around a vector's value in deviations of a pair's distance on a
# line, and the largest part of pairs at exactly the wanted cosine that may be missed.
LINES = 96
WINDOW = 1.6
MISSED = 1e-5
BLOCK_VECTORS = 1_000


def least_collisions(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The number of collisions that all but ``missed`` of the wanted pairs reach."""
    meet = math.erf(window / math.sqrt(2))
    below, count = 0.0, 0
    while True:
        below += math.comb(lines, count) * meet**count * (1 - meet) ** (lines - count)
        if below > missed:
            return count
        count += 1


def collisions(a: np.ndarray, b: np.ndarray, half_window: float) -> np.ndarray:
    """On how many lines each row of ``a`` has each row of ``b`` in its window.

    The columns are lines. Places in a line's sorted order are compared, not the values.
    """
    count = np.zeros((len(a), len(b)), dtype=np.uint8)
    for x, y in zip(a.T, b.T):
        order = np.argsort(y, kind="stable")
        place = np.empty(len(y), dtype=np.uint16)
        place[order] = np.arange(len(y))
        first = np.searchsorted(y[order], x - half_window, "left").astype(np.uint16)
        last = np.searchsorted(y[order], x + half_window, "right").astype(np.uint16)
        count += (place >= first[:, None]) & (place < last[:, None])
    return count


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float = LEAST_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors in double precision) with at least that cosine."""
    lines = np.random.default_rng(7).standard_normal((a.shape[1], LINES))
    half = WINDOW * math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    i, j = np.nonzero(collisions(a @ lines, b @ lines, half) >= least_collisions())
    close = np.zeros(len(i), dtype=bool)
    for begin in range(0, len(i), 100_000):
        part = slice(begin, begin + 100_000)
        close[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= cosine
    return i[close], j[close]


def smallest_reachable(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest one that links lead to."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(
    vectors: DataFrame, cosine: float = LEAST_COSINE, block_vectors: int = BLOCK_VECTORS,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id``: links and groups of near-equal vectors with equal labels.

    Vectors that are null or zero, or hold a null, NaN or infinity, and those without a
    label link with nothing, as do vectors of different lengths. Ids are to be unique: rows
    that repeat an id count as vectors of their own and share one result. Null ids link with
    nothing. Other columns are not used.
    """
    every = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).alias("label"),
        F.col(embedding).cast("array<double>").alias("embedding"),
    )
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    usable = every.where(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull()
        & (length > 0) & (length < float("inf")) & ~F.isnan(length)
    )
    classes = workspace.cut_lineage(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    blocks = classes.groupBy("label").agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    # A vector goes to every pair of blocks that holds its own.
    placed = (
        classes.join(blocks, "label").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .select("label", "low", "high", "own", "first_id", "copies", "embedding")
    )

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in group.groupby(group["embedding"].map(len)):
            same = same.sort_values("first_id")
            unit = np.stack(same["embedding"].to_numpy())
            unit = unit / np.sqrt((unit * unit).sum(axis=1))[:, None]
            left = np.flatnonzero(same["own"] == same["low"])
            right = np.flatnonzero(same["own"] == same["high"])
            i, j = linked_pairs(unit[left], unit[right], cosine)
            i, j = left[i], right[j]
            if same["low"].iloc[0] == same["high"].iloc[0]:
                i, j = i[i < j], j[i < j]
            ids, copies = same["first_id"].to_numpy(), same["copies"].to_numpy()
            links = np.zeros(len(ids), dtype=np.int64)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            some = links > 0
            found.append(pd.DataFrame({
                "first_id": ids[some], "links": links[some], "near": ids[smallest_reachable(len(ids), i, j)][some],
            }))
        return pd.concat(found)

    near = workspace.cut_lineage(
        placed.groupBy("label", "low", "high").applyInPandas(meet, "first_id long, links long, near long")
    )
    groups = graph.connected_groups(near, "first_id", "near").select(
        F.col("first_id"), F.col("group_id")
    )
    links = near.groupBy("first_id").agg(F.sum("links").alias("links"))
    result = (
        classes.join(links, "first_id", "left").join(groups, "first_id", "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group_id", "first_id").alias("component_id"),
        )
    )
    return every.join(result, ["label", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNull(), None).otherwise(F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
