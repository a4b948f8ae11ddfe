"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, multiples of 1 / ``SCALE``, so that learning and coding are exact
and do not depend on how rows are spread over tasks. Codebooks are learned from all vectors:
every round assigns the parts to their nearest entries and moves each entry to the rounded-down
mean of its parts. A task adds up its parts for each entry, so only sums are sent around.

Distances are measured after a Walsh-Hadamard transform, which needs additions only and
multiplies every squared distance by the number of components. With its outputs ordered by
sequency (number of sign changes), most of a distance tends to lie in the first few. So the sum
over these alone already exceeds the full distance of the best entry for most others, which are
dropped early.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import batches

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Vectors that are compared with the entries together.
_ROWS = 4096

_SUMS = pa.schema([(c, pa.int64()) for c in ("part", "entry", "position", "total", "count")])


@functools.lru_cache(maxsize=8)
def _by_sequency(size: int) -> np.ndarray:
    """Places of the transform's outputs in order of their sign changes."""
    return np.argsort((np.diff(_butterflies(np.eye(size, dtype=np.int64)), axis=0) != 0).sum(axis=0))


def _butterflies(x: np.ndarray) -> np.ndarray:
    step, shape = 1, x.shape
    while step < shape[-1]:
        pairs = x.reshape(*shape[:-1], -1, 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(shape)
        step *= 2
    return x


def transformed(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, padded with zeros to a power of two, by sequency."""
    size = 1 << max(x.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*x.shape[:-1], size), dtype=x.dtype)
    padded[..., : x.shape[-1]] = x
    return _butterflies(padded)[..., _by_sequency(size)]


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of whole numbers its nearest entry, the first of equally near ones, and the squared distance."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 2 * largest * 2 * x.shape[1] >= 1 << 31:
        # Squares would not fit 64 bits, so Python's whole numbers do the rest.
        x, entries = x.astype(object), entries.astype(object)
    x, entries = transformed(x), transformed(entries)
    size = x.shape[1]
    early = max(1, size // 4)
    rows = np.arange(len(x))
    partial = ((x[:, None, :early] - entries[None, :, :early]) ** 2).sum(axis=2)
    likely = partial.argmin(axis=1)
    limit = partial[rows, likely] + ((x[:, early:] - entries[likely, early:]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= limit[:, None])
    total = partial[row, entry]
    for at in range(early, size):
        total = total + (x[row, at] - entries[entry, at]) ** 2
        left = total <= limit[row]
        row, entry, total = row[left], entry[left], total[left]
    # What is left comes row by row, entries ascending, and holds each row's nearest.
    order = np.lexsort((entry, total, row)) if total.dtype != object else sorted(
        range(len(row)), key=lambda i: (row[i], total[i], entry[i])
    )
    first = np.asarray(order, dtype=np.int64)[np.searchsorted(row, rows)]
    return entry[first], total[first] // size


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part: parts x entries x components, as whole numbers."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's entry numbers, one a part, and their squared distances."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest(parts[:, i], book) for i, book in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that entry numbers stand for."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)

    def written(self) -> str:
        """All components by part, entry and position, in decimal, with commas between."""
        return ",".join(str(x) for x in self.entries.ravel().tolist())


def whole_vectors(
    vectors: DataFrame, parts: int = PARTS, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id, label, whole``: the usable vectors in whole numbers, all of one length.

    Vectors that are null or hold a null, NaN or infinity are left out. Shorter ones are padded with
    zeros to the longest length, and that to a multiple of ``parts``. The result is written once.
    """
    usable = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
        F.col(embedding).cast("array<double>").alias("embedding"),
    ).where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("embedding"))
    return workspace.written(usable.select("vec_id", "label", F.concat(whole, zeros).alias("whole")), "whole-vectors")


def _slices(parts, column: int):
    """Record batches of at most ``_ROWS`` rows with their vectors as an array."""
    for part in parts:
        for begin in range(0, part.num_rows, _ROWS):
            some = part.slice(begin, _ROWS)
            yield some, some.column(column).flatten().to_numpy().reshape(some.num_rows, -1)


def learn(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the result of ``whole_vectors``.

    They start from the vectors with the smallest ids (by vector for equal ids, null ids last), so
    there are fewer than ``entries`` when there are fewer vectors. An entry that no part is nearest
    to stays as it is.
    """
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 1), dtype=np.int64))
    books = np.array([r["whole"] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(whole, Codebooks(books))
    return Codebooks(books)


def _moved(whole: DataFrame, books: Codebooks) -> np.ndarray:
    """Every entry at the mean of the parts that are nearest to it."""
    parts, entries, length = books.entries.shape

    def add_up(rows):
        total = np.zeros(books.entries.shape, dtype=np.int64)
        count = np.zeros((parts, entries), dtype=np.int64)
        for _, vectors in _slices(rows, 0):
            codes, _ = books.encode(vectors)
            cut = vectors.reshape(len(vectors), parts, length)
            for i in range(parts):
                np.add.at(total[i], codes[:, i], cut[:, i])
                count[i] += np.bincount(codes[:, i], minlength=entries)
        part, entry, position = np.indices(total.shape).reshape(3, -1)
        yield batches.rows(_SUMS, part, entry, position, total.ravel(), np.repeat(count.ravel(), length))

    sums = (
        whole.select("whole")
        .mapInArrow(add_up, "part long, entry long, position long, total long, count long")
        .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        .where("count > 0")
    )
    moved = books.entries.copy()
    # As many rows as the codebooks have components.
    for row in sums.collect():
        moved[row["part"], row["entry"], row["position"]] = row["total"] // row["count"]
    return moved


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id, label, codes, error``: a byte for each part, and the squared distance to what it stands for.

    Every row of ``whole`` gives one row; equal vectors have equal codes. An error that is too large
    for a long, of components in the hundreds of thousands, fails instead of being rounded.
    """
    schema = pa.schema([
        ("vec_id", pa.int64()), ("label", whole.select("label").limit(0).toArrow().schema.field("label").type),
        ("codes", pa.binary()), ("error", pa.int64()),
    ])

    def run(rows):
        for some, vectors in _slices(rows, 2):
            codes, distances = books.encode(vectors)
            yield batches.rows(
                schema, some.column(0), some.column(1),
                [c.tobytes() for c in codes.astype(np.uint8)], distances.sum(axis=1),
            )

    label = whole.schema["label"].dataType.simpleString()
    return whole.select("vec_id", "label", "whole").mapInArrow(
        run, f"vec_id long, label {label}, codes binary, error long"
    )


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all its label's vectors; null is a label too."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def hexadecimal(codes: Column) -> Column:
    """Codes as text, two digits for each part."""
    return F.lower(F.hex(codes))
