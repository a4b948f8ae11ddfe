"""Language identification with a string kernel.

Two texts are alike when they hold the same byte n-grams of one to ``LONGEST_GRAM``
bytes, however often: the kernel is the number of shared n-grams over the geometric
mean of the two texts' own numbers (a blended-spectrum presence kernel). N-grams are
hashed to ``GRAM_BUCKETS`` places.

The model is a kernel ridge regression for each language against the rest. Instead of
comparing with all labelled texts it uses ``LANDMARKS`` of them (the Nystroem method),
so scoring a batch of texts is two matrix products. It learns from a bounded sample,
``TRAINING_ROWS`` texts shared evenly among the languages; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm import batches

LONGEST_GRAM = 4
GRAM_BUCKETS = 1 << 14
LANDMARKS = 192
TRAINING_ROWS = 3_000
MOST_LANGUAGES = 500
RIDGE = 1e-2
UNKNOWN = "und"

# Texts in one matrix.
_ROWS = 128
# Bytes of a text whose n-grams are marked together.
_PIECE = 1 << 20
_GAP = b" " * (LONGEST_GRAM - 1)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = regex.compile(r"\p{L}").search

_SCORED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def presence(texts: list[str | None]) -> np.ndarray:
    """One row for each text with a 1 in the place of every n-gram it holds."""
    marks = np.zeros((len(texts), GRAM_BUCKETS), dtype=np.float32)
    for row, text in zip(marks, texts):
        data = np.frombuffer((text or "").encode("utf-8") + _GAP, dtype=np.uint8)
        for begin in range(0, len(data) - len(_GAP), _PIECE):
            piece = _LOWER[data[begin:begin + _PIECE + len(_GAP)]]
            count = len(piece) - len(_GAP)
            code = np.zeros(count, dtype=np.uint32)
            for size in range(LONGEST_GRAM):
                code = code * np.uint32(257) + piece[size:size + count] + np.uint32(1)
                row[(code * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return marks


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts' n-grams, the languages, and each landmark's weight for each language."""

    landmarks: np.ndarray
    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, marks: np.ndarray) -> np.ndarray:
        """The regressions' values, a row for each text: near 1 for its language, -1 for others."""
        return _kernel(marks, _unpacked(self.landmarks)) @ self.weights


def _unpacked(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, axis=1).astype(np.float32)


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(a.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(b.sum(axis=1), 1))
    return (a @ b.T) / sizes


def _packed_kernel(packed: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel of packed texts with landmarks; unpacked, a text takes 32 times the room, so few are at once."""
    return np.concatenate([
        _kernel(_unpacked(packed[begin:begin + _ROWS]), landmarks) for begin in range(0, len(packed), _ROWS)
    ])


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS, doc_id: str = "doc_id"
) -> LanguageModel:
    """Learn the ``MOST_LANGUAGES`` most frequent languages of the rows that have a text with a letter.

    Rows are drawn by a hash of their id and text, about ``rows`` in all and as many for a rare
    language as there are, so the model does not depend on how the table is stored. Without any
    such row the model knows no language.
    """
    labelled = docs.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(doc_id, text).alias("order")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    counts = {r["lang"]: r["count"] for r in frequent.collect()}
    if not counts:
        return LanguageModel(np.zeros((0, GRAM_BUCKETS // 8), np.uint8), (), np.zeros((0, 0)))
    each = max(1, rows // len(counts))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, 1.3 * each / n))) for k, n in counts.items()])
    drawn = F.pmod("order", F.lit(1_000_000))

    def features(parts):
        schema = pa.schema([("lang", pa.string()), ("marks", pa.binary()), ("order", pa.int64())])
        for part in parts:
            for begin in range(0, part.num_rows, _ROWS):
                some = part.slice(begin, _ROWS)
                marks = np.packbits(presence(some.column(0).to_pylist()) > 0, axis=1)
                yield batches.rows(schema, some.column(1), [m.tobytes() for m in marks], some.column(2))

    sample = (
        labelled.where(drawn < share * 1_000_000).mapInArrow(features, "lang string, marks binary, order long")
        .orderBy("order", "lang").limit(2 * rows)
    )
    found = sorted((r["lang"], bytes(r["marks"])) for r in sample.collect())
    languages = tuple(sorted({k for k, _ in found}))
    packed = np.frombuffer(b"".join(m for _, m in found), dtype=np.uint8).reshape(len(found), -1)
    truth = np.array([languages.index(k) for k, _ in found])

    # Landmarks: as many of each language as it has, up to its equal part, at even steps.
    part = max(1, LANDMARKS // len(languages))
    chosen = np.concatenate([
        own[np.linspace(0, len(own) - 1, min(part, len(own))).astype(int)]
        for own in (np.flatnonzero(truth == i) for i in range(len(languages)))
    ])
    landmarks = _unpacked(packed[chosen])
    among = _kernel(landmarks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    inner = _packed_kernel(packed, landmarks) @ whiten
    target = np.where(truth[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Every language counts as much as any other, however many rows it has.
    weight = (1 / np.bincount(truth))[truth] / len(languages)
    system = (inner * weight[:, None]).T @ inner + RIDGE / len(found) * np.eye(inner.shape[1])
    solved = np.linalg.solve(system, (inner * weight[:, None]).T @ target)
    return LanguageModel(packed[chosen], languages, (whiten @ solved).astype(np.float32))


def _answers(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and score of each text, some at a time."""
    found, scores = [], []
    for begin in range(0, len(texts), _ROWS):
        some = texts[begin:begin + _ROWS]
        known = [bool(model.languages) and t is not None and _LETTER(t) is not None for t in some]
        if not any(known):
            found += [UNKNOWN] * len(some)
            scores += [0.0] * len(some)
            continue
        values = model.outputs(presence(some))
        best = values.argmax(axis=1)
        clear = np.clip((values.max(axis=1).astype(float) + 1) / 2, 0, 1)
        found += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        scores += [float(c) if k else 0.0 for c, k in zip(clear, known)]
    return found, scores


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of a text, as in ``identify``."""

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        return pd.Series(_answers([t if isinstance(t, str) else None for t in column], model)[0], dtype="object")

    # Otherwise a filter on the language would have every text scored twice, by two workers for each task.
    return run.asNondeterministic()(text)


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the language of every whole text, and how clearly (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    the model knows no language. Every row gives one row; other columns are not used.
    """

    def run(parts):
        for part in batches.text_slices(parts):
            yield batches.rows(_SCORED, part.column(0), *_answers(part.column(1).to_pylist(), model))

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double")
