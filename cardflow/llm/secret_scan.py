"""Finding secrets in texts: known forms, and strings that look random.

Known forms are values assigned to a name such as ``password`` or ``api_key``, cloud
access keys and long hexadecimal strings. Other secrets are found by how they are
spelled: two first-order Markov models over characters, one of random strings and one of
ordinary identifiers, are compared by the log-likelihood ratio of a string. Both learn
from the corpus, where the known forms label the strings: values inside a known form are
random, all other long runs are ordinary. The counts come from every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm import batches

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SHORTEST_VALUE = 12

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STATES = len(_ALPHABET) + 1
_INDEX = np.zeros(128, dtype=np.int64)
_INDEX[[ord(c) for c in _ALPHABET]] = np.arange(1, _STATES)

# Random strings must be this many times likelier than ordinary ones, e to the power of it.
EVIDENCE = 25.0
# Weight of a character's own frequency, in observed pairs.
_PRIOR = 8.0
# Part of every character in a random string that may be any of the alphabet.
_ANY = 0.5

_FOUND = pa.schema([
    ("doc_id", pa.int64()),
    ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
])
_COUNTS = pa.schema([("random", pa.bool_()), ("step", pa.int64()), ("count", pa.int64())])


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as an index of ``KINDS``) and end of every known form, by start, then kind."""
    found = [
        (m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE
    ]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _runs(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Long runs of identifier characters, and whether each overlaps a known form.

    Both come in order, so they are walked together, with overlapping known forms joined.
    """
    joined: list[list[int]] = []
    for begin, _, end in known:
        if joined and begin <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([begin, end])
    at = 0
    for run in _RUN.finditer(text):
        while at < len(joined) and joined[at][1] <= run.start():
            at += 1
        yield run.start(), run.end(), at < len(joined) and joined[at][0] < run.end()


def _steps(run: str) -> np.ndarray:
    """A run as pairs of neighbouring characters, the first one after a start mark."""
    codes = _INDEX[np.frombuffer(run.encode("ascii"), dtype=np.uint8)]
    return np.append(0, codes[:-1]) * _STATES + codes


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring characters.

    Without labelled strings of a kind, that kind's characters are equally likely.
    """

    def count(parts):
        totals = np.zeros((2, _STATES * _STATES), dtype=np.int64)
        for part in batches.text_slices(parts):
            for value in part.column(0).to_pylist():
                for begin, end, random in _runs(value or "", known_spans(value or "")):
                    np.add.at(totals[int(random)], _steps(value[begin:end]), 1)
        random, step = np.nonzero(totals)
        yield batches.rows(_COUNTS, random.astype(bool), step, totals[random, step])

    # One row at most for each pair of characters and kind comes back, whatever the corpus.
    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "random boolean, step long, count long")
    totals = np.zeros((2, _STATES * _STATES))
    for row in counted.groupBy("random", "step").agg(F.sum("count").alias("count")).collect():
        totals[int(row["random"]), row["step"]] = row["count"]
    totals = totals.reshape(2, _STATES, _STATES)[:, :, 1:]
    # Pairs that are rarely seen lean on how frequent the second character is at all.
    alone = totals.sum(axis=1, keepdims=True) + 0.5
    likely = totals + _PRIOR * alone / alone.sum(axis=2, keepdims=True)
    likely /= likely.sum(axis=2, keepdims=True)
    random = _ANY / (_STATES - 1) + (1 - _ANY) * likely[1]
    ratio = np.zeros((_STATES, _STATES))
    ratio[:, 1:] = np.log(random) - np.log(likely[0])
    return ratio.ravel()


def all_spans(text: str, ratio: np.ndarray) -> list[tuple[int, int, int]]:
    """Known forms and random-looking runs apart from them, by start, then kind."""
    known = known_spans(text)
    random = [
        (begin, 3, end) for begin, end, touches in _runs(text, known)
        if not touches and ratio[_steps(text[begin:end])].sum() >= EVIDENCE
    ]
    return sorted(known + random)


def find(docs: DataFrame, ratio: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans``: the kind, start and end (code points) of every secret in each whole text.

    A null text is empty. Every row gives one row; other columns are not used.
    """

    def run(parts):
        for part in batches.text_slices(parts):
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t or "", ratio)]
                for t in part.column(1).to_pylist()
            ]
            yield batches.rows(_FOUND, part.column(0), spans)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def masked(text: Column, ratio: np.ndarray, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by a mask; overlapping ones by one. Null stays null."""

    def hide(value: str | None) -> str | None:
        if value is None:
            return None
        out, at = [], 0
        for begin, _, end in all_spans(value, ratio):
            if begin >= at:
                out += [value[at:begin], mask]
            at = max(at, end)
        return "".join(out) + value[at:]

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        return column.map(hide)

    return run(text)
