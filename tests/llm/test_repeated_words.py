"""Repeated word passages against all windows of all texts. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardflow.llm import repeated_words

WORD = re.compile("[^\x20\x09-\x0d]+")
SIZE = repeated_words.WINDOW_WORDS


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    make = lambda n: " ".join("".join(pick.choice("abcdé") for _ in range(pick.randrange(1, 5))) for _ in range(n))
    shared, line = make(70), make(36)
    made = [make(pick.randrange(30, 160)) for _ in range(30)]
    made += [make(20 + i) + "  " + shared + "\n" + make(30) for i in range(8)] + [make(3) + " " + line for _ in range(12)]
    made += [made[0], made[1] + " one more", made[2].upper(), " ".join(made[3].split()[:SIZE]), " ".join(made[3].split()[1:SIZE])]
    periodic = " ".join(make(9).split() * 12)
    return made + [periodic, "same " * 200, "same " * 34, "x\x1cy " * 40, None, "", " \n\t", line + " " + line]


def plain(texts):
    every = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i:i + SIZE]) for w in every for i in range(len(w) - SIZE + 1))
    out = []
    for words in every:
        gone = {
            i + j for i in range(len(words) - SIZE + 1) if count[tuple(words[i:i + SIZE])] > 1 for j in range(SIZE)
        }
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("strings", [10_000, 2])
def test_removal_is_exact(spark, texts, monkeypatch, strings):
    monkeypatch.setattr(repeated_words, "BUCKET_STRINGS", strings)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {c: F.lit("x") for c in ("doc", "spans", "bucket", "strings")}
    )
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_words.without_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts)


def test_rows_that_repeat_an_id(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[5]), (None, texts[6]), (None, None)]
    found = repeated_words.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["kept"]) for r in found) == Counter(
        (k, kept) for (k, _), (_, _, kept) in zip(rows, plain([t for _, t in rows]))
    )
    assert repeated_words.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_cut_alike_in_pieces(texts, monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc", "text"])

    def windows():
        rows = [row for part in repeated_words._cut([batch]) for row in part.to_pylist()]
        return sorted((r["doc"], r["begin"] + i, r["bucket"]) for r in rows for i in range(r["windows"]))

    usual = windows()
    assert len(set(usual)) == sum(max(0, len(WORD.findall(t or "")) - SIZE + 1) for t in texts)
    monkeypatch.setattr(repeated_words, "_PIECE_WORDS", 50)
    assert windows() == usual


def test_equal_windows_are_in_equal_buckets(texts):
    words = np.array([hash(w) % 2**63 for t in texts for w in WORD.findall(t or "")] * 2, dtype=np.uint64)
    begin, windows, bucket, _ = repeated_words.strings(words, np.full(len(words), len(words)))
    assert windows.sum() == len(words) - SIZE + 1 and windows.max() <= SIZE - repeated_words.GRAM_WORDS + 1
    half = len(words) // 2
    place = np.repeat(bucket, windows)
    assert (place[:half - SIZE] == place[half:2 * half - SIZE]).all()
