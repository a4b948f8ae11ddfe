"""Token alignment against whole texts encoded by both libraries. All texts are made up."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm import alignment, batches
from cardflow.llm.packing import byte_letters

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

TEXTS = [
    None, "", " ", "  ", "x", " x ", "plain words, and 12345 numbers.\n\n  Indented\tline ", "don't ' can't", "a\x00b \x1c c",
    "日本語 のテキスト é é 🙂🙂  x", "Ünïcode wörds łódź", "<s> <0x41> </s> <|endoftext|>", "a▁b c", "fine words then ▁",
    "x" * 3000, "   \n" * 200 + "end", "repeat this " * 300, "repeat this " * 300, "ﬁ ① ​ ﻿",
]


def plain(text, a_coder, b_coder):
    """Tokens of each tokenizer, and groups and links by the bytes at which tokens end."""
    letters = byte_letters()
    if not text:
        return 0, 0, "", []
    encoding = a_coder.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoding.ids, encoding.tokens)]
    b = []
    for i in b_coder.encode(text):
        piece = b_coder.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_coder.is_byte(i) else piece.replace("▁", " ").encode()))
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return 0, 0, "", []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(str(t) for t, _ in a[i:k]) + "|" + ",".join(str(t) for t, _ in b[j:m]))
        links.append((a[k - 1][0], b[m - 1][0]))
        i, j = k, m
    return len(a), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    signs = "ab cd  éß\n.,'<>日1 2"
    made = ["".join(pick.choice(signs) for _ in range(pick.randrange(60))) for _ in range(150)]
    return TEXTS + made + [t + " ▁" for t in made[:5]]


def test_groups_links_and_counts_follow_the_token_bytes(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {c: F.lit("x") for c in ("links", "groups", "a", "count")}
    )
    found = alignment.aligned(docs, A_FILE, B_FILE)
    rows = {r["doc_id"]: r for r in alignment.with_link_counts(found, alignment.link_counts(found)).collect()}
    a_coder, b_coder = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a_coder.encode_special_tokens = True
    expected = [plain(t, a_coder, b_coder) for t in texts]
    assert sum(not e[0] for e in expected) < len(texts) / 2
    counts = Counter(link for e in expected for link in e[3])
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = rows[i]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links))
        assert np.frombuffer(row["links"], "<u4").reshape(-1, 2).tolist() == [list(x) for x in links]
        assert row["count_sum"] == sum(counts[x] for x in links)
        highest = [max(n for (_, b), n in counts.items() if b == x[1]) for x in links]
        assert row["n_best"] == sum(counts[x] == n for x, n in zip(links, highest))


def test_forgetting_known_segments_changes_nothing(texts, monkeypatch):
    usual = alignment.Aligner(A_FILE, B_FILE).align(texts)
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    monkeypatch.setattr(alignment, "_TOGETHER", 2)
    forgetful = alignment.Aligner(A_FILE, B_FILE)
    assert [x for t in texts for x in forgetful.align([t])] == usual


def test_usual_segments_are_encoded_once_among_many_rare_ones(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 20)
    both, encoded = alignment.Aligner(A_FILE, B_FILE), []
    encode = both._encode
    monkeypatch.setattr(both, "_encode", lambda segments: encoded.extend(segments) or encode(segments))
    for n in range(20):
        both.align(["usual words " * 3 + " ".join(f"rare{n}x{i}" for i in range(30))])
    assert encoded.count("words") == 1


def test_aligning_rare_words_costs_little_more_than_encoding_them():
    pick, both = random.Random(5), alignment.Aligner(A_FILE, B_FILE)
    a_coder, b_coder = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)

    def encode(texts):
        for text in texts:
            a_coder.encode(" " + text).offsets
            [(p.id, p.end) for p in b_coder.encode(text, return_type="proto").pieces]

    def seconds(run):
        texts = [" ".join("".join(pick.choices("abcdefghijklmnoprstuvw", k=8)) for _ in range(300)) for _ in range(60)]
        begin = time.process_time()
        run(texts)
        return time.process_time() - begin

    aligning, encoding = (min(seconds(run) for _ in range(4)) for run in (both.align, encode))
    assert aligning < 1.2 * encoding


def test_no_documents(spark):
    found = alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE)
    assert alignment.with_link_counts(found, alignment.link_counts(found)).collect() == []


def test_short_batches_leave_the_session_as_it_was(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def count(parts):
        for part in parts:
            yield pa.RecordBatch.from_pydict({"size": pa.array([part.num_rows], pa.int32())})

    with pytest.raises(ZeroDivisionError), batches.short(spark, 10):
        largest = max(r.size for r in spark.range(100).mapInArrow(count, "size int").collect())
        1 / 0
    assert largest == 10
    assert spark.conf.get(name) == before
