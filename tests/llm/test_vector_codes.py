"""Vector codes against a plain version in Python's whole numbers. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, codes string, error int"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks as defined: nearest entries, then rounded-down means."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {}
            for v in cut.values():
                near.setdefault(assign(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(near[k]) for c in zip(*near[k])] if k in near else e for k, e in enumerate(book)]
    found = {i: [assign(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("length,scale", [(24, 1.0), (12, 2e4)])
def test_codes_are_exact(spark, length, scale):
    pick = np.random.default_rng(length)
    centres = pick.standard_normal((9, length)) * scale
    rows = [(int(i), (centres[i % 9] + scale * 0.3 * pick.standard_normal(length)).tolist(), "ab"[i % 2]) for i in pick.permutation(120)]
    rows += [(200, rows[0][1], None), (201, rows[0][1], None), (202, [0.0] * length, "a")]
    odd = [(203, None, "a"), (204, [float("nan")] * length, "a"), (205, [None] * length, "a"), (206, [float("-inf")] * length, "a")]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(5)
    whole = vector_codes.whole_vectors(vectors, parts=4)
    books = vector_codes.learn(whole, parts=4, entries=6, rounds=3)
    found = {r["vec_id"]: r for r in vector_codes.with_label_error(vector_codes.encode(whole, books)).collect()}
    expected, entries = plain(rows, 4, 6, 3)
    assert books.entries.tolist() == entries
    assert {i: (bytes(r["codes"]), r["error"]) for i, r in found.items()} == expected
    for label in ("a", "b", None):
        own = [i for i, _, x in rows if x == label]
        assert {found[i]["label_error"] for i in own} == {sum(expected[i][1] for i in own)}
    codes = np.array([list(expected[i][0]) for i, _, _ in rows])
    near = books.decode(codes)
    assert [int(((np.floor(np.array(v) * 4096).astype(np.int64) - x) ** 2).sum()) for (_, v, _), x in zip(rows, near)] == [
        expected[i][1] for i, _, _ in rows
    ]


def test_nearest_takes_the_first_of_equally_near_entries():
    entries = np.array([[5, 5, 5], [1, 0, 0], [-1, 0, 0], [0, 1, 0], [1, 0, 0]])
    near, distance = vector_codes.nearest(np.array([[0, 0, 0], [-1, 0, 0], [5, 5, 6]]), entries)
    assert (near.tolist(), distance.tolist()) == ([1, 2, 0], [1, 0, 1])


def test_few_uneven_and_no_vectors(spark):
    rows = [(2, [1.0, 2.0, 3.0], "a"), (1, [], "a"), (None, [0.5], None)]
    for some in (rows, []):
        whole = vector_codes.whole_vectors(spark.createDataFrame(some, "vec_id long, embedding array<double>, label string"))
        coded = vector_codes.with_label_error(vector_codes.encode(whole, vector_codes.learn(whole))).collect()
        # With an entry for each vector, all are met exactly.
        assert [r["error"] for r in coded] == [0] * len(some)
