"""Removing passages that occur more than once, exact to the byte.

A byte goes when a string of ``REPEAT_BYTES`` bytes that covers it also starts anywhere
else in the corpus, the same document included.

Comparing the strings that start at every byte would mean shuffling several times the
text. Instead a sample of positions stands for the rest. A position is sampled when the
smallest hash among it and the ``REACH`` positions after it lies at either end of that
range. This depends only on the bytes that follow, so equal strings are sampled at equal
places, and each string holds a sampled position among its first ``REACH`` starts.

1. Every sampled position gets a name: a hash of the bytes that any repeated string through
   it must share. Names that occur once rule out all starts up to the position before.
2. The whole stretch between two sampled positions gets a name too. When that repeats, so
   do all strings that start in the stretch.
3. Only stretches at the edge of a repeat remain. They meet the different stretches of
   the same name, and their strings are compared start by start. A name with very many of
   them, such as that of a licence line after different texts, is not gathered: there every
   string counts by itself, wherever it is.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import batches
from cardflow.llm.words import PIECE_BYTES, mix, place_factors

REPEAT_BYTES = 200
_GRAM = 16
# Documents whose ids are sent to every task, at most; with more, all texts are shuffled instead.
BROADCAST_IDS = 2_000_000
# Different stretches of one name that are compared in one task, at most.
NAME_STRETCHES = 10_000
REACH = (REPEAT_BYTES - _GRAM) // 2
# Bytes from a sampled position on that every repeated string through it holds.
_SHARED = REPEAT_BYTES - REACH + 1

_CODE = mix(np.arange(1, 257, dtype=np.uint64))

_STRETCHES = pa.schema([
    ("doc", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("name", pa.int64()), ("stretch", pa.int64()),
])
_EDGES = pa.schema([
    ("name", pa.int64()), ("doc", pa.int64()), ("first", pa.int64()), ("open", pa.bool_()), ("bytes", pa.binary()),
])
_STARTS = pa.schema([("string", pa.int64()), ("doc", pa.int64()), ("begin", pa.int64()), ("open", pa.bool_())])
_SPANS = pa.schema([("doc", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])
_KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary()),
])


def string_hashes(data: np.ndarray, at: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes of the strings of some sizes at ascending positions, in memory of a fixed size."""
    sizes = np.broadcast_to(sizes, at.shape)
    out = np.empty(len(at), dtype=np.uint64)
    longest = int(sizes.max(initial=0))
    up, down = place_factors(PIECE_BYTES + 4 * REPEAT_BYTES)
    for begin in range(0, len(data), PIECE_BYTES):
        own = slice(*np.searchsorted(at, (begin, begin + PIECE_BYTES)))
        piece = data[begin:begin + PIECE_BYTES + longest]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(np.take(_CODE, piece) * up[: len(piece)], out=sums[1:])
        start = at[own] - begin
        out[own] = (sums[start + sizes[own]] - sums[start]) * down[start]
    return out


def sampled_positions(data: np.ndarray) -> np.ndarray:
    """Positions with the smallest hash of their range at its beginning or end."""
    found = []
    for begin in range(0, len(data), PIECE_BYTES):
        piece = data[begin:begin + PIECE_BYTES + REACH + _GRAM - 1]
        grams = len(piece) - _GRAM + 1
        if grams <= REACH:
            break
        hashes = string_hashes(piece, np.arange(grams), _GRAM)
        order = ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
        least, width = order, 1
        while width < REACH + 1:
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        ends = np.minimum(order[: len(least)], order[REACH:])
        found.append(np.flatnonzero(ends == least)[:PIECE_BYTES] + begin)
    return np.concatenate([np.zeros(0, np.int64), *found])


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of every stretch, its name, and the name of the stretch as a whole."""
    at = sampled_positions(data)
    first = np.append(0, at[:-1] + 1) if len(at) else at
    at, first = (x[first <= len(data) - REPEAT_BYTES] for x in (at, first))
    last = np.minimum(at, len(data) - REPEAT_BYTES)
    # The distance from the first start to the sampled position is part of the whole's name.
    whole = mix(string_hashes(data, first, last - first + REPEAT_BYTES) + ((at - first) * 1024 + last - first).astype(np.uint64))
    return first, last, mix(string_hashes(data, at, _SHARED)), whole


def _bytes(texts: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer((t or "").encode("utf-8"), dtype=np.uint8) for t in texts.to_pylist()]


def repeated_spans(source: DataFrame) -> DataFrame:
    """``doc, begin, end``: overlapping spans that cover all repeated strings of ``doc, text``."""

    def sample(parts):
        for part in batches.text_slices(parts):
            out = [[], [], [], [], []]
            for key, data in zip(part.column(0).to_pylist(), _bytes(part.column(1))):
                if len(data) >= REPEAT_BYTES:
                    found = stretches(data)
                    for column, values in zip(out, (np.full(len(found[0]), key), *found)):
                        column.append(values)
            if out[0]:
                yield batches.rows(_STRETCHES, *[np.concatenate(c).view(np.int64) for c in out])

    sampled = source.mapInArrow(sample, "doc long, first long, last long, name long, stretch long")
    alike, equal = Window.partitionBy("name"), Window.partitionBy("name", "stretch")
    # Both windows work on one shuffle by name.
    counted = (
        sampled.repartition("name").withColumn("copies", F.count("*").over(equal))
        .withColumn("copy", F.row_number().over(equal.orderBy("doc", "first")))
        .withColumn("holders", F.count("*").over(alike))
        .withColumn("edge", F.min("copies").over(alike) == 1)
        .withColumn("crowded", F.sum((F.col("copy") == 1).cast("long")).over(alike) > NAME_STRETCHES)
        .where("holders > 1")
    )
    known = workspace.cut_lineage(counted.select("doc", "first", "last", "name", "copies", "copy", "edge", "crowded"))
    inner = known.where("copies > 1").select("doc", F.col("first").alias("begin"), (F.col("last") + REPEAT_BYTES).alias("end"))

    # One of several equal stretches stands for all of them.
    edges = known.where("edge and copy = 1")
    found = inner.unionByName(_compared_by_name(source, edges.where("not crowded")))
    crowded = edges.where("crowded")
    return found if crowded.isEmpty() else found.unionByName(_compared_by_string(source, crowded))


def _cut_out(source: DataFrame, edges: DataFrame, rows_of, schema: pa.Schema, ddl: str) -> DataFrame:
    """What ``rows_of`` makes of every document's id, bytes and edge stretches."""
    wanted = workspace.cut_lineage(edges.groupBy("doc").agg(
        F.collect_list(F.struct("first", "last", "name", (F.col("copies") == 1).alias("open"))).alias("parts")
    ))

    def cut(parts):
        for part in batches.text_slices(parts):
            rows = [
                row for key, data, own in zip(part.column(0).to_pylist(), _bytes(part.column(1)), part.column(2).to_pylist())
                for row in rows_of(key, data, own)
            ]
            if rows:
                yield batches.rows(schema, *zip(*rows))

    return _only(source, wanted).join(wanted, "doc").select("doc", "text", "parts").mapInArrow(cut, ddl)


def _compared_by_name(source: DataFrame, edges: DataFrame) -> DataFrame:
    """``doc, begin, end`` of repeated strings in edge stretches; those of one name meet in a task."""

    def stretch_bytes(key, data, own):
        return [(p["name"], key, p["first"], p["open"], data[p["first"]:p["last"] + REPEAT_BYTES].tobytes()) for p in own]

    cut = _cut_out(source, edges, stretch_bytes, _EDGES, "name long, doc long, first long, open boolean, bytes binary")
    return cut.repartition("name").sortWithinPartitions("name").mapInArrow(
        _compare_starts, "doc long, begin long, end long"
    )


def _compared_by_string(source: DataFrame, edges: DataFrame) -> DataFrame:
    """``doc, begin, end`` of repeated strings in edge stretches, however many share a name.

    Strings are counted with partial sums, and the repeated ones are looked up from the open
    stretches, so a string that is everywhere takes no more room in a task than any other.
    """

    def start_hashes(key, data, own):
        for p in own:
            at = np.arange(p["first"], p["last"] + 1)
            hashes = string_hashes(data[p["first"]:p["last"] + REPEAT_BYTES], at - p["first"], REPEAT_BYTES)
            yield from ((h, key, i, p["open"]) for h, i in zip(hashes.view(np.int64).tolist(), at.tolist()))

    starts = workspace.cut_lineage(
        _cut_out(source, edges, start_hashes, _STARTS, "string long, doc long, begin long, open boolean")
    )
    repeated = workspace.cut_lineage(starts.groupBy("string").count().where("count > 1").select("string"))
    return starts.where("open").join(repeated, "string").select(
        "doc", "begin", (F.col("begin") + REPEAT_BYTES).alias("end")
    )


def _only(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents that may be in ``wanted``: just these when their ids are few enough to send to every task."""
    ids = wanted.select("doc")
    return source.join(F.broadcast(ids), "doc", "left_semi") if ids.count() <= BROADCAST_IDS else source


def _compare_starts(parts):
    """Spans of the open stretches' strings that another stretch of the same name holds too."""
    kept = None
    for part in parts:
        if not part.num_rows:
            continue
        both = part if kept is None else pa.Table.from_batches([kept, part]).combine_chunks().to_batches()[0]
        names = both.column(0).to_numpy()
        # Rows come sorted by name; the last name may go on in the next batch.
        whole = int(np.searchsorted(names, names[-1]))
        kept = both.slice(whole)
        yield from _spans_of(both.slice(0, whole))
    if kept is not None:
        yield from _spans_of(kept)


def _spans_of(rows: pa.RecordBatch):
    if not rows.num_rows:
        return
    texts = rows.column(4).to_pylist()
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    starts = sizes - REPEAT_BYTES + 1
    owner = np.repeat(np.arange(len(texts)), starts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    hashes = string_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8), begin[owner] + place, REPEAT_BYTES)
    _, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
    hit = (count[number] > 1) & rows.column(3).to_numpy(zero_copy_only=False)[owner]
    owner, place = owner[hit], place[hit]
    if not len(owner):
        return
    new = np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1))
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(owner)) - 1
    base = rows.column(2).to_numpy()[owner[head]]
    yield batches.rows(
        _SPANS, rows.column(1).to_numpy()[owner[head]], base + place[head], base + place[tail] + REPEAT_BYTES
    )


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def _outside(data: np.ndarray, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(every: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows with a column ``spans``. Ids may repeat, so a document is known by id and text."""
    source = every.withColumn("doc", F.xxhash64(doc_id, text))
    spans = repeated_spans(source.select("doc", F.col(text).alias("text"))).groupBy("doc").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans")
    )
    return source.join(spans, "doc", "left").drop("doc")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept``: every text without its repeated passages.

    ``spans`` are the maximal removed runs of UTF-8 bytes and ``kept`` the bytes outside them,
    which may cut a character. A null text is empty. A row that occurs twice repeats itself
    and loses all that is long enough. Other columns are not used.
    """

    def remove(parts):
        for part in batches.text_slices(parts):
            out = []
            for key, data, own in zip(part.column(0).to_pylist(), _bytes(part.column(1)), part.column(2).to_pylist()):
                spans = _merged(own)
                kept = _outside(data, spans)
                out.append((
                    key, len(data), len(data) - len(kept), [{"begin": a, "end": b} for a, b in spans], kept
                ))
            yield batches.rows(_KEPT, *zip(*out))

    every = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return _with_spans(every, "doc_id", "text").select("doc_id", "text", "spans").mapInArrow(
        remove,
        "doc_id long, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary",
    )


def cleaned(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts; all columns and rows stay.

    Characters that a passage cuts go with it. Null texts and texts without repeats are unchanged.
    """
    # Columns are numbered meanwhile, so that theirs and the spans' names cannot clash.
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)

    def remove(parts):
        for part in batches.text_slices(parts, names[at]):
            texts = [
                t if not own else _outside(data, _merged(own)).decode("utf-8", "ignore")
                for t, data, own in zip(part.column(at).to_pylist(), _bytes(part.column(at)), part.column(len(names)).to_pylist())
            ]
            columns = part.columns[: len(names)]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    numbered = docs.toDF(*names)
    found = _with_spans(numbered, names[docs.columns.index(doc_id)], names[at])
    return found.select(*names, "spans").mapInArrow(remove, numbered.schema).toDF(*docs.columns)
