"""Removing passages of many words that occur more than once, exact to the word.

A word goes when a window of ``WINDOW_WORDS`` words that covers it also starts anywhere else in
the corpus, the same document included. Words are what white space separates.

Windows are counted in buckets. Of the runs of ``GRAM_WORDS`` words in a window, the one with the
smallest hash (the minimiser) names its bucket, so equal windows meet. Neighbouring windows mostly
share theirs and travel together, as one string of words a few longer than a window.

1. Each task cuts its texts into such strings and lists their buckets and hashes.
2. Buckets with a single string are done. Where all strings of a bucket are equal, all their
   windows repeat.
3. Of the other buckets, each different string is sent once, as text. There the windows are named
   by sorting: equal windows, and no others, get equal names, and those with a name in common
   repeat. A bucket with very many different strings, such as that of a licence line after
   different texts, is split up: its windows travel alone and are counted with partial sums.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import batches
from cardflow.llm.words import mix, place_factors, word_hashes

WINDOW_WORDS = 35
GRAM_WORDS = 8
# Different strings that one task compares within a bucket, at most.
BUCKET_STRINGS = 10_000
# Documents whose ids are sent to every task, at most; with more, all texts are shuffled instead.
BROADCAST_IDS = 2_000_000
# Words whose windows are looked at together. A string that this cuts is two strings.
_PIECE_WORDS = 1 << 17
_STEP = np.uint64(0xD6E8FEB86659FD93)

_STRINGS = pa.schema([(c, pa.int64()) for c in ("doc", "begin", "windows", "bucket", "string")])
_SENT = pa.schema([
    ("bucket", pa.int64()), ("doc", pa.int64()), ("begin", pa.int64()), ("open", pa.bool_()), ("words", pa.binary()),
])
_WINDOWS = pa.schema([("window", pa.binary()), ("doc", pa.int64()), ("begin", pa.int64()), ("open", pa.bool_())])
_SPANS = pa.schema([("doc", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among each one and the ``width - 1`` after it."""
    place, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        done += step
    return place


def strings(hashes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one minimiser: first window, their number, minimiser, hash of all words.

    ``hashes`` are words and ``last`` says where each one's text ends. No two windows of a string are
    equal, since the minimiser lies at another place in each.
    """
    starts = len(hashes) - WINDOW_WORDS + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 4
    grams = np.zeros(len(hashes) - GRAM_WORDS + 1, dtype=np.uint64)
    for j in range(GRAM_WORDS):
        grams = grams * _STEP + hashes[j:j + len(grams)]
    grams = mix(grams)
    least = _smallest(grams, WINDOW_WORDS - GRAM_WORDS + 1)
    inside = np.flatnonzero(np.arange(starts) + WINDOW_WORDS <= last[:starts])
    new = np.flatnonzero(np.diff(least[inside], prepend=-1))
    begin, windows = inside[new], np.diff(np.append(new, len(inside)))
    up, down = place_factors(_PIECE_WORDS + WINDOW_WORDS)
    sums = np.append(np.uint64(0), np.cumsum(hashes * up[: len(hashes)]))
    whole = (sums[begin + windows + WINDOW_WORDS - 1] - sums[begin]) * down[begin]
    return begin, windows, grams[least[begin]].view(np.int64), mix(whole + windows.astype(np.uint64)).view(np.int64)


def _cut(parts):
    """The strings of every document."""
    for part in batches.text_slices(parts):
        hashes, first = word_hashes(part.column(1), fold=False)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for at in range(0, len(hashes), _PIECE_WORDS):
            some = slice(at, at + _PIECE_WORDS + WINDOW_WORDS - 1)
            begin, *rest = strings(hashes[some], first[owner[some] + 1] - at)
            text = owner[begin + at]
            yield batches.rows(_STRINGS, part.column(0).to_numpy()[text], begin + at - first[text], *rest)


def repeated_spans(source: DataFrame) -> DataFrame:
    """``doc, begin, end``: overlapping spans of words that cover all repeated windows of ``doc, text``."""
    cut = workspace.written(
        source.mapInArrow(_cut, "doc long, begin long, windows long, bucket long, string long"), "word-strings"
    )
    # Written apart, so that the join may split a bucket that holds much of the corpus.
    buckets = workspace.written(
        cut.groupBy("bucket").agg(F.count("*").alias("held"), (F.min("string") != F.max("string")).alias("mixed"))
        .where("held > 1").select("bucket", "mixed"), "shared-buckets",
    )
    known = workspace.written(cut.join(buckets, "bucket"), "shared-word-strings")
    mixed = known.where("mixed")
    kinds = workspace.written(
        mixed.groupBy("bucket", "string").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "begin", "windows")).alias("one")
        ), "different-word-strings",
    )
    copied = mixed.join(kinds.where("copies > 1").select("bucket", "string"), ["bucket", "string"])
    end = (F.col("begin") + F.col("windows") + (WINDOW_WORDS - 1)).alias("end")
    # There are few of these, since each has many different strings.
    crowded = kinds.groupBy("bucket").count().where(F.col("count") > BUCKET_STRINGS).select("bucket", F.lit(True).alias("crowded"))
    sent = kinds.join(F.broadcast(crowded), "bucket", "left").select(
        "one.*", "bucket", (F.col("copies") == 1).alias("open"), F.coalesce("crowded", F.lit(False)).alias("crowded")
    )
    wanted = workspace.written(
        sent.groupBy("doc").agg(F.collect_list(F.struct("begin", "windows", "bucket", "open", "crowded")).alias("strings")),
        "wanted-word-strings",
    )
    texts = source
    if wanted.count() <= BROADCAST_IDS:
        texts = source.join(F.broadcast(wanted.select("doc")), "doc", "left_semi")
    texts = texts.join(wanted, "doc").select("doc", "text", "strings")
    return (
        known.where("not mixed").select("doc", "begin", end)
        .unionByName(copied.select("doc", "begin", end))
        .unionByName(_counted_in_buckets(texts))
        .unionByName(_counted_alone(texts))
    )


def _counted_in_buckets(texts: DataFrame) -> DataFrame:
    """``doc, begin, end`` of repeated windows whose bucket fits a task."""

    def send(key, words, own):
        for s in own:
            if not s["crowded"]:
                text = b" ".join(words[s["begin"]:s["begin"] + s["windows"] + WINDOW_WORDS - 1])
                yield s["bucket"], key, s["begin"], s["open"], text

    sent = texts.mapInArrow(_each_text(send, _SENT), "bucket long, doc long, begin long, open boolean, words binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _count, "doc long, begin long, end long"
    )


def _counted_alone(texts: DataFrame) -> DataFrame:
    """The same for the other buckets; a window is known by a digest of 128 bits."""

    def send(key, words, own):
        for s in own:
            for at in range(s["begin"], s["begin"] + s["windows"]) if s["crowded"] else ():
                yield hashlib.md5(b" ".join(words[at:at + WINDOW_WORDS])).digest(), key, at, s["open"]

    crowded = texts.where(F.exists("strings", lambda s: s["crowded"]))
    windows = crowded.mapInArrow(_each_text(send, _WINDOWS), "window binary, doc long, begin long, open boolean")
    repeated = workspace.written(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    return windows.where("open").join(repeated, "window").select(
        "doc", "begin", (F.col("begin") + WINDOW_WORDS).alias("end")
    )


def _each_text(rows_of, schema: pa.Schema):
    """A function of batches that gives what ``rows_of`` makes of every document's id, words and strings."""

    def run(parts):
        for part in batches.text_slices(parts):
            rows = [
                row for key, text, own in zip(*(c.to_pylist() for c in part.columns))
                for row in rows_of(key, text.encode().split(), own)
            ]
            if rows:
                yield batches.rows(schema, *zip(*rows))

    return run


def window_names(words: list[bytes], size: int = WINDOW_WORDS) -> np.ndarray:
    """A number for the window that starts at each word, the same for equal windows only.

    Names of twice as many words come from sorting pairs of names.
    """
    names, done = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while done < size:
        step = min(done, size - done)
        pairs = names[:-step] * (int(names.max(initial=0)) + 1) + names[step:]
        names, done = np.unique(pairs, return_inverse=True)[1], done + step
    return names


def _count(parts):
    """Spans of the windows that occur in two strings, for strings that come bucket by bucket."""
    for part in batches.key_slices(parts, 0):
        texts = [t.split() for t in part.column(4).to_pylist()]
        sizes = np.array([len(t) for t in texts])
        names = window_names([w for t in texts for w in t])
        windows = sizes - WINDOW_WORDS + 1
        owner = np.repeat(np.arange(len(texts)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        own = names[(np.cumsum(sizes) - sizes)[owner] + place]
        hit = (np.bincount(own)[own] > 1) & part.column(3).to_numpy(zero_copy_only=False)[owner]
        owner, place = owner[hit], place[hit]
        if len(owner):
            head = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1)))
            tail = np.append(head[1:], len(owner)) - 1
            doc, begin = (part.column(c).to_numpy()[owner[head]] for c in (1, 2))
            yield batches.rows(_SPANS, doc, begin + place[head], begin + place[tail] + WINDOW_WORDS)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without its repeated passages.

    ``kept`` are the other words with one space between. A null text has no words. A row that occurs
    twice repeats itself and loses all that is long enough. Other columns are not used.
    """

    def remove(parts):
        for part in batches.text_slices(parts):
            out = []
            for key, value, spans in zip(*(c.to_pylist() for c in part.columns)):
                words = (value or "").encode().split()
                keep = np.ones(len(words), dtype=bool)
                for s in spans or ():
                    keep[s["begin"]:s["end"]] = False
                kept = b" ".join(compress(words, keep.tolist())).decode()
                out.append((key, len(words), len(words) - int(keep.sum()), kept))
            yield batches.rows(_KEPT, *zip(*out))

    # Ids may repeat, so a document is known by id and text.
    source = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("doc")
    )
    spans = repeated_spans(source.where("text is not null").select("doc", "text")).groupBy("doc").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans")
    )
    return source.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )
