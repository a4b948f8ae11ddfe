"""Aligning the tokens of two tokenizers over the same text.

Both encode a text with a space before it: a byte-level BPE file (A) and a BPE model with byte
fallback for ``sentencepiece`` (B). The decoded bytes of each one's tokens give back the text, so
their running lengths say at which byte every token ends, also within a character. Wherever tokens
of both end together, the text can be cut for both: that links the two tokens and closes a group.

A space between two visible characters always begins a token in both vocabularies, so a text
is aligned in segments from one such space to the next. A worker keeps the alignments of usual
segments in arrays, from which those of whole texts are put together. A model with a piece that
crosses such a space gets whole texts.

Of two tokens that end together, the shorter is the end of the longer. So there are at most as
many different links as the two vocabularies have bytes, however large the corpus is, and the
table of their counts can be sent to every task.
"""

from __future__ import annotations

import functools
import itertools
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm import batches
from cardflow.llm.packing import byte_letters, text_encoder

SPACE = "▁"
# Segments from which on a worker forgets the less usual half, and the longest that it keeps in characters.
REMEMBERED = 100_000
_LONGEST = 64
# New segments that are encoded together.
_TOGETHER = 1024
_SEGMENT = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])").split
_JOINABLE = re.compile(r"[!-~\w](?:.*[!-~\w])?", re.DOTALL).fullmatch
_CROSSING = re.compile(f"[^{SPACE}]{SPACE}").search

_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.binary()),
])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("count", pa.int64())])

def _runs(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of values that stand in runs of the given sizes, the runs of some rows in their order."""
    wanted = sizes[rows]
    shift = np.cumsum(sizes)[rows] - np.cumsum(wanted)
    return values[np.arange(wanted.sum()) + np.repeat(shift, wanted)]


class Alignments(NamedTuple):
    """The alignments of some segments, one after another.

    ``sizes`` has each one's numbers of A tokens, B tokens and links, all 0 where the tokens' bytes
    are not those of the text. ``ids`` are places in the aligner's list of written ids.
    """

    ids: np.ndarray
    links: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> Alignments:
        return Alignments(
            _runs(self.ids, self.sizes[:, 0] + self.sizes[:, 1], rows), _runs(self.links, self.sizes[:, 2], rows),
            self.sizes[rows],
        )


def _joined(parts: list[Alignments]) -> Alignments:
    return Alignments(*map(np.concatenate, zip(*parts)))


def _nothing(segments: int) -> Alignments:
    return Alignments(np.zeros(0, np.int32), np.zeros((0, 2), "<u4"), np.zeros((segments, 3), np.int64))


class Aligner:
    """Aligns texts for two tokenizer files; see ``aligned`` for the form of the results."""

    def __init__(self, a_path: str, b_path: str):
        self._a = text_encoder(a_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters = byte_letters()
        vocabulary = Tokenizer.from_file(a_path)
        tokens = [vocabulary.id_to_token(i) or "" for i in range(vocabulary.get_vocab_size())]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._a_bytes = [bytes(letters.get(c, 0) for c in t) for t in tokens]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, x))) for x in (self._a_bytes, self._b_bytes))
        # Every id as text with what may follow it: an id of the same kind, one of B, or a group.
        self._written = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(tokens), len(pieces)))]
        self._split = (lambda text: [text]) if any(map(_CROSSING, pieces)) else _SEGMENT
        # Known segments in the order of their alignments, and how often each was used.
        self._known: dict[str, int] = {}
        self._table = _nothing(0)
        self._uses = np.zeros(0, np.int64)

    def _encode(self, segments: list[str]) -> Alignments:
        """The segments' alignments.

        Several segments are encoded as one text, in which each begins with a token of its own.
        """
        text = " ".join(segments)
        a, ids_b = self._a(" " + text).astype(np.int64), self._b.encode(text)
        b = np.array(ids_b, dtype=np.int64)
        data = (" " + text).encode()
        if (
            b"".join(map(self._a_bytes.__getitem__, a.tolist())) != data
            or b"".join(map(self._b_bytes.__getitem__, ids_b)) != data
        ):
            half = len(segments) // 2
            return _joined([self._encode(segments[:half]), self._encode(segments[half:])]) if half else _nothing(1)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ended = np.zeros(len(data) + 1, dtype=np.int8)
        ended[a_ends] = 1
        ended[b_ends] += 1
        a_last, b_last = ended[a_ends] == 2, ended[b_ends] == 2
        # Ids in the order of writing: by group, those of A first.
        group = np.append(np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last)
        size = len(self._written) // 3
        ids = np.append(a + a_last * size, b + b_last * (2 * size)).astype(np.int32)
        links = np.stack([a[a_last], b[b_last]], axis=1).astype("<u4")
        # Where each segment ends: in bytes, then in each kind of token and in links.
        stops = np.cumsum([1 + len(s.encode()) for s in segments])
        ends = [np.searchsorted(x, stops, "right") for x in (a_ends, b_ends, a_ends[a_last])]
        return Alignments(ids[np.argsort(group, kind="stable")], links, np.diff(np.stack(ends, axis=1), axis=0, prepend=0))

    def _forget(self) -> None:
        """Keep the more usual half of the segments; long ones hardly ever come again."""
        names = list(self._known)
        usual = np.sort(np.argsort(-self._uses, kind="stable")[:REMEMBERED // 2]).tolist()
        rows = np.array([i for i in usual if len(names[i]) <= _LONGEST], dtype=np.int64)
        self._known = {names[i]: n for n, i in enumerate(rows.tolist())}
        self._table, self._uses = self._table.take(rows), self._uses[rows] // 2

    def _learn(self, new: list[str]) -> None:
        # Those that begin or end otherwise, at the edge of a text, could change their neighbours.
        joinable = [s for s in new if _JOINABLE(s)] if self._split is _SEGMENT else []
        together = [joinable[at:at + _TOGETHER] for at in range(0, len(joinable), _TOGETHER)]
        together += [[s] for s in set(new).difference(joinable)]
        self._table = _joined([self._table, *map(self._encode, together)])
        self._known.update(zip(itertools.chain.from_iterable(together), itertools.count(len(self._known))))
        self._uses = np.append(self._uses, np.zeros(len(new), np.int64))

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Every text's numbers of tokens, groups and links; all empty for a text without tokens."""
        if len(self._known) > REMEMBERED or len(self._table.ids) > _LONGEST * REMEMBERED // 4:
            self._forget()
        segments = [self._split(t) if t else [] for t in texts]
        every = list(itertools.chain.from_iterable(segments))
        self._learn(list(set(every).difference(self._known)))
        rows = np.fromiter(map(self._known.__getitem__, every), np.int64, len(every))
        self._uses += np.bincount(rows, minlength=len(self._uses))
        found = self._table.take(rows)
        written = list(map(self._written.__getitem__, found.ids.tolist()))
        # Up to each text: tokens of A and B, links, and segments without tokens.
        sums = np.cumsum(np.column_stack([found.sizes, found.sizes[:, 0] == 0]), axis=0)
        sums = np.concatenate([np.zeros((1, 4), np.int64), sums])[np.cumsum([0, *map(len, segments)])].tolist()
        out = []
        for (a, b, link, lost), (a_end, b_end, link_end, lost_end) in itertools.pairwise(sums):
            if a == a_end or lost < lost_end:
                out.append((0, 0, "", b""))
            else:
                groups = "".join(written[a + b:a_end + b_end])[:-1]
                out.append((a_end - a, b_end - b, groups, found.links[link:link_end].tobytes()))
        return out


@functools.lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two tokenizer files, built once in each worker."""
    return Aligner(a_path, b_path)


def aligned(
    docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_a, n_b, groups, links``: both encodings of every whole text, cut where they agree.

    ``n_a`` and ``n_b`` are numbers of tokens. ``groups`` lists the ids between cuts, those of A
    before those of B, as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the ids of the two tokens that
    end at each cut, A before B, as little-endian unsigned 32-bit integers. A text that is null or
    empty, or that a tokenizer does not give back byte for byte, has no tokens. Every row gives one
    row, whatever its id; other columns are not used.
    """

    def run(parts):
        both = aligner(a_path, b_path)
        for part in batches.text_slices(parts):
            yield batches.rows(_ALIGNED, part.column(0), *zip(*both.align(part.column(1).to_pylist())))

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links binary")


def _keys(links: pa.Array) -> np.ndarray:
    """All links of some documents as numbers, the id of A in the upper half."""
    pairs = np.frombuffer(b"".join(links.to_pylist()), dtype="<u4").reshape(-1, 2).astype(np.uint64)
    return pairs[:, 0] << np.uint64(32) | pairs[:, 1]


def link_counts(found: DataFrame, links: str = "links") -> DataFrame:
    """``a, b, count``: how often each two ids are linked in all documents."""

    def count(parts):
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in batches.text_slices(parts, links):
            new, times = np.unique(_keys(part.column(0)), return_counts=True)
            keys, place = np.unique(np.append(keys, new), return_inverse=True)
            counts = np.bincount(place, np.append(counts, times), len(keys)).astype(np.int64)
        yield batches.rows(_PAIRS, (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts)

    counted = found.select(links).mapInArrow(count, "a long, b long, count long")
    return counted.groupBy("a", "b").agg(F.sum("count").alias("count"))


def with_link_counts(found: DataFrame, counts: DataFrame, links: str = "links") -> DataFrame:
    """``found`` with ``n_links, n_best, count_sum``, by the counts that ``link_counts`` gives.

    A link is among the best when no other id of A is linked more often with its id of B.
    ``count_sum`` adds up the counts of a document's links.
    """
    # Bounded by the vocabularies: see above.
    table = counts.toArrow()
    a, b, times = (table[c].to_numpy() for c in ("a", "b", "count"))
    keys = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
    order = np.argsort(keys)
    highest = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, b, times)
    keys, times, best = keys[order], times[order], (times == highest[b])[order]

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def weigh(column: pd.Series) -> pd.DataFrame:
        found = []
        for part in batches.text_slices([pa.RecordBatch.from_arrays([pa.array(column, pa.binary())], ["links"])], "links"):
            sizes = pc.binary_length(part.column(0)).to_numpy() // 8
            place = np.searchsorted(keys, _keys(part.column(0)))
            begin = np.append(0, np.cumsum(sizes))
            sums = [np.diff(np.append(0, np.cumsum(values[place]))[begin]) for values in (best, times)]
            found.append(pd.DataFrame({"n_links": sizes, "n_best": sums[0], "count_sum": sums[1]}))
        return pd.concat(found)

    return found.select("*", weigh(F.col(links)).alias("_weights")).select(*found.columns, "_weights.*")
