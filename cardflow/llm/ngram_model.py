"""A word n-gram language model over the whole corpus, and every document's probability.

The model is a trie of two levels: words, and the words seen after each. A level is a sorted
sequence in Elias-Fano form (``EliasFano``): the upper parts of the values as a string of
bits, the lower parts in an array. The successors of a word are found relative to it: its
rank is the upper half of their keys. Beside the keys lie the smoothed probabilities in two
bytes each. The levels of a trie are one temporary file that is mapped into memory.

The probability of a word after another one is the discounted share it had there, plus the
part so set aside times the word's share of the corpus; unseen words share one more place:

    p(w | v) = max(c(v, w) - D, 0) / c(v) + D n(v) / c(v) * (c(w) + 1/2) / (N + (V + 1) / 2)

The trie is never in one place. Documents are put in blocks of text of bounded size. A block
lists its distinct words and word pairs once, with their training counts, and sends each to
the part of the trie that its first word belongs to. That task adds up the counts of all
blocks, builds its part, looks up each block's list and sends the answers back to the blocks.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import batches
from cardflow.llm.words import mix, word_hashes

BLOCK_BYTES = 8 << 20
DISCOUNT = 0.75

_BEGIN, _END = mix(np.array([101, 102], dtype=np.uint64))
# Logarithms from -LOWEST to 0 in steps; the code 0 stands for no probability.
_LOWEST, _CODES = 16.0, (1 << 16) - 2

_DOCS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("learn", pa.bool_())])
_BLOCKS = pa.schema([("block", pa.int64()), ("docs", pa.binary())])
_LISTS = "block long, part int, words binary, counts binary, widths binary, next binary, next_counts binary"
_LISTS_ARROW = pa.schema([("block", pa.int64()), ("part", pa.int32())] + [
    (name, pa.binary()) for name in ("words", "counts", "widths", "next", "next_counts")
])
_ANSWERS = "block long, part int, counts binary, rest binary, next binary, tokens long, distinct long"
_ANSWERS_ARROW = pa.schema([
    ("block", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("rest", pa.binary()), ("next", pa.binary()),
    ("tokens", pa.int64()), ("distinct", pa.int64()),
])
_SCORES = pa.schema([
    ("doc_id", pa.int64()), ("learned_from", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
])


def quantised(probabilities: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        steps = (np.log10(probabilities) + _LOWEST) * (_CODES / _LOWEST)
    return np.where(probabilities > 0, 1 + np.clip(np.rint(steps), 0, _CODES), 0).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10 ** ((codes.astype(np.float64) - 1) * (_LOWEST / _CODES) - _LOWEST), 0.0)


def packed(values: np.ndarray) -> bytes:
    """An array of whole numbers in the smallest width that holds them, compressed."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    head = np.array([len(values), values.itemsize], dtype="<i8").tobytes()
    return head + (pa.compress(values.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def unpacked(data: bytes) -> np.ndarray:
    count, width = np.frombuffer(data, "<i8", 2).tolist()
    raw = pa.decompress(data[16:], count * width, codec="zstd", asbytes=True) if count else b""
    return np.frombuffer(raw, f"<u{width}")


class EliasFano:
    """An ascending sequence of distinct 64-bit values in little more than its information.

    Value ``i`` with upper part ``h`` sets bit ``h + i``; a zero ends each upper part. So the
    values with upper part ``h`` lie between the zeros ``h`` and ``h + 1``. ``arrays`` are the
    bits, the number of zeros before each group of 64 bits, and the lower parts.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if len(values) else 0
        spread = max((top // max(len(values), 1)).bit_length() - 1, 0)
        # Lower parts fill whole bytes.
        self.width = next(w for w in (8, 16, 32, 64) if w >= spread) if spread else 8
        upper = self._upper(values)
        bits = np.zeros((int(upper[-1]) + len(values) + 2 if len(values) else 1) // 64 * 64 + 64, dtype=np.uint8)
        bits[upper.astype(np.int64) + np.arange(len(values))] = 1
        zeros = 64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        self.arrays = [np.packbits(bits), np.cumsum(zeros) - zeros, values.astype(f"u{self.width // 8}")]

    def _upper(self, values: np.ndarray) -> np.ndarray:
        return values >> np.uint64(self.width) if self.width < 64 else np.zeros(len(values), np.uint64)

    def _start(self, upper: np.ndarray) -> np.ndarray:
        """How many values have an upper part below each of these."""
        bits, before, _ = self.arrays
        out = np.zeros(len(upper), dtype=np.int64)
        for begin in range(0, len(upper), 1 << 16):
            wanted = upper[begin:begin + (1 << 16)].astype(np.int64)
            group = np.searchsorted(before, wanted, "left") - 1
            group = np.maximum(group, 0)
            inside = np.unpackbits(bits.reshape(-1, 8)[group], axis=1) == 0
            nth = np.cumsum(inside, axis=1, dtype=np.uint8) == (wanted - before[group])[:, None]
            place = group * 64 + nth.argmax(axis=1)
            out[begin:begin + (1 << 16)] = np.where(wanted > 0, np.minimum(place - wanted + 1, self.size), 0)
        return out

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, -1 for those that it lacks."""
        if not self.size:
            return np.full(len(values), -1, dtype=np.int64)
        upper, low = self._upper(values), self.arrays[2]
        last = np.uint64(int(self.arrays[1][-1]) + 63)
        upper = np.minimum(upper, last)
        # Queries ascend, so equal upper parts are neighbours and are located once.
        parts, part = np.unique(upper, return_inverse=True)
        begin, end = self._start(parts)[part], self._start(parts + np.uint64(1))[part]
        wanted, stop = values.astype(low.dtype), end.copy()
        while (open_ := begin < end).any():
            middle = (begin + end) // 2
            less = open_ & (low[np.minimum(middle, self.size - 1)] < wanted)
            begin, end = np.where(less, middle + 1, begin), np.where(open_ & ~less, middle, end)
        at = np.minimum(begin, self.size - 1)
        return np.where((begin < stop) & (low[at] == wanted), begin, -1)


def _mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The arrays as parts of one temporary file, mapped into memory."""
    with tempfile.TemporaryFile() as file:
        places = []
        for array in arrays:
            places.append(file.seek(-(-file.tell() // 8) * 8))
            file.write(array.tobytes())
        file.write(b"\0")
        file.flush()
        return [np.memmap(file, a.dtype, "r", p, a.shape) if a.size else a for a, p in zip(arrays, places)]


class Trie:
    """Part of the model: words with their counts, and the words seen after each."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray):
        """``pairs`` hold the rank of the first word in the upper half; all arrays ascend by key."""
        first = (pairs >> np.uint64(32)).astype(np.int64)
        total = np.bincount(first, pair_counts, len(words))
        kinds = np.bincount(first, minlength=len(words))
        # What a word's successors leave to the words in general; all of it when it has none.
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        self._words, self._pairs = EliasFano(words), EliasFano(pairs)
        levels = [
            *self._words.arrays, *self._pairs.arrays, counts.astype(np.int64), quantised(rest),
            quantised((pair_counts - DISCOUNT) / total[first] if len(pairs) else np.zeros(0)),
        ]
        levels = _mapped(levels)
        self._words.arrays, self._pairs.arrays = levels[:3], levels[3:6]
        self._counts, self._rest, self._after = levels[6:]

    def look_up(self, words: np.ndarray, widths: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """Counts and rests of some words, and the codes of ``widths`` successors of each."""
        rank = self._words.find(words)
        place = self._pairs.find(np.repeat(rank.astype(np.uint64) << np.uint64(32), widths) | after.astype(np.uint64))
        codes = np.where(place >= 0, self._after[place] if len(self._after) else 0, 0)
        return self._counts[rank], self._rest[rank], codes.astype(np.uint16)


class _Block:
    """The distinct words of some texts in ascending order, and the distinct pairs of each."""

    def __init__(self, texts: pa.Array):
        hashes, first = word_hashes(texts)
        self.sizes = np.diff(first) + 1
        self.tokens = np.insert(hashes, first[1:], _END)
        before = np.append(_BEGIN, self.tokens[:-1])
        before[np.cumsum(self.sizes) - self.sizes] = _BEGIN
        self.words, place = np.unique(np.append(self.tokens, before), return_inverse=True)
        self.word, context = place[: len(self.tokens)], place[len(self.tokens):]
        keys = context.astype(np.uint64) << np.uint64(32) | self.tokens >> np.uint64(32)
        self.pairs, self.pair = np.unique(keys, return_inverse=True)
        self.context = (self.pairs >> np.uint64(32)).astype(np.int64)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def parts(self, count: int):
        """For each part of the trie: its number and the places of its words and pairs."""
        part = (self.words % np.uint64(count)).astype(np.int64)
        words, pairs = np.argsort(part, kind="stable"), np.argsort(part[self.context], kind="stable")
        numbers = np.unique(part)
        cut = lambda order, of: np.split(order, np.searchsorted(of[order], numbers[1:]))
        return zip(numbers.tolist(), cut(words, part), cut(pairs, part[self.context]))


def score(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Base-10 log probability of every whole text under a model of those where ``learn`` holds.

    ``docs`` needs a boolean column of that name; null counts as false. Returns ``doc_id,
    learned_from, n_tokens`` (words and one end), ``n_known`` (tokens seen in learning),
    ``train_tokens, base_score`` (from the words' shares alone) and ``score``. Words are what
    white space separates, A-Z as a-z. A null text has only its end. Without a text to learn
    from all words are equally unknown. Every row gives one row; other columns are not used.
    """
    source = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )

    def put_in_blocks(parts):
        block, size, held = TaskContext.get().partitionId() << 32, 0, []
        for part in batches.text_slices(parts):
            own = batches.rows(_DOCS, *part.columns)
            if size and size + own.nbytes > BLOCK_BYTES:
                yield batches.rows(_BLOCKS, [block], [_stored(held)])
                block, size, held = block + 1, 0, []
            size += own.nbytes
            held.append(own)
        if held:
            yield batches.rows(_BLOCKS, [block], [_stored(held)])

    # Written once, so that a lost executor does not deal the texts to other blocks.
    folder = workspace.new_folder(docs.sparkSession, "model-blocks")
    source.mapInArrow(put_in_blocks, "block long, docs binary").write.parquet(folder)
    blocks = docs.sparkSession.read.parquet(folder)
    parts = max(1, blocks.count())

    def list_words(rows):
        for part in rows:
            for number, docs in zip(part.column(0).to_pylist(), part.column(1)):
                yield _lists(number, _restored(docs.as_py()))

    def _lists(number: int, texts: pa.Table) -> pa.RecordBatch:
        block = _Block(_column(texts, "text"))
        learned = _column(texts, "learn").to_numpy(zero_copy_only=False).astype(np.float64)
        weight = learned[block.owner]
        counts = np.bincount(block.word, weight, len(block.words)).astype("<u4")
        begin = np.searchsorted(block.words, _BEGIN)
        pair_counts = np.bincount(block.pair, weight, len(block.pairs)).astype("<u4")
        widths = np.bincount(block.context, minlength=len(block.words)).astype("<u4")
        after = (block.pairs & np.uint64(0xFFFFFFFF)).astype("<u4")
        counts[begin] = 0
        rows = [
            (number, part, *map(packed, (block.words[w], counts[w], widths[w], after[p], pair_counts[p])))
            for part, w, p in block.parts(parts)
        ]
        return batches.rows(_LISTS_ARROW, *zip(*rows))

    answers = workspace.cut_lineage(
        blocks.mapInArrow(list_words, _LISTS).groupBy("part").applyInArrow(_answer, _ANSWERS)
    )
    tokens, distinct = answers.agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))
    ).first()

    def add_up(group: pa.Table, answered: pa.Table) -> pa.Table:
        texts = _restored(group["docs"][0].as_py())
        block = _Block(_column(texts, "text"))
        counts = np.zeros(len(block.words), dtype=np.int64)
        rest, after = np.zeros(len(counts), np.uint16), np.zeros(len(block.pairs), np.uint16)
        given = {row["part"]: row for row in answered.to_pylist()}
        for number, w, p in block.parts(parts):
            row = given[number]
            counts[w] = unpacked(row["counts"])
            rest[w] = unpacked(row["rest"])
            after[p] = unpacked(row["next"])
        share = (counts + 0.5) / (tokens + 0.5 * (distinct + 1))
        pair_word = np.zeros(len(block.pairs), dtype=np.int64)
        pair_word[block.pair] = block.word
        likely = np.log10(restored(after) + restored(rest)[block.context] * share[pair_word])
        add = lambda values: np.bincount(block.owner, values, len(block.sizes))
        return pa.Table.from_batches([batches.rows(
            _SCORES, _column(texts, "doc_id"), _column(texts, "learn"), block.sizes,
            add((counts > 0)[block.word]).astype(np.int64), np.full(len(block.sizes), tokens),
            add(np.log10(share)[block.word]), add(likely[block.pair]),
        )])

    return blocks.groupBy("block").cogroup(answers.drop("tokens", "distinct").groupBy("block")).applyInArrow(
        add_up,
        "doc_id long, learned_from boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def _stored(docs: list[pa.RecordBatch]) -> bytes:
    """Documents as one compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _DOCS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        for part in docs:
            stream.write_batch(part)
    return sink.getvalue().to_pybytes()


def _restored(docs: bytes) -> pa.Table:
    return pa.ipc.open_stream(docs).read_all()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def _answer(group: pa.Table) -> pa.Table:
    """Build one part of the trie from the lists of all blocks, and look each list up in it."""
    kinds = ["words", "counts", "widths", "next", "next_counts"]
    lists = [{k: unpacked(row[k]) for k in kinds} for row in group.select(kinds).to_pylist()]
    every = {k: np.concatenate([x[k] for x in lists]) for k in kinds}
    words, place = np.unique(every["words"], return_inverse=True)
    counts = np.bincount(place, every["counts"], len(words)).astype(np.int64)
    keys = np.repeat(place.astype(np.uint64) << np.uint64(32), every["widths"]) | every["next"].astype(np.uint64)
    seen = every["next_counts"] > 0
    pairs, place = np.unique(keys[seen], return_inverse=True)
    trie = Trie(words, counts, pairs, np.bincount(place, every["next_counts"][seen], len(pairs)))
    out = [tuple(packed(x) for x in trie.look_up(x["words"], x["widths"], x["next"])) for x in lists]
    # The part's own totals stand in its first row.
    first = np.arange(len(lists)) == 0
    return pa.Table.from_batches([batches.rows(
        _ANSWERS_ARROW, _column(group, "block"), _column(group, "part"), *zip(*out),
        np.where(first, counts.sum(), 0), np.where(first, (counts > 0).sum(), 0),
    )])
