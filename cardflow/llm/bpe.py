"""Byte-level BPE encoding and decoding in time linear in the text.

The vocabulary is a rank file: one line per token, its bytes in base 64 and its
rank. A text is split by a pattern and each match is encoded on its own.
Merging pairs in rank order is the definition of the encoding; the same tokens
are found here without merging:

- the bytes are mapped to Latin-1 characters, so an Aho-Corasick automaton over
  the vocabulary finds the longest token at every position in one pass;
- tokens are taken longest first and a token may follow another only if the pair
  is compatible: merging their joined bytes gives back exactly these two tokens.
  A sequence whose neighbours are all compatible is the one that merging makes;
- when no token fits, the search steps back to the previous token and tries its
  next shorter prefix. Positions that led nowhere are remembered, so each is left
  at most once.

Compatible pairs and encoded matches are remembered, within a fixed number of entries.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm import batches

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Encoded matches and token pairs remembered by one worker before it starts afresh.
REMEMBERED = 400_000
# Characters of a text that are split together.
_SPLIT_CHARS = 1 << 20

_ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes and decodes with one vocabulary of byte tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._longest = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._longest.add_word(token.decode("latin-1"), (len(token), rank))
        self._longest.make_automaton()
        self._shorter: dict[int, int] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._encoded: dict[str, bytes] = {}

    def _merge(self, data: bytes) -> list[int]:
        """The tokens of a few bytes by the definition: join the pair of lowest rank, repeat."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self._ranks.get(a + b, len(self._ranks)) for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self._ranks[part] for part in parts]

    def _fits(self, before: int, token: int) -> bool:
        pair = (before, token)
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= REMEMBERED:
                self._compatible.clear()
            known = self._merge(self._tokens[before] + self._tokens[token]) == [before, token]
            self._compatible[pair] = known
        return known

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one; -1 for a single byte."""
        known = self._shorter.get(token)
        if known is None:
            data = self._tokens[token]
            known = next(
                (self._ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self._ranks), -1
            )
            self._shorter[token] = known
        return known

    def encode_match(self, data: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        whole = self._ranks.get(data)
        if whole is not None:
            return [whole]
        longest = [0] * len(data)
        for last, (length, rank) in self._longest.iter(data.decode("latin-1")):
            longest[last - length + 1] = rank
        tokens: list[int] = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            end = at + len(self._tokens[token])
            if not dead[end] and (not tokens or self._fits(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
                continue
            token = self._next_shorter(token)
            if token < 0:
                dead[at] = 1
                token = tokens.pop()
                at -= len(self._tokens[token])
        return tokens

    def _matches(self, text: str) -> Iterator[list[str]]:
        """All matches of the split pattern in order, some at a time."""
        at, size = 0, _SPLIT_CHARS
        while at < len(text):
            found = self._split(text, at, at + size)
            if at + size < len(text):
                # The last two matches may go on beyond this piece.
                found = found[:-2]
                if not found:
                    size *= 2
                    continue
            yield found
            at += sum(map(len, found))
            size = _SPLIT_CHARS

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        known, out = self._encoded, []
        for found in self._matches(text):
            for match in found:
                ids = known.get(match)
                if ids is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    ids = np.array(self.encode_match(match.encode("utf-8")), dtype="<u4").tobytes()
                    if len(match) <= 64:
                        known[match] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, built once in each worker."""
    return BytePairEncoder(read_ranks(path))


def encode(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids``: the token ids of every whole text.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text is empty and
    has no ids; rows with a null or repeated id are encoded like any other. Other
    columns of ``docs``, whatever their names, are not used.
    """

    def run(parts):
        bpe = encoder(ranks_path)
        for part in batches.text_slices(parts):
            ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
            yield batches.rows(_ENCODED, part.column(0), [len(x) // 4 for x in ids], ids)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that packed token ids stand for."""

    @F.pandas_udf("binary")
    def run(column: pd.Series) -> pd.Series:
        bpe = encoder(ranks_path)
        return column.map(lambda x: None if x is None else bpe.decode(x))

    return run(ids)
