"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z and nothing else is
folded. Texts are handled as one joined byte array, so the cost is a few array
passes per batch, whatever the number of texts. Word boundaries never cross a
text, because a separator byte is placed between texts.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (every output bit depends on every input bit)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


# A number for each byte, none for separators. Where case counts for nothing, upper-case letters have those of
# the lower-case ones.
_EXACT_CODE = np.where(_SEPARATOR, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64)))
_CODE = _EXACT_CODE[_LOWER]

# Bytes that are hashed together, so that working arrays stay small.
PIECE_BYTES = 1 << 18


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space after each, and where each text starts.

    The starts have one more entry than there are texts. A null text is empty.
    """
    parts = [t.encode("utf-8") if t else b"" for t in texts.to_pylist()]
    sizes = np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts))
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum(sizes, out=starts[1:])
    return np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)[: starts[-1]], starts


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the index of each text's first word.

    Unless ``fold``, upper- and lower-case letters differ.

    The second array has one more entry than there are texts, so the words of
    text ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    data, starts = joined_bytes(texts)
    gap = _SEPARATOR[data]
    found, places, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while begin < len(data):
        # A piece ends at the first separator after its usual size; the data ends in one.
        end = min(begin + PIECE_BYTES, len(data) - 1)
        end += int(np.argmax(gap[end:])) + 1
        hashes, at = _hash_piece(data[begin:end], gap[begin:end], _CODE if fold else _EXACT_CODE)
        found.append(hashes)
        places.append(at + begin)
        begin = end
    return np.concatenate(found), np.searchsorted(np.concatenate(places), starts)


def _hash_piece(data: np.ndarray, gap: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the words in some bytes that end in a separator."""
    edge = np.flatnonzero(np.diff(gap.view(np.int8), prepend=np.int8(1)))
    at, end = edge[::2], edge[1::2]
    if not len(at):
        return np.zeros(0, dtype=np.uint64), at
    up, down = place_factors(-(-len(data) // PIECE_BYTES) * PIECE_BYTES * 2)
    # A byte counts by its place in the piece; the word's own place is divided out again.
    terms = np.take(code, data)
    terms *= up[: len(data)]
    sums = np.add.reduceat(terms, at) * down[at]
    return mix(sums + (end - at).astype(np.uint64)), at


@functools.lru_cache(maxsize=2)
def place_factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return _powers(_BASE, count), _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), count)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``width`` words of every text, ascending within a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none. Returned like ``word_hashes``.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    shingles = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    begin = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(shingles, out=begin[1:])
    at = np.arange(begin[-1]) - begin[owner] + first[owner]
    padded = np.append(words, np.zeros(width, dtype=np.uint64))
    powers = _powers(_STEP, width)
    total = np.zeros(len(at), dtype=np.uint64)
    left = first[owner + 1] - at
    for j in range(width):
        total += np.where(j < left, padded[at + j], np.uint64(0)) * powers[j]
    total = mix(total + np.minimum(left, width).astype(np.uint64))
    for i in np.flatnonzero(shingles > 1):
        total[begin[i]:begin[i + 1]].sort()
    keep = np.ones(len(total), dtype=bool)
    keep[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[keep], np.concatenate(([0], np.cumsum(keep)))[begin]
