"""Document fingerprints by winnowing, in built-in functions only.

The words of a text are hashed, every run of ``GRAM_WORDS`` words gets a hash, and from every
window of neighbouring runs the smallest hash is kept, the rightmost of equal ones, together
with its position. Two texts that share a passage of ``GRAM_WORDS + window - 1`` words therefore
share a kept hash, and the positions say where. About two in ``window + 1`` runs are kept.

Windows are 2 runs long in texts of less than 16 runs and double whenever a text is four times as
long, up to ``LONGEST_WINDOW``. So half of a text of ten words still shares a hash, while the
fingerprint of a long text is much smaller than the text. The smallest of a long window is also
the smallest of every shorter one around it: fingerprints with different windows stay comparable,
since that of the longer windows lies within the one that shorter windows would give.

A fingerprint is an array of longs: the upper 32 bits hold the hash and the lower 32
count down with the position, so the smallest value is the rightmost smallest hash.
Words are what white space separates. Where it separates nothing, as in Chinese or Thai
or in a string of more than 24 characters, every character counts as a word and is hashed
with the four after it, so that an edit changes only the hashes around it. A text without
words, or null, has an empty fingerprint, and one with fewer words than a run has one run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 2
LONGEST_WINDOW = 32

# Writing that puts no spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"(?<!\S)[^\s{_UNSPACED}]{{1,24}}(?!\S)"
# Takes a word, or looks at five characters and takes one.
_WORDS = rf"(?=({_WORD}|\S{{1,5}}))(?:{_WORD}|\S)"
# Whether a text has anything but words, since most have not and are split much faster.
_OTHERS = rf"(?<!\S)\S{{25}}|[{_UNSPACED}]"

_LAST = (1 << 31) - 1


def fingerprint(text: Column, gram: int = GRAM_WORDS, longest: int = LONGEST_WINDOW) -> Column:
    """The fingerprint of each text, in order of position."""
    text = F.coalesce(text, F.lit(""))
    words = F.when(text.rlike(_OTHERS), F.regexp_extract_all(text, F.lit(_WORDS), F.lit(1))).otherwise(
        F.filter(F.split(text, r"\s+"), lambda w: w != "")
    )
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # Each step needs its input several times, so it is bound to a name by a one-element array.
    return _bound(hashes, lambda h: _bound(_grams(h, gram), lambda g: F.array_distinct(_minima(g, F.size(g), 1, longest))))


def _bound(value: Column, step) -> Column:
    return F.element_at(F.transform(F.array(value), step), 1)


def _grams(hashes: Column, gram: int) -> Column:
    """Hash of every run of words, with its position."""
    def at(first: Column, i: Column) -> Column:
        run = F.xxhash64(first, *[F.get(hashes, i + F.lit(j)) for j in range(1, gram)])
        return F.shiftleft(F.shiftright(run, 32), 32).bitwiseOR(F.lit(_LAST).cast("long") - i.cast("long"))

    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - F.lit(gram - 1), F.lit(1))), at)


def _minima(smallest: Column, grams: Column, window: int, longest: int) -> Column:
    """The smallest of every window of the text's own length, from those of ``window`` runs."""
    twice = F.transform(
        F.slice(smallest, 1, F.greatest(F.size(smallest) - F.lit(window), F.lit(1))),
        lambda x, i: F.least(x, F.get(smallest, i + F.lit(window))),
    )
    window *= 2
    if window >= longest:
        return twice
    return _bound(twice, lambda m: F.when(grams < 4 * window * window, m).otherwise(_minima(m, grams, window, longest)))


def hashes(prints: Column) -> Column:
    """The kept hashes alone."""
    return F.transform(prints, lambda x: F.shiftright(x, 32))


def positions(prints: Column) -> Column:
    """The kept runs' first words, counted from 0."""
    return F.transform(prints, lambda x: F.lit(_LAST).cast("long") - x.bitwiseAND(F.lit(_LAST).cast("long")))


def written(prints: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for every kept run."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared among all distinct kept hashes of two fingerprints; 1 when both are empty."""
    x, y = hashes(a), hashes(b)
    union = F.size(F.array_union(x, y))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / union)
