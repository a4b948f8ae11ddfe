"""Formatting conversations for training, with the assistant's own words marked.

The template is a black box: a function from a list of turns to one text. To learn
which characters belong to which turn, the turns are rendered one more at a time, and
what a rendering has beyond the one before is the new turn's span. A template that
changes what it wrote for earlier turns is noticed, because the earlier rendering is
then no longer the beginning of the next; such turns are flagged. Within an assistant's
span the words themselves are found by rendering two one-letter texts in their place.

A template may look at all earlier turns, so every rendering holds the whole conversation up
to its turn, and the work grows with the square of a conversation's length. For a template
declared ``independent`` of earlier turns, such as ``plain_template``, a conversation of any
length needs the memory of a few turns only: after ``WINDOW_TURNS`` turns, rendering starts
again from the first and the latest one.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm import batches

Turn = tuple[str, str]

WINDOW_TURNS = 32
TRAINED_ROLES = ("assistant",)

_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("turn_no", pa.int64()), ("formatted", pa.string()),
    ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("rewrites_history", pa.bool_()),
])
_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])

_CONTROL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\#<:]|\\.)*): ((?:[^\\#<]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string can occur; ``unescape`` gives the text back."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def plain_template(turns: list[Turn]) -> str:
    """Every turn as ``### role: text</turn>`` on a line, control characters escaped."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


class SpanFinder:
    """Finds each turn's part of the formatted text while turns are added."""

    def __init__(
        self, render: Callable[[list[Turn]], str], trained: tuple[str, ...] = TRAINED_ROLES, independent: bool = False
    ):
        self._render, self._trained, self._independent = render, trained, independent
        self._turns: list[Turn] = []
        self._shown = ""

    def add(self, turn: Turn) -> tuple[str, int, int, bool]:
        """The turn's span, start and end of the trained text in it, whether history changed."""
        if self._independent and len(self._turns) >= WINDOW_TURNS:
            self._turns = [self._turns[0], self._turns[-1]]
            self._shown = self._render(self._turns)
        now = self._render([*self._turns, turn])
        kept = len(self._shown)
        rewrites = not now.startswith(self._shown)
        if rewrites:
            kept = _shared(self._shown, now)
        start = end = 0
        if turn[0] in self._trained:
            a, b = (self._render([*self._turns, (turn[0], letter)]) for letter in "ab")
            head = _shared(a, b)
            start, end = max(0, head - kept), max(0, len(now) - (len(a) - head - 1) - kept)
        self._turns.append(turn)
        self._shown = now
        return now[kept:], start, end, rewrites


def _shared(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def format_turns(
    turns: DataFrame, render: Callable[[list[Turn]], str] = plain_template,
    trained: tuple[str, ...] = TRAINED_ROLES, independent: bool = False,
) -> DataFrame:
    """One row for each turn: its part of the formatted conversation.

    ``turns`` needs ``conv_id, turn, role, text``. Returns ``conv_id, turn_no`` (from 0),
    ``formatted`` (the parts in order are the whole text), ``loss_start, loss_end`` (the
    trained text within the part, equal when there is none) and ``rewrites_history``.
    Null roles and texts are empty. Equal turn numbers are ordered by role and text, null
    ones come first, and repeated rows are turns of their own. Rows with a null ``conv_id``
    are one conversation. ``independent`` promises that what ``render`` writes for a turn does
    not depend on the turns before it; long conversations then take less time and memory.
    """

    def run(parts):
        finder, current, number = None, None, 0
        for part in batches.text_slices(parts):
            out = []
            for key, role, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                if finder is None or key != current:
                    finder, current, number = SpanFinder(render, trained, independent), key, 0
                out.append((key, number, *finder.add((role or "", text or ""))))
                number += 1
            yield batches.rows(_FORMATTED, *zip(*out))

    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text", "turn")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(
        run, "conv_id long, turn_no long, formatted string, loss_start long, loss_end long, rewrites_history boolean"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Each conversation's digests, read from the formatted text of ``plain_template``.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text and line feed of every turn),
    ``loss_chars, loss_sha256`` (all text under the loss mask, unescaped) and ``formatted_chars``.
    """

    def run(parts):
        state = None
        for part in batches.text_slices(parts, "formatted"):
            out = []
            for key, text, start, end in zip(*(part.column(i).to_pylist() for i in range(4))):
                if state is None or key != state[0]:
                    if state is not None:
                        out.append(_digest_row(state))
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURN.findall(text):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                trained = unescape(text[start:end])
                state[3] += len(trained)
                state[4].update(trained.encode())
                state[5] += len(text)
            if out:
                yield batches.rows(_DIGESTS, *zip(*out))
        if state is not None:
            yield batches.rows(_DIGESTS, *zip(_digest_row(state)))

    ordered = (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
        .select("conv_id", "formatted", "loss_start", "loss_end")
    )
    return ordered.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest_row(state: list) -> tuple:
    return (state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])
