"""Packing documents into training sequences of a fixed length with little padding.

Every document is tokenized whole and closed by an end id. What is longer than a
sequence is cut into full sequences and a rest. The pieces are dealt at random to
groups of bounded size, and each group is packed on its own: first-fit decreasing,
longest pieces first, each into the first sequence with room for it. A tournament
tree over the free room of the sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import functools
import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow import workspace
from cardflow.llm import batches, bpe

SEQUENCE_TOKENS = 1024
END_ID = 0
# Pieces that are packed together, about.
GROUP_PIECES = 50_000

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("ids", pa.binary()),
])


def byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def text_encoder(path: str):
    """A function from text to an array of ids, for a tokenizer file.

    Where the file is plain byte-level BPE whose ids follow the order of its merges,
    the ids are the ranks, and ``tiktoken`` gives the same ids several times faster.
    Any other file runs as it is. Special tokens written in a text are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    special = {x["content"] for x in spec.get("added_tokens", [])}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in special} if model["type"] == "BPE" else {}
    first = len(vocabulary) - len(merges)
    ranked = (
        split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        and spec.get("normalizer") is None and first == 256
        and all(vocabulary.get(a + b) == first + i for i, (a, b) in enumerate(merges))
    )
    if not ranked:
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    fast = tiktoken.Encoding(path, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: fast.encode_to_numpy(text, disallowed_special=())


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: every document's ids, cut to sequence length.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the document's
    ids before the piece. A null text is empty, so its only id is the end id.
    """

    def run(parts):
        encode = text_encoder(tokenizer_path)
        for part in batches.text_slices(parts):
            out = []
            for key, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = np.append(encode(value or ""), end_id).astype("<u4")
                out += [
                    (key, at, min(capacity, len(ids) - at), len(ids), ids[at:at + capacity].tobytes())
                    for at in range(0, len(ids), capacity)
                ]
            yield batches.rows(_PIECES, *zip(*out))

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of every piece, taken in the order given.

    The tree's leaves are the sequences' free room and each node holds the larger of
    its two children, so the leftmost leaf with enough room is found from the root.
    """
    leaves = 1 << max(len(lengths) - 1, 1).bit_length()
    room = [capacity] * (2 * leaves)
    sequences, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequences.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence each lies in (``sequence_id``) and its ``offset`` there.

    Needs a column ``length`` of 1 to ``capacity``; all others are carried along, so pass
    what is small. Equal rows are separate pieces. No pieces give no sequences.
    """
    kept = pieces.schema.names

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_piece"], ascending=[False, True])
        sequences, offsets = first_fit(group["length"].tolist(), capacity)
        out = group[kept].copy()
        out["sequence_id"] = np.array(sequences, dtype=np.int64) + (int(group["_group"].iloc[0]) << 32)
        out["offset"] = np.array(offsets, dtype=np.int64)
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    stored = workspace.cut_lineage(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    groups = max(1, math.ceil(stored.count() / group_pieces))
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64("_piece"), F.lit(groups))).groupBy("_group")
    return dealt.applyInPandas(run, f"{schema}, sequence_id long, offset long")


def sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """``sequence_id, ids, pieces``: the training sequences themselves, packed as ``pack`` does.

    Takes the result of ``token_pieces``. ``ids`` are the token ids of a whole sequence, at most
    ``capacity`` and without padding; ``pieces`` says in order which ``length`` ids come from which
    ``doc_id`` and where in that document they ``start``.

    A piece of full length is a sequence as it is. Of the others only the lengths are packed. Their
    ids then go to their sequences in the order of their places, so a task puts one sequence after
    another together and never holds the ids of a group.
    """
    stored = workspace.written(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    columns = ["sequence_id", "offset", "doc_id", "start", "length", "ids"]
    schema = "sequence_id long, ids array<int>, pieces array<struct<doc_id: long, start: long, length: long>>"
    full, short = stored.where(F.col("length") == capacity), stored.where(F.col("length") < capacity)
    placed = pack(short.select("piece", "length"), capacity, group_pieces).drop("length")
    # Groups number their sequences from below.
    alone = full.withColumn("sequence_id", F.col("piece") + F.lit(1 << 62)).withColumn("offset", F.lit(0).cast("long"))
    together = short.join(placed, "piece").select(*columns).repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    return alone.select(*columns).mapInArrow(_sequences, schema).unionByName(
        together.mapInArrow(lambda parts: _sequences(batches.key_slices(batches.text_slices(parts, "ids"), 0)), schema)
    )


def _sequences(parts):
    """Whole sequences from batches in which each one's pieces stand together, in order."""
    for part in parts:
        if not part.num_rows:
            continue
        number = part.column(0).to_numpy()
        edges = np.append(np.flatnonzero(np.diff(number, prepend=number[0] - 1)), len(number))
        cuts = np.append(0, np.cumsum(part.column(4).to_numpy()))[edges]
        ids = np.frombuffer(b"".join(part.column(5).to_pylist()), dtype="<i4")
        places = pa.StructArray.from_arrays(part.columns[2:5], names=["doc_id", "start", "length"])
        yield pa.RecordBatch.from_arrays([
            pa.array(number[edges[:-1]]),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), places),
        ], names=["sequence_id", "ids", "pieces"])
