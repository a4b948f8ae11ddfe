"""Groups of documents whose word shingles largely agree (an exact Jaccard join).

Two documents link when the distinct shingles they share are at least ``LEAST_PERCENT`` of
all that either has. Documents with equal sets are one class, handled once.

Candidates come from prefixes. Every set is put in one common order, rare shingles first; if
two sets of sizes x and y link, the first ``x - ceil(0.75 x) + m`` of the one and the same of
the other share at least ``m`` shingles. Each document picks its own ``m`` by estimated cost:
a longer prefix means more shingles to look up but demands more matches before a pair is
compared in full. Two documents must share the smaller of their two numbers.

1. Shingles with a hash in the lower ``COUNTED`` part are counted over all documents; they are
   enough to fill most prefixes. The most frequent ones are kept in an array of fixed size that
   only serves to order shingles: any order gives the same groups, a good one few candidates.
2. Prefixes in that order are listed by shingle; those in one class only are dropped.
3. Every remaining class has a home, the most shared of its shingles. It also visits the
   larger homes of classes it shares a shingle with, so any two candidates meet at a home.
4. All that meet at a home are compared in blocks of a bounded size, dealt out before the sets
   are attached, so that no home's sets ever lie in one task. Sets travel with 48 bits of each
   shingle's hash. A task returns which classes belong together, not the pairs. Where many sets
   link to one of them, a pivot, they are not compared with each other.

So a large group of near copies is never expanded into all its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import batches
from cardflow.llm.near_vectors import smallest_reachable
from cardflow.llm.words import mix, shingle_sets
from cardflow.operators import graph

SHINGLE_WORDS = 5
LEAST_PERCENT = 75

# Size of the array of frequent shingles, and how many are entered at most.
ORDER_CELLS = 1 << 24
ORDER_SHINGLES = 1 << 21
# Part of the hashes whose shingles are counted. A prefix takes a quarter of a document's.
COUNTED = 0.35
# Hashes that a task packs or counts at once.
PACKED_SHINGLES = 1 << 20
# Matches that a document demands at least and at most.
LEAST_MATCHES = 4
MOST_MATCHES = 12
# Shingles and classes of one home that a task holds at most of each of its two blocks.
BLOCK_SHINGLES = 1 << 21
BLOCK_CLASSES = 4_000
# Classes that are compared at once within a task, on either side.
TILE_CLASSES = 1_000
# Sets that hold a shingle from which on they are counted by a matrix product.
_MANY = 24
# Ids that are sent to every task rather than joined, when there are no more.
BROADCAST_IDS = 2_000_000

_SETS = pa.schema([("doc_id", pa.int64()), ("class", pa.int64()), ("n_shingles", pa.int64())])
_TALLIED = pa.schema([("cell", pa.int32()), ("times", pa.int64())])
_LISTED = pa.schema([("shingle", pa.int64()), ("class", pa.int64())])
_ORDERED = pa.schema([
    ("class", pa.int64()), ("matches", pa.int64()), ("shingles", pa.binary()),
])


_COUNTED_BELOW = np.uint64(int(COUNTED * 2**64))
# The bits of a hash that are sent between tasks.
_SENT = np.uint64((1 << 48) - 1)


def _needed(size: int) -> int:
    """Shingles a set of this size must share with any set it links to."""
    return -(-size * LEAST_PERCENT // 100)


def _class_key(shingles: np.ndarray) -> int:
    """A number that equal sets share: an order-free hash of the set and its size."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _sets(parts, width: int):
    """Slices of ids and texts with the shingle set of every text."""
    for part in batches.text_slices(parts):
        shingles, first = shingle_sets(part.column(1), width)
        yield part.column(0), [shingles[a:b] for a, b in zip(first, first[1:])]


def to_bytes(shingles: np.ndarray) -> bytes:
    """The lower 48 bits of every shingle, in order."""
    return np.ascontiguousarray(shingles).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """The shingles that ``to_bytes`` wrote."""
    wide = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def in_order(shingles: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int, int]:
    """A set with rare shingles first, the matches it demands, and the length of its prefix."""
    level = levels[(shingles % np.uint64(len(levels))).astype(np.int64)]
    # Shingles that were not counted come after the rare ones and before the frequent ones.
    level = np.where(shingles < _COUNTED_BELOW, level, 1)
    order = np.argsort(level, kind="stable")
    size, needed = len(shingles), _needed(len(shingles))
    base = size - needed
    demanded = np.arange(min(LEAST_MATCHES, needed), min(MOST_MATCHES, needed) + 1)
    others = np.cumsum(np.exp2(level[order[:base + demanded[-1]]].astype(np.float64)) - 1)
    # Looking up a longer prefix against comparing the documents that match so often.
    found = others[base + demanded - 1]
    matches = int(demanded[np.argmin(found + size * found / demanded)])
    return shingles[order], matches, base + matches


def _fewest_matches(size: Column) -> Column:
    """What any set that could link to one of this size demands at least."""
    smallest = F.ceil(size * LEAST_PERCENT / 100)
    return F.least(F.lit(LEAST_MATCHES), F.ceil(smallest * LEAST_PERCENT / 100))


def similar_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the size of each set, the smallest id links lead to.

    A text with fewer than ``width`` words has one shingle, all its words. One without words,
    or null, has none and links with nothing. Rows that repeat an id share a group. Rows with a
    null id take the group of an equal text and link nothing else. Other columns are not used.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def measure(parts):
        for ids, sets in _sets(parts, width):
            yield batches.rows(_SETS, ids, [_class_key(s) for s in sets], [len(s) for s in sets])

    measured = workspace.cut_lineage(source.mapInArrow(measure, "doc_id long, class long, n_shingles long"))
    classes = measured.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"),
        _fewest_matches(F.max("n_shingles")).alias("fewest"),
    )
    levels = _frequent(source, width)

    def list_prefixes(parts):
        for sets in _new_sets(parts, width):
            found = []
            for key, shingles in sets:
                ordered, _, length = in_order(shingles, levels)
                found.append((np.full(length, key, dtype=np.int64), ordered[:length] & _SENT))
            keys, shingles = map(np.concatenate, zip(*found))
            yield batches.rows(_LISTED, shingles.view(np.int64), keys)

    listed = source.mapInArrow(list_prefixes, "shingle long, class long")
    same = Window.partitionBy("shingle")
    shared = workspace.cut_lineage(
        listed.select(
            "*", F.min("class").over(same).alias("low"), F.max("class").over(same).alias("high"),
            F.count("*").over(same).alias("holders"),
        )
        .where("low != high").select("shingle", "class", "holders").distinct()
    )
    joined = _joined(source, shared, classes, levels, width)
    named = classes.join(joined, "class", "left").withColumn("group_id", F.coalesce("group_id", "class"))
    smallest = named.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    result = named.join(smallest, "group_id").select("class", "component_id")
    return (
        measured.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
        .join(result, "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _new_sets(parts, width: int):
    """Slices of classes and their sets, each class once in a task as far as memory allows."""
    seen: set[int] = set()
    for _, sets in _sets(parts, width):
        found = []
        for shingles in sets:
            key = _class_key(shingles)
            if len(shingles) and key not in seen:
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(key)
                found.append((key, shingles))
        if found:
            yield found


def _frequent(source: DataFrame, width: int) -> np.ndarray:
    """An array of fixed size: 0 for rare shingles, more for the frequent ones among the counted.

    Of a hash, 24 bits name its cell and travel, and 12 bits its group; a clash only misplaces a shingle.
    """

    def packed(parts):
        waiting, held = [], 0
        for sets in _new_sets(parts, width):
            counted = [s[s < _COUNTED_BELOW] for _, s in sets]
            waiting += counted
            held += sum(map(len, counted))
            if held >= PACKED_SHINGLES:
                yield _by_group(np.concatenate(waiting))
                waiting, held = [], 0
        if held:
            yield _by_group(np.concatenate(waiting))

    counts = (
        source.mapInArrow(packed, "part int, cells binary")
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(_tallied, "cell int, times long")
    )
    top = counts.orderBy(F.desc("times")).limit(ORDER_SHINGLES).toArrow()
    levels = np.zeros(ORDER_CELLS, dtype=np.uint8)
    np.maximum.at(levels, top["cell"].to_numpy(), 1 + np.log2(top["times"].to_numpy()).astype(np.uint8))
    return levels


def _by_group(shingles: np.ndarray) -> pa.RecordBatch:
    """One row for each group of hashes, with three bytes for each hash."""
    values = np.sort(shingles & np.uint64((1 << 36) - 1))
    part = (values >> np.uint64(24)).astype(np.int32)
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    cells = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3])
    ends = (np.append(begin, len(values)) * 3).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(cells)])
    return pa.RecordBatch.from_arrays([pa.array(part[begin]), packed], names=["part", "cells"])


def _tallied(parts):
    """The cells that occur more than once in a group, and how often; rows come group by group."""
    last, waiting, held = None, [], 0
    cells, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def added() -> tuple[np.ndarray, np.ndarray]:
        wide = np.zeros((held // 3, 4), dtype=np.uint8)
        wide[:, :3] = np.frombuffer(b"".join(waiting), dtype=np.uint8).reshape(-1, 3)
        new, counts = np.unique(wide.view("<u4").ravel().astype(np.int64), return_counts=True)
        found, place = np.unique(np.concatenate([cells, new]), return_inverse=True)
        return found, np.bincount(place, np.concatenate([times, counts])).astype(np.int64)

    def repeated() -> pa.RecordBatch:
        found, counts = added()
        return batches.rows(_TALLIED, found[counts > 1], counts[counts > 1])

    for batch in parts:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if part != last and last is not None:
                yield repeated()
                waiting, held, cells, times = [], 0, cells[:0], times[:0]
            last = part
            waiting.append(packed.as_py())
            held += len(waiting[-1])
            if held >= 3 * PACKED_SHINGLES:
                cells, times = added()
                waiting, held = [], 0
    if last is not None:
        yield repeated()


def _joined(source: DataFrame, shared: DataFrame, classes: DataFrame, levels: np.ndarray, width: int) -> DataFrame:
    """``class, group_id`` of the classes that link with another one."""
    own = Window.partitionBy("class")
    # Every class's home is its own most shared shingle.
    at = workspace.cut_lineage(
        shared.select(
            "*", F.count("*").over(own).alias("met"), F.max(F.struct("holders", "shingle")).over(own).alias("home")
        )
        .join(classes.select("class", "fewest"), "class").where("met >= fewest")
        .select("shingle", "class", "fewest", "home")
    )
    homes = at.select("class", "home").distinct()
    wanted = homes.join(classes, "class").select(F.col("first_id").alias("doc_id")).where("doc_id is not null")
    if homes.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def order(parts):
        for sets in _new_sets(parts, width):
            rows = [(key, *in_order(s, levels)[:2]) for key, s in sets]
            keys, ordered, matches = zip(*rows)
            yield batches.rows(_ORDERED, keys, matches, [to_bytes(s) for s in ordered])

    sets = source.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        order, "class long, matches long, shingles binary"
    )
    visits = workspace.cut_lineage(_visits(at, homes).join(classes.select("class", "size"), "class"))
    blocks = workspace.cut_lineage(_blocks(visits))
    if blocks.count() <= BROADCAST_IDS:
        # Sets then go straight to their blocks.
        blocks = F.broadcast(blocks)
    near = workspace.cut_lineage(_compare(sets.join(blocks, "class")))
    return graph.connected_groups(near, "class", "near").select("class", "group_id")


def _visits(at: DataFrame, homes: DataFrame) -> DataFrame:
    """``home, class``: where each class is compared.

    Of two classes that share enough shingles, the one of the lesser home visits the other's.
    """
    same = Window.partitionBy("shingle")
    several = workspace.cut_lineage(
        at.select("*", F.max("home").over(same).alias("greatest"), F.min("home").over(same).alias("least"))
        .where("greatest != least")
    )
    guests = several.where("home < greatest").select("shingle", "class", "fewest", F.col("home").alias("own"))
    return (
        guests.join(several.select("shingle", "home").distinct(), "shingle").where("home > own")
        .groupBy("home", "class", "fewest").agg(F.count("*").alias("met")).where("met >= fewest")
        .select("home", "class")
        .unionByName(homes.select("home", "class"))
    )


def _blocks(visits: DataFrame) -> DataFrame:
    """``home, low, high, own, class``: the pairs of blocks of its home that each class is part of."""
    blocks = visits.groupBy("home").agg(
        F.greatest(
            F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_CLASSES)
        ).alias("blocks")
    )
    return (
        visits.join(blocks, "home").withColumn("own", F.pmod("class", F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "home", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "own", "class",
        )
    )


def _compare(placed: DataFrame) -> DataFrame:
    """``class, near``: the smallest class that links lead to within two blocks of one home."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # Ids that repeat may bring a class from several tasks.
        group = group.drop_duplicates("class").sort_values("class")
        keys = group["class"].to_numpy()
        left = np.flatnonzero(group["own"] == group["low"])
        right = np.flatnonzero(group["own"] == group["high"])
        i, j = linked_in_tiles(group["shingles"].tolist(), group["matches"].to_numpy(), left, right)
        found = smallest_reachable(len(keys), i, j)
        some = np.unique(np.concatenate([i, j]))
        return pd.DataFrame({"class": keys[some], "near": keys[found[some]]})

    return placed.groupBy("home", "low", "high").applyInPandas(compare, "class long, near long")


def around_pivots(sets: list[bytes], sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For every set the pivot among ``places`` that it links to, itself for a pivot, -1 for most.

    Sets that link to one pivot belong together whether or not they link to each other, so a large
    group of near copies needs one comparison a set. Pivots are taken from the sizes in the middle
    as long as each finds many sets.
    """
    pivot = np.full(len(sets), -1, dtype=np.int64)
    left = places[np.argsort(sizes[places], kind="stable")]
    while len(left) > TILE_CLASSES:
        middle = int(left[len(left) // 2])
        own = np.sort(from_bytes(sets[middle]))
        near = []
        for at in range(0, len(left), TILE_CLASSES):
            some = left[at:at + TILE_CLASSES]
            values = from_bytes(b"".join([sets[p] for p in some]))
            begin = np.cumsum(sizes[some]) - sizes[some]
            common = np.add.reduceat(own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values, begin, dtype=np.int64)
            near.append(some[common * 100 >= (sizes[some] + len(own) - common) * LEAST_PERCENT])
        near = np.concatenate(near)
        pivot[near] = middle
        left = left[pivot[left] < 0]
        if len(near) < TILE_CLASSES // 2:
            break
    return pivot


def linked_in_tiles(
    sets: list[bytes], matches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that connect whatever links between left and right sets connect.

    Sets around one pivot stand together and are not compared with each other. Otherwise sets are
    taken by size, so that most tiles whose sizes are too far apart are passed over.
    """
    sizes = np.array([len(s) // 6 for s in sets], dtype=np.int64)
    pivot = around_pivots(sets, sizes, np.union1d(left, right))

    def tiles(places: np.ndarray) -> list[np.ndarray]:
        places = places[np.lexsort((sizes[places], pivot[places]))]
        cuts = np.flatnonzero(np.diff(pivot[places])) + 1
        return [part[at:at + TILE_CLASSES] for part in np.split(places, cuts) for at in range(0, len(part), TILE_CLASSES)]

    same = np.array_equal(left, right)
    found = np.flatnonzero(pivot >= 0)
    ends = [found], [pivot[found]]
    for n, a in enumerate(tiles(left)):
        for b in tiles(right)[n if same else 0:]:
            if pivot[a[0]] == pivot[b[0]] >= 0:
                continue
            if sizes[a[-1]] < _needed(int(sizes[b[0]])) or sizes[b[-1]] < _needed(int(sizes[a[0]])):
                continue
            places = np.union1d(a, b)
            i, j = linked_sets(
                [from_bytes(sets[p]) for p in places], sizes[places], matches[places],
                np.searchsorted(places, a), np.searchsorted(places, b),
            )
            some = np.unique(np.concatenate([i, j]))
            ends[0].append(places[some])
            ends[1].append(places[smallest_reachable(len(places), i, j)[some]])
    return np.concatenate(ends[0]), np.concatenate(ends[1])


def shared_counts(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """How many values every two of ``count`` sets share; ``owner`` has the set of each value.

    Values of many sets are counted by a matrix product, those of few by listing their pairs.
    """
    order = np.argsort(values, kind="stable")
    held, owner = values[order], owner[order]
    begin = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    holders = np.diff(np.append(begin, len(held)))
    shared = np.zeros(count * count, dtype=np.int64)
    for size in np.unique(holders[holders > 1]).tolist():
        if size >= _MANY:
            continue
        starts, step = begin[holders == size], max(1, (1 << 20) // size**2)
        for at in range(0, len(starts), step):
            sets = owner[starts[at:at + step, None] + np.arange(size)]
            pairs, times = np.unique(sets[:, :, None] * count + sets[:, None, :], return_counts=True)
            shared[pairs] += times
    shared = shared.reshape(count, count).astype(np.float32)
    many = np.flatnonzero(holders >= _MANY)
    for at in range(0, len(many), 4096):
        some = many[at:at + 4096]
        column = np.repeat(np.arange(len(some)), holders[some])
        place = np.arange(len(column)) - np.repeat(np.cumsum(holders[some]) - holders[some], holders[some])
        table = np.zeros((count, len(some)), dtype=np.float32)
        table[owner[begin[some][column] + place], column] = 1
        shared += table @ table.T
    return shared


def linked_sets(
    shingles: list[np.ndarray], sizes: np.ndarray, matches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a left and a right set that link, as two arrays of their places."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values = np.concatenate(shingles)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    needed = -(-sizes * LEAST_PERCENT // 100)
    early = place < (sizes - needed + matches)[owner]
    met = shared_counts(owner[early], values[early], len(sizes))[left][:, right]
    candidates = met >= np.minimum(matches[left][:, None], matches[right])
    candidates &= left[:, None] != right
    if not candidates.any():
        return left[:0], right[:0]
    common = shared_counts(owner, values, len(sizes))[left][:, right]
    union = sizes[left][:, None] + sizes[right] - common
    i, j = np.nonzero(candidates & (common * 100 >= union * LEAST_PERCENT))
    return left[i], right[j]
