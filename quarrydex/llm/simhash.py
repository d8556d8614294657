"""Near-duplicate groups of documents by SimHash, found through hierarchical indexes in Gray order.

A document's fingerprint has 64 bits: a bit is 1 if it is set in more than half of the XXH64 hashes (seed 42) of
the document's shingles, repeats included. A shingle is ``shingle_words`` words (A-Z lower-cased) joined by
spaces; a document with fewer words is one shingle, and one without words has fingerprint zero. Documents are
linked if their fingerprints differ in at most :data:`MAX_BITS` bits; groups are what links connect.

1. Only distinct fingerprints are indexed. Their bits are cut into six blocks. Four differing bits leave two blocks
   equal, so there is one index for each pair of blocks, with that pair's bits moved to the front.
2. Each index is sorted by Gray rank, the place of a fingerprint in the order in which neighbours differ in one bit.
   Fingerprints with equal front bits then stand together as one top node, and like ones stand close below it.
3. Top nodes are cut into runs of at most :data:`RUN` fingerprints. Over a run, every node keeps the bits that all
   fingerprints below it share and the node above does not. A search adds up the differences to these bits on its
   way down and leaves out whole nodes once they exceed the limit.
4. Runs of the same top node, which only crowded nodes have several of, are searched for each other's fingerprints
   if the bits they share allow a link.

A run returns one edge from each linked fingerprint to another one of its group, not all pairs. Rows without ``doc_id``
are in no group (their component is null). Rows that repeat a ``doc_id`` with different texts join their groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarrydex.llm.chunks import slices
from quarrydex.llm.near_duplicates import components
from quarrydex.session import checkpoint_dir

SHINGLE_WORDS, SEED, MAX_BITS = 4, 42, 4
BLOCKS = (11, 11, 11, 11, 10, 10)
RUN, FANOUT = 4096, 16
SEARCHED_AT_ONCE, COUNTED_AT_ONCE = 1 << 20, 1 << 16

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOWER = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))
FRONTS = list(combinations(range(len(BLOCKS)), 2))
# Bits of each front pair, and the place of every block, counted from the highest bit.
_FRONT_BITS = np.array([BLOCKS[a] + BLOCKS[b] for a, b in FRONTS], dtype=np.uint64)
_STARTS = np.cumsum((0, *BLOCKS))


def shingle_bits(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, given in UTF-8."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    firsts, lasts = np.append(0, ends[: len(words) - size]).tolist(), (ends[size - 1 :] - 1).tolist()
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(firsts), COUNTED_AT_ONCE):
        part = zip(firsts[at : at + COUNTED_AT_ONCE], lasts[at : at + COUNTED_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in part], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(firsts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                bits = [shingle_bits(t, shingle_words) for t in batch["text"][lo:hi].cast(pa.binary()).to_pylist()]
                values = pa.array(np.array(bits, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][lo:hi], values], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, bits bigint")


def _moved(bits: np.ndarray, order: list[int]) -> np.ndarray:
    """The fingerprints with their blocks in another order."""
    out = np.zeros_like(bits)
    for block in order:
        size = np.uint64(BLOCKS[block])
        out = (out << size) | ((bits >> np.uint64(64 - _STARTS[block + 1])) & ((np.uint64(1) << size) - np.uint64(1)))
    return out


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each number in Gray order, where neighbours differ in one bit; :func:`from_rank` undoes it."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def from_rank(rank: np.ndarray) -> np.ndarray:
    return rank ^ (rank >> np.uint64(1))


def index_entries(bits: DataFrame) -> DataFrame:
    """``front`` (which blocks lead) and ``rank``, one row for each fingerprint in every index."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)
            for number, front in enumerate(FRONTS):
                order = [*front, *(b for b in range(len(BLOCKS)) if b not in front)]
                ranks = pa.array(gray_rank(_moved(own, order)).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), number, np.int32)), ranks], ["front", "rank"])

    return bits.select("bits").mapInArrow(compute, "front int, rank bigint")


def original_bits(front: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """The fingerprints as they were before their index moved their blocks."""
    out = np.zeros_like(moved)
    for number in np.unique(front).tolist():
        at = front == number
        left = 64
        for block in (*FRONTS[number], *(b for b in range(len(BLOCKS)) if b not in FRONTS[number])):
            left -= BLOCKS[block]
            value = (moved[at] >> np.uint64(left)) & np.uint64((1 << BLOCKS[block]) - 1)
            out[at] |= value << np.uint64(64 - _STARTS[block + 1])
    return out


class GrayIndex:
    """A hierarchical index over fingerprints in Gray order, in which nodes never reach over a run's end.

    Level 0 holds the fingerprints, each further level a node for up to :data:`FANOUT` neighbours below. A node
    keeps a pattern and a mask of the bits that all below share but the node above does not.
    """

    def __init__(self, bits: np.ndarray, run: np.ndarray):
        self._bits = bits
        levels, masks, runs = [bits], [np.full(len(bits), _ALL)], [run]
        self._firsts: list[np.ndarray] = []
        while (runs[-1][1:] == runs[-1][:-1]).any():
            below, mask, own = levels[-1], masks[-1], runs[-1]
            start = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            place = np.arange(len(own)) - np.repeat(start, np.diff(np.append(start, len(own))))
            first = np.flatnonzero(place % FANOUT == 0)
            ones = np.bitwise_and.reduceat(below | ~mask, first)
            zeros = np.bitwise_or.reduceat(below & mask, first)
            shared = np.bitwise_and.reduceat(mask, first) & ~(ones ^ zeros)
            levels.append(below[first])
            masks.append(shared)
            runs.append(own[first])
            self._firsts.append(np.append(first, len(own)))
        self.patterns, self.shared, self.run_of_top = levels, masks, runs[-1]
        # What a node shares beyond the node above it.
        self._own = list(masks)
        for level, first in enumerate(self._firsts):
            self._own[level] = masks[level] & ~np.repeat(masks[level + 1], np.diff(first))

    def search(self, bits: np.ndarray, top: np.ndarray, after: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links of query fingerprints, each below one top node: places of queries and of fingerprints in the index.

        With ``after``, only fingerprints behind that place are looked for.
        """
        waiting = [(len(self._firsts), np.arange(len(bits)), top, np.zeros(len(bits), dtype=np.int64))]
        while waiting:
            level, query, node, apart = waiting.pop()
            if len(query) > SEARCHED_AT_ONCE // FANOUT and len(query) > 1:
                half = len(query) // 2
                waiting += [(level, query[:half], node[:half], apart[:half]), (level, query[half:], node[half:], apart[half:])]
                continue
            apart = apart + np.bitwise_count((bits[query] ^ self.patterns[level][node]) & self._own[level][node])
            near = apart <= MAX_BITS
            query, node, apart = query[near], node[near], apart[near]
            if level == 0:
                if len(query):
                    yield query, node
                continue
            first = self._firsts[level - 1]
            size = first[node + 1] - first[node]
            again = np.repeat(np.arange(len(node)), size)
            below = np.arange(len(again)) - np.repeat(np.cumsum(size) - size, size) + first[node][again]
            query, apart = query[again], apart[again]
            if after is not None:
                # The last fingerprint below each node must lie behind the query.
                last = below + 1
                for upper in reversed(self._firsts[: level - 1]):
                    last = upper[last]
                behind = last - 1 > after[query]
                query, below, apart = query[behind], below[behind], apart[behind]
            if len(query):
                waiting.append((level - 1, query, below, apart))


def _connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of linked places; ``label`` leads from each place to the lowest one of its group."""
    while True:
        low_a, low_b = label[a], label[b]
        apart = low_a != low_b
        if not apart.any():
            return
        a, b, low_a, low_b = a[apart], b[apart], low_a[apart], low_b[apart]
        np.minimum.at(label, np.maximum(low_a, low_b), np.minimum(low_a, low_b))
        while not np.array_equal(label, shorter := label[label]):
            label[:] = shorter


def _edges(front: np.ndarray, bits: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    linked = np.flatnonzero(label != np.arange(len(label)))
    front, ends = front[linked], (bits[linked], bits[label[linked]])
    return tuple(original_bits(front, end).view(np.int64) for end in ends)


EDGE_SCHEMA = "a bigint, b bigint, front int, top bigint, run long, shared bigint, pattern bigint, members binary"
_EDGE_ARROW = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("front", pa.int32()), ("top", pa.int64()), ("run", pa.int64())]
    + [("shared", pa.int64()), ("pattern", pa.int64()), ("members", pa.binary())]
)


def _edge_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _EDGE_ARROW],
        schema=_EDGE_ARROW,
    )


def _search_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges within the runs of one sorted partition, and the runs whose top node may go on elsewhere.

    These are the partition's first and last one, and all of a top node with more than :data:`RUN` fingerprints.
    """
    held_front, held_rank = np.zeros(0, np.int32), np.zeros(0, np.uint64)
    number, first_top, open_top = 0, True, None

    def finish(front: np.ndarray, rank: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal number, first_top, open_top
        bits = from_rank(rank)
        top = bits >> (np.uint64(64) - _FRONT_BITS[front])
        start = np.flatnonzero(np.append(True, (front[1:] != front[:-1]) | (top[1:] != top[:-1])))
        size = np.diff(np.append(start, len(bits)))
        place = np.arange(len(bits)) - np.repeat(start, size)
        cut = np.flatnonzero(place % RUN == 0)
        run_size = np.diff(np.append(cut, len(bits)))
        crowded = np.repeat(size, -(-size // RUN)) > RUN
        crowded[0] |= first_top or open_top == (int(front[0]), int(top[0]))
        crowded[-1] |= last
        first_top, open_top = False, (int(front[-1]), int(top[-1])) if crowded[-1] else None
        kept = np.repeat(run_size > 1, run_size)
        if kept.any():
            label = np.arange(kept.sum())
            own, run = bits[kept], np.repeat(np.arange(len(cut)), run_size)[kept]
            index = GrayIndex(own, run)
            tops = np.searchsorted(index.run_of_top, run)
            for query, found in index.search(own, tops, np.arange(len(own))):
                _connect(label, query, found)
            a, b = _edges(front[kept], own, label)
            if len(a):
                yield _edge_batch(a=a, b=b)
        for i in np.flatnonzero(crowded).tolist():
            part = bits[cut[i] : cut[i] + run_size[i]]
            shared = ~(np.bitwise_or.reduce(part) ^ np.bitwise_and.reduce(part))
            values = np.array([top[cut[i]], shared, part[0]], dtype=np.uint64).view(np.int64).tolist()
            yield _edge_batch(
                front=[int(front[cut[i]])], top=values[:1], run=[number], shared=values[1:2], pattern=values[2:],
                members=[part.astype("<u8").tobytes()],
            )
            number += 1

    for batch in batches:
        front = np.append(held_front, batch["front"].to_numpy(zero_copy_only=False))
        rank = np.append(held_rank, batch["rank"].to_numpy(zero_copy_only=False).view(np.uint64))
        if len(rank) < 4 * RUN:
            held_front, held_rank = front, rank
            continue
        # The last top node may go on in the next batch; a crowded one is handed on once it fills whole runs.
        top = from_rank(rank) >> (np.uint64(64) - _FRONT_BITS[front])
        change = np.flatnonzero((front[1:] != front[:-1]) | (top[1:] != top[:-1]))
        end = int(change[-1]) + 1 if len(change) else len(rank) // RUN * RUN
        yield from finish(front[:end], rank[:end], False)
        held_front, held_rank = front[end:], rank[end:]
    if len(held_rank):
        yield from finish(held_front, held_rank, True)


def _search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between two runs of one top node."""
    for batch in batches:
        for front, x, y in zip(*(batch[c].to_pylist() for c in ("front", "x_members", "y_members"))):
            x, y = np.frombuffer(x, "<u8").astype(np.uint64), np.frombuffer(y, "<u8").astype(np.uint64)
            index, label = GrayIndex(y, np.zeros(len(y), dtype=np.int64)), np.arange(len(x) + len(y))
            for query, found in index.search(x, np.zeros(len(x), dtype=np.int64)):
                _connect(label, query, found + len(x))
            a, b = _edges(np.full(len(label), front), np.append(x, y), label)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def links(bits: DataFrame) -> DataFrame:
    """``a`` and ``b``: links between distinct fingerprints ``bits`` that connect every group."""
    order = ["front", "rank"]
    entries = index_entries(bits).repartitionByRange(*order).sortWithinPartitions(*order)
    searched = entries.mapInArrow(_search_runs, EDGE_SCHEMA).withColumn("part", F.spark_partition_id()).checkpoint()
    runs = searched.where("members is not null").drop("a", "b")
    several = runs.groupBy("front", "top").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    narrow = runs.join(several, ["front", "top"]).drop("members")
    x, y = narrow.alias("x"), narrow.alias("y")
    shared = F.col("x.shared").bitwiseAND(F.col("y.shared"))
    apart = F.bit_count(F.col("x.pattern").bitwiseXOR(F.col("y.pattern")).bitwiseAND(shared))
    same_top = F.expr("x.front = y.front and x.top = y.top and (x.part, x.run) < (y.part, y.run)")
    pairs = x.join(y, same_top & (apart <= MAX_BITS)).selectExpr(
        "x.front", "x.part as x_part", "x.run as x_run", "y.part as y_part", "y.run as y_run"
    )
    for side in "xy":
        members = runs.selectExpr(f"part as {side}_part", f"run as {side}_run", f"members as {side}_members")
        pairs = pairs.join(members, [f"{side}_part", f"{side}_run"])
    between = pairs.select("front", "x_members", "y_members").mapInArrow(_search_pairs, "a bigint, b bigint")
    return searched.where("a is not null").select("a", "b").union(between).distinct()


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` (the smallest ``doc_id`` of the group) for every row."""
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    known = prints.where("doc_id is not null")
    classes = known.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    edges = links(classes)
    for end in "ab":
        ids = classes.select(F.col("bits").alias(end), F.col("id").alias(f"{end}_id"))
        edges = edges.join(ids, end)
    edges = edges.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    # A doc_id with several texts belongs to the groups of all of them.
    repeated = known.groupBy("doc_id").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    own = known.join(repeated.select("doc_id"), "doc_id").join(classes, "bits").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = components(edges.union(own))
    found = classes.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("_component"))
    return prints.join(found, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("_component")).alias("component_id")
    )
