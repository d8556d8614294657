"""Near-duplicate groups of documents by MinHash, verified on their full shingle sets.

A document's set holds its distinct runs of ``shingle_words`` words (A-Z lower-cased); one with fewer
words has its whole word sequence as the only element, one without words has an empty set and is
like nothing. Two documents are linked if intersection / union reaches ``threshold``; groups are what
links connect.

1. Sketch: one hash for each shingle puts it in one of the bins of the document's sketch, which keeps the
   smallest; empty bins borrow from filled ones along a fixed random path (optimal densification).
2. Documents with equal sets form a class; only one document of each class goes on.
3. Buckets: bands of bins are hashed; classes with an equal band share a bucket. A bucket of any size gives
   star-shaped candidate pairs: each member with a few centres, never all pairs.
4. The pairs' sets are compared in full.
5. Groups are found by repeatedly pointing every class at the smallest id around it.
6. Buckets that still span several groups may hide links between members that are far from every centre. For their
   members all missing links are found through rare shingles: put in one order for all documents, the first
   ``n - threshold * n + 1`` of the ``n`` shingles of two linked documents always share one. Shingles of one group come
   first in that order and those that most documents share last, so passages that unlike documents have in common
   bring no pairs. The order rests on a table of fixed size, in which shingles share places; this changes the work, not
   the result. Texts that share a rare shingle are first compared with about :data:`CENTRES` of them, which joins most
   copies of one original. Where larger buckets still span several groups, all pairs across groups are compared whose
   sets are long enough behind the shared shingle to be linked.

Large buckets are aggregated before they are shuffled, and joins on hot buckets or classes are ordinary
joins that adaptive execution splits. Rows without ``doc_id`` are in no group (their component is null).
Rows that repeat a ``doc_id`` count as one document; if their texts differ, their groups are joined and one
of the texts stands for all when sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrydex.llm.chunks import mix, slices, word_hashes
from quarrydex.session import checkpoint_dir

BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
SHINGLE_WORDS, THRESHOLD = 5, 80
SKETCH_BYTES = 2 << 20
BROADCAST_IDS = 1_000_000
PLACES, CENTRES = 1 << 18, 16

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_rng = np.random.default_rng(9)
# Row i: the order in which bin i looks for a filled bin.
_PATHS = np.stack([_rng.permutation(BINS) for _ in range(BINS)])
_BAND_SALT = _rng.integers(1, 1 << 62, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text of a slice, ascending, and the offset of each text."""
    words, at = word_hashes(texts)
    count = np.diff(at)
    short = np.flatnonzero((count > 0) & (count < size))
    shingles = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        shingles = shingles * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(shingles)]
    shingles = mix(shingles)
    texts_with = np.flatnonzero(count >= size)
    sets = [np.zeros(0, dtype=np.uint64)] * len(count)
    for i in texts_with.tolist():
        own = shingles[at[i] : at[i + 1] - size + 1]
        own.sort()
        sets[i] = own
    for i in short.tolist():
        whole = np.uint64(count[i])
        for w in words[at[i] : at[i + 1]]:
            whole = mix(np.array([whole]) * np.uint64(0xD6E8FEB86659FD93) + w)[0]
        sets[i] = np.array([whole])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    flat = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    starts = np.cumsum(sizes) - sizes
    new = np.ones(len(flat), dtype=bool)
    new[1:] = flat[1:] != flat[:-1]
    new[starts[sizes > 0]] = True
    return flat[new], np.append(0, np.cumsum(new))[np.append(starts, len(flat))]


def bands_of(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of band hashes for each non-empty set; rows of empty sets mean nothing."""
    n = len(at) - 1
    row = np.repeat(np.arange(n), np.diff(at))
    bins = ((sets >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    least = np.full(n * BINS, _EMPTY)
    np.minimum.at(least, row * BINS + bins.astype(np.int64), mix(sets + np.uint64(1)))
    least = least.reshape(n, BINS)
    empty = least == _EMPTY
    open_rows = np.flatnonzero(empty.any(axis=1) & ~empty.all(axis=1))
    filled, source, wanted = least[open_rows], least[open_rows], empty[open_rows]
    filled = filled.copy()
    for step in range(BINS):
        if not wanted.any():
            break
        r, b = np.nonzero(wanted)
        found = source[r, _PATHS[b, step]]
        filled[r, b] = found
        wanted[r, b] = found == _EMPTY
    least[open_rows] = filled
    salted = mix(least * _BAND_SALT)
    return mix(salted.reshape(n, BANDS, ROWS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.view(np.int64).ravel()))


def sketch(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class_key`` (equal for equal sets, null for empty ones) and ``bands``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], SKETCH_BYTES):
                sets, at = shingle_sets(batch["text"][lo:hi], shingle_words)
                size = np.diff(at)
                sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (sets, mix(sets ^ np.uint64(0x5851F42D4C957F2D)))]
                keys = np.stack([s[at[1:]] - s[at[:-1]] for s in sums], axis=1).astype("<u8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][lo:hi],
                        pa.array(size),
                        pa.array([keys[16 * i : 16 * i + 16] if n else None for i, n in enumerate(size)], pa.binary()),
                        _lists(bands_of(sets, at)),
                    ],
                    ["doc_id", "n_shingles", "class_key", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        compute, "doc_id bigint, n_shingles bigint, class_key binary, bands array<bigint>"
    )


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``n`` (its members) for buckets of several members; ``classes`` has ``id`` and ``bands``."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes, "bucket")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of ids that share a bucket, star-shaped; ``shared`` is from :func:`shared_buckets`.

    The centres of a bucket are the member that meets the most others over all its buckets, which is the
    original where copies were edited independently, the smallest id, and the smallest id by a hash that
    differs between buckets, so that members meet through different centres in different bands.
    """
    reach = shared.groupBy("id").agg(F.sum("n").alias("reach"))
    shared = shared.join(reach, "id")
    centres = shared.groupBy("bucket").agg(
        F.max(F.struct("reach", (-F.col("id")).alias("id"))).alias("widest"),
        F.min("id").alias("first"),
        F.min(F.struct(F.xxhash64("id", "bucket").alias("draw"), "id")).alias("drawn"),
    )
    stars = centres.select("bucket", F.array(-F.col("widest.id"), "first", "drawn.id").alias("centres"))
    pairs = shared.join(stars, "bucket").select("id", F.explode(F.array_distinct("centres")).alias("centre"))
    return (
        pairs.where("id != centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
        .distinct()
    )


def _small(ids: DataFrame) -> DataFrame:
    """Checkpointed ids, marked for broadcast if they are few, so that the texts they are joined with stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def links(docs: DataFrame, pairs: DataFrame, shingle_words: int, threshold: int) -> DataFrame:
    """The ``pairs`` whose full sets reach ``threshold`` percent of intersection over union."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], SKETCH_BYTES):
                flat, at = shingle_sets(batch["text"][lo:hi], shingle_words)
                data = flat.astype("<u8").tobytes()
                own = [data[8 * a : 8 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][lo:hi], pa.array(own, pa.binary())], ["id", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = (np.frombuffer(s.as_buffer(), dtype="<u8") for s in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= threshold * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    wanted = docs.select("doc_id", "text").join(_small(ids), "doc_id", "left_semi")
    found = wanted.mapInArrow(sets, "id bigint, own binary").groupBy("id").agg(F.min("own").alias("own")).checkpoint()
    left = found.select(F.col("id").alias("a"), F.col("own").alias("set_a"))
    right = found.select(F.col("id").alias("b"), F.col("own").alias("set_b"))
    # Sets whose sizes are too far apart can't reach the threshold.
    size_a, size_b = F.length("set_a"), F.length("set_b")
    close = 100 * F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b)
    return pairs.join(left, "a").join(right, "b").where(close).mapInArrow(compare, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``edges`` (``a``, ``b``).

    Alternates two steps on the edge table until it stays as it is: point the larger neighbours of every
    id at its smallest neighbour, then the smaller ones. Paths halve, and no task holds a whole group.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(down, "b").select("low", F.explode(F.array("a", "b")).alias("b")).where("low < b")
        edges = small.select(F.col("low").alias("a"), "b").distinct().checkpoint()
    return edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))


def shared_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """For each place of a shingle (its lowest bits), how many of the ``texts`` have one that several groups share."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], SKETCH_BYTES):
                flat, at = shingle_sets(batch["text"][lo:hi], shingle_words)
                own = np.repeat(batch["own"][lo:hi].to_numpy(zero_copy_only=False), np.diff(at))
                yield pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), pa.array(own)], ["shingle", "own"])

    found = texts.mapInArrow(shingles, "shingle bigint, own bigint").groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("own").alias("low"), F.max("own").alias("high")
    )
    place = F.col("shingle").bitwiseAND(F.lit(PLACES - 1)).cast("int")
    counts = found.where("low < high").groupBy(place.alias("place")).agg(F.max("n").alias("n")).toArrow()
    table = np.zeros(PLACES, dtype=np.int64)
    table[counts["place"].to_numpy()] = counts["n"].to_numpy()
    return np.minimum(table, 2**32 - 1).astype(np.uint32)


def rare_shingles(texts: DataFrame, shingle_words: int, threshold: int) -> DataFrame:
    """``shingle``, ``id``, ``own``, ``n`` (the size of its set) and ``left`` (how many of the set come no earlier in the
    order): as many rare shingles as two linked texts need to meet.

    ``texts`` has ``doc_id``, ``text`` and ``own``, the group found so far.
    """
    shared = shared_shingles(texts, shingle_words)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], SKETCH_BYTES):
                flat, at = shingle_sets(batch["text"][lo:hi], shingle_words)
                size = np.diff(at)
                row = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((flat, shared[(flat & np.uint64(PLACES - 1)).astype(np.int64)], row))
                needed = size + threshold * size // -100 + 1
                place = np.arange(len(flat)) - at[row]
                first = place < needed[row]
                chosen, left = order[first], (size[row] - place)[first]
                ids, own = (batch[c][lo:hi].take(pa.array(row[chosen])) for c in ("doc_id", "own"))
                columns = [pa.array(flat[chosen].view(np.int64)), ids, own, pa.array(size[row[chosen]]), pa.array(left)]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "id", "own", "n", "left"])

    return texts.mapInArrow(rarest, "shingle bigint, id bigint, own bigint, n bigint, left bigint")


def join_split_groups(docs: DataFrame, shared: DataFrame, groups: DataFrame, shingle_words: int, threshold: int) -> DataFrame:
    """``groups`` (``id``, ``component``) joined by all links between members of buckets that span several groups."""

    def split(rows: DataFrame, key: str) -> DataFrame:
        spans = rows.groupBy(key).agg(F.count("*").alias("members"), F.min("own").alias("low"), F.max("own").alias("high"))
        return rows.join(spans.where("low < high").drop("low", "high"), key)

    grouped = shared.select("bucket", "id").join(groups, "id", "left").withColumn("own", F.coalesce("component", "id"))
    members = split(grouped, "bucket").select(F.col("id").alias("doc_id"), "own").distinct().checkpoint()
    if members.isEmpty():
        return groups
    texts = docs.select("doc_id", "text").join(_small(members), "doc_id")
    # The draws are even over 64 bits, so about this share of a bucket's members become centres.
    is_centre = F.xxhash64("id", "shingle") / 2.0**64 + 0.5 <= CENTRES / F.col("members")
    rare = split(rare_shingles(texts, shingle_words, threshold).checkpoint(), "shingle").withColumn("centre", is_centre).checkpoint()
    x, y = rare.where("centre").alias("x"), rare.alias("y")
    close = 100 * F.least("x.n", "y.n") >= threshold * F.greatest("x.n", "y.n")

    def joined(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct().checkpoint()
        found = links(docs, pairs, shingle_words, threshold).checkpoint()
        return groups if found.isEmpty() else components(found.union(groups.select("component", "id"))).checkpoint()

    groups = joined(x.join(y, F.expr("x.shingle = y.shingle and x.own != y.own and (not y.centre or x.id < y.id)") & close), groups)
    large = rare.where(F.col("members") > CENTRES).select("shingle", "id", "n", "left").join(groups, "id", "left")
    rest = split(large.withColumn("own", F.coalesce("component", "id")).drop("component"), "shingle").checkpoint()
    if rest.isEmpty():
        return groups
    # All that two texts share comes no earlier than the first shingle they share, so enough must be left there.
    enough = (100 + threshold) * F.least("x.left", "y.left") >= threshold * (F.col("x.n") + F.col("y.n"))
    x, y = rest.alias("x"), rest.alias("y")
    return joined(x.join(y, F.expr("x.shingle = y.shingle and x.own != y.own and x.id < y.id") & enough), groups)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) for every row."""
    checkpoint_dir(docs.sparkSession)
    sketches = sketch(docs, shingle_words).checkpoint()
    classes = (
        sketches.where("class_key is not null and doc_id is not null")
        .groupBy("class_key")
        .agg(F.min("doc_id").alias("id"))
        .checkpoint()
    )
    first = sketches.join(classes.withColumnRenamed("id", "doc_id"), ["class_key", "doc_id"], "left_semi")
    first = first.withColumnRenamed("doc_id", "id")
    shared = shared_buckets(first).checkpoint()
    pairs = candidate_pairs(shared).checkpoint()
    groups = components(links(docs, pairs, shingle_words, threshold)).checkpoint()
    groups = join_split_groups(docs, shared, groups, shingle_words, threshold).checkpoint()
    found = classes.join(groups, "id", "left").select("class_key", F.coalesce("component", "id").alias("component_id"))
    return sketches.drop("bands").join(found, "class_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, with their own columns.

    Of rows that repeat a ``doc_id`` the one whose text has the smallest hash stays; rows without ``doc_id`` all stay.
    Texts are not shuffled as long as the ids that change something are few enough to broadcast.
    """
    ids = near_duplicates(docs, shingle_words, threshold).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")
    )
    changes = ids.where("component_id != doc_id or rows > 1").select(
        F.col("doc_id").alias("_id"), (F.col("component_id") == F.col("doc_id")).alias("_repeated")
    ).checkpoint()
    if changes.count() <= BROADCAST_IDS:
        changes = F.broadcast(changes)
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    marked = rows.join(changes, F.col("doc_id") == F.col("_id"), "left")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    once = marked.where("_repeated").withColumn("_n", first).where("_n = 1")
    return marked.where("_repeated is null").select("_row.*").unionByName(once.select("_row.*"))
