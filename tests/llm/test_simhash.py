"""SimHash groups against fingerprints and links worked out plainly; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quarrydex.llm.near_duplicates import components
from quarrydex.llm.simhash import FRONTS, from_rank, gray_rank, links, original_bits, similar_documents
from tests.llm.rows import documents, odd_documents


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\v", " ").split(" ")
    words = [w for part in words for w in part.split()]
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: list[int]) -> list[int]:
    """The first place that each fingerprint is linked with, directly or through others."""
    values = np.array(bits, dtype=np.uint64)
    group = np.arange(len(bits))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 4) for v in values]
    while True:
        lower = np.array([group[n].min() for n in near])
        if np.array_equal(lower, group):
            return group.tolist()
        group = lower


def test_groups_equal_all_pairs(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["Été", "UP"]
    texts = [None, "", " \n", "one", "One", "two words", "a b c d"]
    for _ in range(60):
        text = draw.choices(words, k=draw.choice([3, 8, 100, 400]))
        for _ in range(draw.randrange(1, 5)):
            texts.append(draw.choice([" ", "\n ", "\v"]).join(text))
            text = list(text)
            text[draw.randrange(len(text))] = "changed"
    expected = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: r for r in similar_documents(documents(spark, texts)).collect()}
    assert [found[i].bits % 2**64 for i in range(len(texts))] == expected
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(expected)
    assert len(set(plain_groups(expected))) < len(set(expected))


@pytest.mark.parametrize("free_bits", [13, 22, 64])
def test_links_connect_crowded_nodes(spark, free_bits):
    # Fingerprints that all agree but in some bits crowd into a few top nodes, over several runs and partitions.
    draw = np.random.default_rng(free_bits)
    places = draw.permutation(64)[:free_bits].astype(np.uint64)
    bits = np.full(6000, 0x123456789ABCDEF0, dtype=np.uint64)
    for place in places:
        bits ^= draw.integers(0, 2, len(bits), dtype=np.uint64) << place
    bits = np.unique(bits)
    ids = {b: i for i, b in enumerate(bits.view(np.int64).tolist())}
    edges = links(spark.createDataFrame([(b,) for b in ids], "bits bigint")).collect()
    rows = components(spark.createDataFrame([(ids[r.a], ids[r.b]) for r in edges], "a bigint, b bigint")).collect()
    found = {r.id: r.component for r in rows}
    assert [found.get(i, i) for i in range(len(bits))] == plain_groups(bits.tolist())


def test_gray_order_and_moved_blocks_can_be_undone():
    bits = np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64)
    assert np.array_equal(from_rank(gray_rank(bits)), bits)
    in_order = from_rank(np.arange(1000, dtype=np.uint64))
    assert set(np.bitwise_count(in_order[1:] ^ in_order[:-1]).tolist()) == {1}
    from quarrydex.llm.simhash import BLOCKS, _moved

    for number, front in enumerate(FRONTS):
        moved = _moved(bits, [*front, *(b for b in range(len(BLOCKS)) if b not in front)])
        assert np.array_equal(original_bits(np.full(1000, number), moved), bits)


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    found = similar_documents(docs).collect()
    assert len(found) == docs.count()
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[None] is None and groups[8] == 1 and groups[2] == groups[3] == groups[4] == 2
    assert similar_documents(docs.limit(0)).collect() == []
