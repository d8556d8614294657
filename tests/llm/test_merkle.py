"""The dataset manifest against a tree built plainly; all documents are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarrydex.llm.merkle import fold, leaf, proof_siblings, prove
from tests.llm.rows import documents, odd_documents


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The last node left, and the siblings of each leaf on the way to it."""
    siblings, above = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        siblings = [s + "".join(n for i, n in enumerate(nodes) if i // 16 == a // 16 and i != a) for s, a in zip(siblings, above)]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        above = [a // 16 for a in above]
    return nodes[0], siblings


def plain_manifest(rows: list) -> dict[str, tuple[str, str, str]]:
    """Subroot, root and siblings by leaf."""
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r.doc_id is not None, r.doc_id or 0, plain_leaf(r)) for r in rows if r.source == source)
        leaves = [l for _, _, l in own]
        trees.append((leaves, *plain_tree(leaves)))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    return {l: (sub, root, s + u) for (leaves, sub, siblings), u in zip(trees, upper) for l, s in zip(leaves, siblings)}


def check(docs, block_levels: int) -> None:
    rows = prove(docs.withColumn("leaf", leaf()), block_levels)
    rows = rows.withColumn("siblings", proof_siblings("proof")).withColumn("folded", fold("leaf", "proof")).collect()
    expected = plain_manifest(docs.collect())
    assert len(rows) == docs.count()
    for row in rows:
        assert row.leaf == plain_leaf(row) and row.folded == row.root
        assert (row.subroot, row.root, row.siblings) == expected[row.leaf]


@pytest.mark.parametrize("sizes", [[1], [5], [16, 1], [17, 300, 16, 1, 4097, 40], [3] * 18 + [40]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    # Blocks of 16 leaves, so that the larger trees take several rounds.
    sources = [None if i == 0 else f"s{i}é" for i, n in enumerate(sizes) for _ in range(n)]
    check(documents(spark, [f"text {i}" for i in range(len(sources))], sources), 1)


def test_block_size_changes_nothing(spark):
    docs = documents(spark, [f"text {i}" for i in range(700)], ["a"] * 600 + ["b"] * 100)
    check(docs, 2)
    check(docs, 3)


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    check(docs.where("text is null or length(text) < 1000"), 3)
    assert prove(docs.limit(0).withColumn("leaf", leaf())).collect() == []


def test_a_changed_document_leads_to_another_root(spark):
    docs = documents(spark, ["One", "two", "three"]).withColumn("leaf", leaf()).withColumn("later", leaf(text=F.lower("text")))
    rows = {r.doc_id: r for r in prove(docs).withColumn("folded", fold("later", "proof")).collect()}
    assert [rows[i].folded == rows[i].root for i in range(3)] == [False, True, True]
