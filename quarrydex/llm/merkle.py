"""A Merkle manifest of a dataset: one root hash for all documents, and for each document a proof that it belongs.

A document's leaf is the SHA-256 of its fields. The leaves of a source, by ascending ``doc_id``, are the lowest nodes of
its tree: as long as there are several nodes, each run of :data:`FANOUT` neighbours (the last may be shorter) is
replaced by the hash of their hashes in hexadecimal. What remains is the source's subroot. The subroots, by source with
null first, form a tree in the same way, which ends in the root.

1. Leaves are numbered within their source and cut into aligned blocks of ``FANOUT ** BLOCK_LEVELS``. Each block works
   out its own part of the tree.
2. The blocks then exchange roots like a butterfly: in each round, up to :data:`FANOUT` neighbouring subtrees swap their
   roots, block by block, and every block hashes the parent for itself. So each ends up with all the upper
   hashes of its proofs and with the root, and nothing is sent back down. Blocks of a smaller subtree serve several
   blocks of a larger one, so a swap never gathers more than :data:`FANOUT` rows, however large a source is.

Rows that repeat a ``doc_id`` are leaves of their own, in the order of their hashes; so are rows without one, which come
first. A null field is hashed as ``-``, unlike an empty text. A table of one document has its leaf as root and
an empty proof; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrydex.operators.rank import number_rows
from quarrydex.session import checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT, BLOCK_LEVELS = 16, 3
PROOF = "array<struct<before:string,after:string>>"
_DIGEST = 64


def leaf(**replaced: Column) -> Column:
    """The hash of a document's :data:`FIELDS`; ``replaced`` gives other values for some of them."""

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(replaced.get(name, F.col(name))) for name in FIELDS)), 256)


def fold(leaf_hash: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to through a proof; it equals the manifest's root for an unchanged document."""
    start = F.col(leaf_hash) if isinstance(leaf_hash, str) else leaf_hash
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_siblings(proof: Column | str) -> Column:
    """All sibling hashes of a proof as one text, from leaf to root and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _tree(leaves: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of a block level by level, up to ``levels`` above the leaves or (null) to a single node."""
    tree = [leaves]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        below = tree[-1]
        runs = ("".join(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT))
        tree.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return tree


def _levels(size: int, block_levels: int) -> int | None:
    return None if size <= FANOUT**block_levels else block_levels


def _block_roots(leaves: DataFrame, block_levels: int) -> DataFrame:
    """The root of each block: ``_source``, ``_block``, ``_blocks`` (in its source) and ``_node``."""

    def root(block: pa.Table) -> pa.Table:
        first, size = block.slice(0, 1), block["_leaves"][0].as_py()
        own = block["leaf"].take(pa.array(np.argsort(block["_place"].to_numpy()))).to_pylist()
        node = _tree(own, _levels(size, block_levels))[-1]
        blocks = pa.array([-(-size // FANOUT**block_levels)])
        return pa.table([first["_source"], first["_block"], blocks, pa.array(node)], ["_source", "_block", "_blocks", "_node"])

    rows = leaves.select("_source", "_block", "_place", "_leaves", "leaf")
    return rows.groupBy("_source", "_block").applyInArrow(root, "_source string, _block bigint, _blocks bigint, _node string")


def _swap(blocks: DataFrame) -> DataFrame:
    """One round: neighbouring subtrees of each tree swap roots, and all their blocks move up to the parent.

    ``_tree`` and ``_nodes`` are a block's tree and how many nodes that has at this level, ``_at`` is the place of the
    block's subtree among them, ``_members`` how many blocks the subtree has and ``_number`` the block's number there.
    """
    run = ["_tree", "_run"]
    going = blocks.where("_nodes > 1").withColumn("_run", F.floor(F.col("_at") / FANOUT))
    widest = going.groupBy(*run).agg(F.max("_members").alias("_widest"))
    receivers = F.sequence("_number", F.col("_widest") - 1, "_members")
    sent = going.join(widest, run).select(*run, "_at", "_members", "_node", F.explode(receivers).alias("_number"))
    swapped = sent.groupBy(*run, "_number").agg(F.array_sort(F.collect_list(F.struct("_at", "_members", "_node"))).alias("_all"))
    met = going.join(swapped, [*run, "_number"]).select(
        "*",
        F.filter("_all", lambda other: other["_at"] < F.col("_at")).alias("_before"),
        F.filter("_all", lambda other: other["_at"] > F.col("_at")).alias("_after"),
    )

    def nodes(some: str) -> Column:
        return F.array_join(F.transform(some, lambda other: other["_node"]), "")

    def members(some: str) -> Column:
        return F.aggregate(some, F.lit(0).cast("bigint"), lambda total, other: total + other["_members"])

    step = F.struct(nodes("_before").alias("before"), nodes("_after").alias("after"))
    moved = {
        "_node": F.sha2(nodes("_all"), 256),
        "_proof": F.concat("_proof", F.array(step)),
        "_number": F.col("_number") + members("_before"),
        "_members": members("_all"),
        "_at": F.col("_run"),
        "_nodes": F.ceil(F.col("_nodes") / FANOUT),
    }
    done = blocks.where("_nodes = 1")
    return met.select(*(moved.get(c, F.col(c)).alias(c) for c in blocks.columns)).union(done).checkpoint()


def _exchange(blocks: DataFrame) -> DataFrame:
    """Rounds of swaps until every tree is down to one node."""
    most = blocks.agg(F.max("_nodes")).first()[0] or 1
    while most > 1:
        blocks, most = _swap(blocks), -(-most // FANOUT)
    return blocks


def _upper_proofs(roots: DataFrame) -> DataFrame:
    """For each block its ``subroot``, the ``root``, and the steps of a proof above the block (``_proof``)."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    blocks = roots.select(
        "*", F.col("_source").alias("_tree"), F.col("_block").alias("_at"), F.col("_blocks").alias("_nodes"),
        one.alias("_members"), none.alias("_number"), F.array().cast(PROOF).alias("_proof"),
    ).checkpoint()
    joined = _exchange(blocks).withColumn("subroot", F.col("_node"))
    sources = number_rows(roots.select("_source").distinct(), [F.col("_source").asc()], index_col="_at", size_col="_nodes")
    trees = joined.drop("_at", "_nodes").join(sources, "_source").withColumn("_tree", F.lit("")).checkpoint()
    return _exchange(trees).select("_source", "_block", "subroot", F.col("_node").alias("root"), "_proof")


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` (``doc_id``, ``source``, ``leaf`` and any others) with ``subroot``, ``root`` and ``proof``.

    A proof lists, from the leaf's run up to the root's, the joined hashes before and after the own node.
    """
    checkpoint_dir(leaves.sparkSession)
    keyed = leaves.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()]
    numbered = number_rows(keyed, order, ("_source",), index_col="_place", size_col="_leaves")
    numbered = numbered.withColumn("_block", F.floor(F.col("_place") / FANOUT**block_levels))
    upper = _upper_proofs(_block_roots(numbered, block_levels).checkpoint())
    columns = leaves.columns

    def complete(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.argsort(block["_place"].to_numpy())))
        tree = _tree(block["leaf"].to_pylist(), _levels(block["_leaves"][0].as_py(), block_levels))
        before, after, steps, place = [], [], [], np.arange(len(block))
        for nodes in tree[:-1]:
            steps.append(len(before) + place)
            for i in range(0, len(nodes), FANOUT):
                run = "".join(nodes[i : i + FANOUT])
                before += [run[:at] for at in range(0, len(run), _DIGEST)]
                after += [run[at:] for at in range(_DIGEST, len(run) + 1, _DIGEST)]
            place = place // FANOUT
        for step in above["_proof"][0].as_py():
            steps.append(np.full(len(block), len(before)))
            before.append(step["before"])
            after.append(step["after"])
        chosen = pa.array(np.stack(steps, axis=1).ravel() if steps else np.zeros(0, dtype=np.int64))
        sides = [pa.array(side, pa.string()).take(chosen) for side in (before, after)]
        ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(steps))
        proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
        roots = [pa.array([above[name][0].as_py()] * len(block), pa.string()) for name in ("subroot", "root")]
        return pa.table([*(block[c] for c in columns), *roots, proof], [*columns, "subroot", "root", "proof"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in leaves.dtypes) + f", subroot string, root string, proof {PROOF}"
    key = ["_source", "_block"]
    return numbered.groupBy(*key).cogroup(upper.groupBy(*key)).applyInArrow(complete, schema)
