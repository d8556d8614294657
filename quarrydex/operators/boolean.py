"""Hit-set algebra and Boolean expression trees.

A hit set has one row per ``doc_id`` with ``score`` and ``first_pos``. ``and`` keeps documents in
every input, ``or`` documents in any, ``not`` the left documents absent on the right. Scores add
and the smallest first position wins; ``not`` leaves the left values as they are. Because
scores add, ``a or a`` is not ``a``: expressions are never simplified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIT_COLUMNS = ["doc_id", "score", "first_pos"]


def merge_hits(*hit_sets: DataFrame) -> DataFrame:
    """Union of hit sets by document: scores add, smallest first position wins.

    Stacking then one hash aggregation (partial, then final) merges any number of inputs with
    one shuffle.
    """
    stacked = reduce(DataFrame.unionByName, [h.select(*HIT_COLUMNS) for h in hit_sets])
    return stacked.groupBy("doc_id").agg(
        F.sum("score").alias("score"), F.min("first_pos").cast("int").alias("first_pos")
    )


def hits_or(a: DataFrame, b: DataFrame) -> DataFrame:
    """Documents in either set; where both match, scores add and the smaller position wins."""
    return merge_hits(a, b)


def hits_and(a: DataFrame, b: DataFrame) -> DataFrame:
    """Documents in both sets, with summed scores and the smaller first position."""
    left = a.select("doc_id", F.col("score").alias("_sa"), F.col("first_pos").alias("_pa"))
    right = b.select("doc_id", F.col("score").alias("_sb"), F.col("first_pos").alias("_pb"))
    return left.join(right, "doc_id", "inner").select(
        "doc_id", (F.col("_sa") + F.col("_sb")).alias("score"), F.least("_pa", "_pb").alias("first_pos")
    )


def hits_and_many(*hit_sets: DataFrame) -> DataFrame:
    """Documents present in every input, in one aggregation instead of a chain of joins.

    Each input is tagged with its place; a document survives when it appears under every tag.
    Scores are summed left to right in argument order, so a repeated input counts each time.
    """
    if len(hit_sets) == 1:
        return hit_sets[0].select(*HIT_COLUMNS)
    tagged = reduce(
        DataFrame.unionByName,
        [h.select(*HIT_COLUMNS, F.lit(i).alias("_arg")) for i, h in enumerate(hit_sets)],
    )
    grouped = tagged.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("_arg", "score"))).alias("_s"),
        F.min("first_pos").cast("int").alias("first_pos"),
        F.count_distinct("_arg").alias("_n"),
    )
    ordered_sum = F.aggregate(F.transform("_s", lambda x: x["score"]), F.lit(0.0), lambda acc, s: acc + s)
    return grouped.where(F.col("_n") == len(hit_sets)).select("doc_id", ordered_sum.alias("score"), "first_pos")


def hits_not(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose document is absent from ``b``, unchanged."""
    return a.select(*HIT_COLUMNS).join(b.select("doc_id"), "doc_id", "left_anti")


# Expression trees ------------------------------------------------------------------------------


@dataclass(frozen=True)
class Term:
    """A leaf: the hit set of one term, matched exactly and case-sensitively."""

    term: str


@dataclass(frozen=True)
class And:
    """Documents in every operand (any arity)."""

    operands: tuple

    def __init__(self, *operands: "Expr") -> None:
        object.__setattr__(self, "operands", tuple(_leaf(o) for o in operands))


@dataclass(frozen=True)
class Or:
    """Documents in any operand (any arity)."""

    operands: tuple

    def __init__(self, *operands: "Expr") -> None:
        object.__setattr__(self, "operands", tuple(_leaf(o) for o in operands))


@dataclass(frozen=True)
class Not:
    """Documents of ``left`` absent from ``right``."""

    left: "Expr"
    right: "Expr"

    def __init__(self, left: "Expr", right: "Expr") -> None:
        object.__setattr__(self, "left", _leaf(left))
        object.__setattr__(self, "right", _leaf(right))


Expr = Union[Term, And, Or, Not, str]


def _leaf(e: Expr) -> Expr:
    return Term(e) if isinstance(e, str) else e


def evaluate(expr: Expr, leaf_hits: Callable[[str], DataFrame]) -> DataFrame:
    """Build the lazy hit-set plan of an expression tree; ``leaf_hits`` gives a term's hit set."""
    expr = _leaf(expr)
    if isinstance(expr, Term):
        return leaf_hits(expr.term)
    if isinstance(expr, And):
        parts = [evaluate(o, leaf_hits) for o in expr.operands]
        return parts[0] if len(parts) == 1 else (hits_and(*parts) if len(parts) == 2 else hits_and_many(*parts))
    if isinstance(expr, Or):
        parts = [evaluate(o, leaf_hits) for o in expr.operands]
        return parts[0] if len(parts) == 1 else merge_hits(*parts)
    if isinstance(expr, Not):
        return hits_not(evaluate(expr.left, leaf_hits), evaluate(expr.right, leaf_hits))
    raise TypeError(f"not an expression: {expr!r}")


def evaluate_scored(expr: Expr, scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Hit set of an expression tree from scored postings (term, doc_id, score, first_pos) in one pass.

    With ``keys``, such as the index segment, each combination of their values has a hit set of its own.

    One aggregation by ``doc_id`` gives every document, per distinct leaf term, its summed score,
    smallest first position and whether the term lists it; the tree is then folded over those
    columns row by row. The postings are read once and shuffled once whatever the tree's shape,
    instead of once per leaf followed by a join per operator. Scores of an operator's operands are
    added left to right, so repeated leaves count each time.
    """
    expr = _leaf(expr)
    terms = list(dict.fromkeys(leaves(expr)))
    index = {t: i for i, t in enumerate(terms)}
    aggs = []
    for i, t in enumerate(terms):
        is_t = F.col("term") == F.lit(t)
        aggs += [
            F.count_if(is_t).alias(f"_n{i}"),
            F.sum(F.when(is_t, F.col("score"))).alias(f"_s{i}"),
            F.min(F.when(is_t, F.col("first_pos"))).alias(f"_f{i}"),
        ]
    per_doc = scored.where(F.col("term").isin(*terms)).groupBy(*keys, "doc_id").agg(*aggs)
    present, score, first = _fold(expr, index)
    return per_doc.where(present).select(*keys, "doc_id", score.alias("score"), first.cast("int").alias("first_pos"))


def _fold(expr: Expr, index: dict[str, int]) -> tuple[Column, Column, Column]:
    """(present, score, first_pos) columns of a node; score and first_pos only hold where present."""
    if isinstance(expr, Term):
        i = index[expr.term]
        return F.col(f"_n{i}") > 0, F.col(f"_s{i}"), F.col(f"_f{i}")
    if isinstance(expr, Not):
        p_left, s_left, f_left = _fold(expr.left, index)
        p_right, _, _ = _fold(expr.right, index)
        return p_left & ~p_right, s_left, f_left
    parts = [_fold(o, index) for o in expr.operands]
    if len(parts) == 1:
        return parts[0]
    if isinstance(expr, And):
        return (
            reduce(lambda a, b: a & b, [p for p, _, _ in parts]),
            reduce(lambda a, b: a + b, [s for _, s, _ in parts]),
            F.least(*[f for _, _, f in parts]),
        )
    if isinstance(expr, Or):
        return (
            reduce(lambda a, b: a | b, [p for p, _, _ in parts]),
            reduce(lambda a, b: a + b, [F.when(p, s).otherwise(F.lit(0.0)) for p, s, _ in parts]),
            F.least(*[F.when(p, f) for p, _, f in parts]),
        )
    raise TypeError(f"not an expression: {expr!r}")


def leaves(expr: Expr) -> list[str]:
    """Terms of an expression tree, left to right, repeats kept."""
    expr = _leaf(expr)
    if isinstance(expr, Term):
        return [expr.term]
    if isinstance(expr, Not):
        return leaves(expr.left) + leaves(expr.right)
    return [t for o in expr.operands for t in leaves(o)]
