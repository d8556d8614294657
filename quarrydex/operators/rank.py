"""Ranking and row numbering that never pull a whole group into one task.

A plain ``row_number`` over a window sends every row of a partition key to one task, so a term
listed in most documents, or an unbounded result list, would be numbered by a single core.
:func:`number_rows` instead sorts with a range-partitioned shuffle, which splits even one huge
group across many partitions, numbers rows inside each sorted partition with
``monotonically_increasing_id``, and turns that into a global index by adding the row counts of
all earlier partitions. For grouped numbering it subtracts the global index at which each group
starts, found from a (partition, group) summary that has at most one row per group and
partition. The sorted frame is checkpointed to the shared checkpoint folder, so every pass sees
the same partitions even after an executor is lost.

Hits are ranked by score rounded to 6 decimals, descending, then doc_id ascending; sums of three
or more terms depend on the order of addition in their last bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarrydex.session import checkpoint_dir

SCORE_DECIMALS = 6

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in 33 bits


def rank_order(score: str = "score", doc_id: str = "doc_id") -> list[Column]:
    """The ranking order: rounded score descending, then document id ascending."""
    return [F.round(score, SCORE_DECIMALS).desc(), F.col(doc_id).asc()]


def number_rows(
    df: DataFrame,
    order: list[Column],
    groups: tuple[str, ...] = (),
    index_col: str = "row_index",
    size_col: str | None = None,
) -> DataFrame:
    """Add a 0-based ``index_col`` in ``order`` within each group (or overall), and optionally
    ``size_col`` = rows of the group. Ties in ``order`` must be broken by the caller."""
    checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc() for g in groups] + list(order)
    tagged = df.orderBy(*keys).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_rid", _ROW_BITS)
    local = F.col("_rid") - F.shiftleft(part, _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per partition of the sort: bounded by the shuffle partition count.
    indexed = (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("_g", F.col("_off") + local)
        .drop("_off")
    )
    if not groups:
        out = indexed.withColumn(index_col, F.col("_g"))
        if size_col:
            out = out.withColumn(size_col, F.lit(tagged.count()))
        return out.drop("_part", "_g", "_rid")
    per_part = indexed.groupBy("_part", *groups).agg(F.min("_g").alias("_pmin"), F.count("*").alias("_pn"))
    starts = per_part.groupBy(*groups).agg(F.min("_pmin").alias("_start"), F.sum("_pn").alias("_size"))
    bounds = per_part.join(starts, list(groups)).select("_part", *groups, "_start", "_size")
    out = indexed.join(bounds, ["_part", *groups]).withColumn(index_col, F.col("_g") - F.col("_start"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size"))
    return out.drop("_part", "_g", "_rid", "_start", "_size")


def rank_hits(hits: DataFrame) -> DataFrame:
    """All hits with a dense 1-based ``rank`` (int) in ranking order, no limit."""
    numbered = number_rows(hits, rank_order(), index_col="_idx")
    return numbered.withColumn("rank", (F.col("_idx") + 1).cast("int")).drop("_idx")


def top_k(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits with ranks 1..k; a bounded sort (``TakeOrderedAndProject``) picks them."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = hits.orderBy(*rank_order()).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))


def rank_within(hits: DataFrame, group: str, k: int | None = None, limit_col: str | None = None) -> DataFrame:
    """Rank hits within each ``group`` value; keep ranks up to ``k`` and up to ``limit_col`` if set.

    With a constant ``k`` Spark limits each group before the shuffle (window group limit), so a
    popular group never moves more than ``k`` rows per map task. Without any limit the grouped
    numbering of :func:`number_rows` is used, which splits large groups.
    """
    if k is None and limit_col is None:
        ranked = number_rows(hits, rank_order(), (group,), index_col="_idx")
        return ranked.withColumn("rank", (F.col("_idx") + 1).cast("int")).drop("_idx")
    w = Window.partitionBy(group).orderBy(*rank_order())
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    if limit_col is not None:
        ranked = ranked.where(F.col(limit_col).isNull() | (F.col("rank") <= F.col(limit_col)))
    return ranked
