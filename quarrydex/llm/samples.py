"""Held-out folds, and training samples of bounded size for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from; false without a doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, rows_per_label: int, seed: int = 7) -> DataFrame:
    """About ``rows_per_label`` rows of each non-null ``label``, or all where there are fewer.

    A row is kept by a hash of its ``doc_id``, so reruns keep the same rows and no sort is needed.
    Only the row count of each label reaches the driver. ``weight`` is the number of rows that a
    kept row stands for.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn("weight", F.lit(1.0))
    share = F.create_map(*(x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, rows_per_label / n)))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share[F.col(label)]).withColumn("weight", 1 / share[F.col(label)])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """``text``, ``label`` and ``weight`` of a bounded sample of the labelled documents outside the held-out fold.

    The sampled labels are at most a few thousand rows, so they are broadcast and no text is shuffled.
    """
    train = labels.where(~held_out()).groupBy("doc_id").agg(F.max(label).cast("bigint").alias("label"))
    chosen = sample_by_label(train, "label", rows_per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "weight")
