"""Routing document ids to article shards, and fetching the articles of a hit set.

Routing is a backward as-of join: a document belongs to the range with the greatest start not
above its id. Rather than compare every id with every range, ranges are cut into fixed-width id
buckets and the join is an equi-join on the bucket plus the range test. With the bucket width
set to the average range width, the cut ranges number about twice the shard count, each id meets
only the few ranges of its bucket, and the join never compares all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrydex.sources.shard_map import clean_shard_map

# Broadcast the bucketed ranges only when there are at most this many (a few MB); beyond it the
# join shuffles both sides on the bucket.
BROADCAST_RANGE_ROWS = 2_000_000


def bucket_ranges(shard_map: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Cut cleaned ranges into id buckets: (bucket, shard_id, start_doc_id, end_doc_id).

    Returns the bucketed ranges, the bucket width, the last bucket and a bound on the number
    of bucketed rows (ranges plus buckets spanned). The last, unbounded range sits only in the
    last bucket; ids above it are clamped into that bucket. The figures come from one small
    aggregate over the map.
    """
    stats = shard_map.agg(
        F.min("start_doc_id").alias("lo"), F.max("start_doc_id").alias("hi"), F.count("*").alias("n")
    ).first()
    if stats is None or stats["n"] == 0:
        empty = shard_map.select(
            F.lit(0).cast("long").alias("bucket"), "shard_id", "start_doc_id", "end_doc_id"
        ).limit(0)
        return empty, 1, 0, 0
    width = max(1, -(-(int(stats["hi"]) - int(stats["lo"]) + 1) // int(stats["n"])))
    last_bucket = _div(int(stats["hi"]), width)
    first = _bucket(F.col("start_doc_id"), width)
    last = F.when(
        F.col("end_doc_id").isNull(), first
    ).otherwise(_bucket(F.col("end_doc_id") - F.lit(1), width))
    bucketed = shard_map.select(
        F.explode(F.sequence(first, last)).alias("bucket"), "shard_id", "start_doc_id", "end_doc_id"
    )
    span_buckets = last_bucket - _div(int(stats["lo"]), width) + 1
    return bucketed, width, last_bucket, int(stats["n"]) + span_buckets


def _bucket(doc_id: Column, width: int) -> Column:
    """The id's bucket, by whole-number division: a double can't hold large ids exactly."""
    return F.call_function("div", doc_id, F.lit(width).cast("long"))


def _div(a: int, b: int) -> int:
    """Division that rounds toward zero, as in :func:`_bucket`."""
    return a // b if a >= 0 else -(-a // b)


def route_ids(ids: DataFrame, shard_starts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard_id`` to every row of ``ids``: the routed shard, null below the first start."""
    shard_map = clean_shard_map(shard_starts)
    bucketed, width, last_bucket, n_rows = bucket_ranges(shard_map)
    ranges = bucketed.select(
        F.col("bucket").alias("_bucket"),
        F.col("shard_id").alias("_shard"),
        F.col("start_doc_id").alias("_start"),
        F.col("end_doc_id").alias("_end"),
    )
    if n_rows <= BROADCAST_RANGE_ROWS:
        ranges = F.broadcast(ranges)
    key = F.least(_bucket(F.col(id_col).cast("long"), width), F.lit(last_bucket).cast("long"))
    probe = ids.withColumn("_probe", key)
    cond = (
        (probe["_probe"] == ranges["_bucket"])
        & (probe[id_col] >= ranges["_start"])
        & (ranges["_end"].isNull() | (probe[id_col] < ranges["_end"]))
    )
    return probe.join(ranges, cond, "left").drop("_probe", "_bucket", "_start", "_end").withColumnRenamed(
        "_shard", "shard_id"
    )


def route_to_shard(doc_ids: DataFrame, shard_starts: DataFrame) -> DataFrame:
    """Distinct document ids with their shard: doc_id, shard_id (null below every start)."""
    return route_ids(doc_ids.select("doc_id").distinct(), shard_starts).select("doc_id", "shard_id")


def fetch_articles(hits: DataFrame, articles: DataFrame, shard_starts: DataFrame) -> DataFrame:
    """Each hit with the article found in its routed shard under the same id.

    Hits below the first start or missing from their shard give no row. Articles are joined on
    (shard_id, doc_id); with articles stored partitioned by shard, a small hit side lets dynamic
    partition pruning skip the shards no hit routes to.
    """
    routed = route_ids(hits, shard_starts).where(F.col("shard_id").isNotNull())
    return routed.join(
        articles.select("shard_id", "doc_id", "url", "title", "body"), ["shard_id", "doc_id"], "inner"
    )
