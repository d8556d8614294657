"""Reports on the article corpus and its shard map: placement, repeats and shard sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrydex.functions.text import code_points
from quarrydex.operators.routing import route_ids
from quarrydex.sources import article_lines as A
from quarrydex.sources.shard_map import clean_shard_map


def shard_stats(article_lines: DataFrame, articles: DataFrame, shard_starts: DataFrame) -> DataFrame:
    """Per shard file: lines, articles, id range, body size, and its range in the shard map."""
    lines = article_lines.groupBy("shard_id").agg(F.count("*").alias("lines"))
    arts = articles.groupBy("shard_id").agg(
        F.count("*").alias("articles"),
        F.min("doc_id").alias("min_doc_id"),
        F.max("doc_id").alias("max_doc_id"),
        F.sum(code_points("body")).cast("long").alias("body_chars"),
    )
    ranges = clean_shard_map(shard_starts).groupBy("shard_id").agg(
        F.min("start_doc_id").alias("start_doc_id"), F.min_by("end_doc_id", "start_doc_id").alias("end_doc_id")
    )
    zero = F.lit(0).cast("long")
    return lines.join(arts, "shard_id", "left").join(ranges, "shard_id", "left").select(
        "shard_id",
        "lines",
        F.coalesce("articles", zero).alias("articles"),
        "min_doc_id",
        "max_doc_id",
        F.coalesce("body_chars", zero).alias("body_chars"),
        "start_doc_id",
        "end_doc_id",
    )


def misplaced_articles(articles: DataFrame, shard_starts: DataFrame) -> DataFrame:
    """Articles whose id routes to another shard (or to none) than the file they sit in."""
    routed = route_ids(
        articles.select("doc_id", F.col("shard_id").alias("file_shard_id"), "line_id"), shard_starts
    ).withColumnRenamed("shard_id", "routed_shard_id")
    return routed.where(
        F.col("routed_shard_id").isNull() | (F.col("routed_shard_id") != F.col("file_shard_id"))
    ).select("doc_id", "file_shard_id", "routed_shard_id", "line_id")


def repeated_article_ids(article_lines: DataFrame) -> DataFrame:
    """(shard, doc_id) with several valid lines: how many, the winning line_no, same body or not."""
    valid = A.parse_lines(article_lines).where(F.col("doc_id").isNotNull())
    grouped = valid.groupBy("shard_id", "doc_id").agg(
        F.count("*").cast("int").alias("n_lines"),
        F.min("line_no").alias("winner_line_no"),
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return grouped.where(F.col("n_lines") >= 2)


def dangling_hits(hits: DataFrame, articles: DataFrame, shard_starts: DataFrame) -> DataFrame:
    """Hits that cannot be shown, with their routed shard and whether another shard has the id."""
    routed = route_ids(hits.select("doc_id"), shard_starts)
    keys = articles.select("shard_id", "doc_id")
    missing = routed.join(keys, ["shard_id", "doc_id"], "left_anti")
    elsewhere = keys.select("doc_id", F.col("shard_id").alias("_other"))
    flagged = missing.join(elsewhere, "doc_id", "left").groupBy("doc_id", "shard_id").agg(
        F.max(
            F.col("_other").isNotNull() & (F.col("shard_id").isNull() | (F.col("_other") != F.col("shard_id")))
        ).alias("in_other_shard")
    )
    return flagged.select("doc_id", "shard_id", F.coalesce("in_other_shard", F.lit(False)).alias("in_other_shard"))
