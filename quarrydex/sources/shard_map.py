"""The shard map: which article shard file holds which range of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def clean_shard_map(shard_starts: DataFrame) -> DataFrame:
    """One range per distinct start: shard_id, start_doc_id, end_doc_id (exclusive, null for the last).

    A start listed twice belongs to the larger shard_id. The map has one row per shard file, so
    it is small next to the corpus; the ``lead`` over all starts runs on that small table.
    """
    winners = shard_starts.groupBy("start_doc_id").agg(F.max("shard_id").alias("shard_id"))
    return winners.select(
        F.col("shard_id").cast("long").alias("shard_id"),
        F.col("start_doc_id").cast("long").alias("start_doc_id"),
        F.lead("start_doc_id").over(Window.orderBy("start_doc_id")).cast("long").alias("end_doc_id"),
    )


def read_shard_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``shard_id,start_doc_id`` CSV (CRLF endings allowed) as shard starts."""
    raw = spark.read.schema("shard_id string, start_doc_id string").csv(path)
    return raw.select(
        F.expr("try_cast(trim(shard_id) AS BIGINT)").alias("shard_id"),
        F.expr("try_cast(trim(start_doc_id) AS BIGINT)").alias("start_doc_id"),
    ).where(F.col("shard_id").isNotNull() & F.col("start_doc_id").isNotNull())


def stale_rows(shard_starts: DataFrame, article_lines: DataFrame) -> DataFrame:
    """Shard map rows that lose a repeated start or name a shard with no article file."""
    ranges = clean_shard_map(shard_starts).select(
        "start_doc_id", F.col("shard_id").alias("_win"))
    files = article_lines.select("shard_id").distinct().withColumn("has_file", F.lit(True))
    rows = (
        shard_starts.select("shard_id", "start_doc_id")
        .join(ranges, "start_doc_id", "left")
        .join(files, "shard_id", "left")
        .select(
            "shard_id",
            "start_doc_id",
            (F.col("_win") != F.col("shard_id")).alias("loses_start"),
            F.coalesce("has_file", F.lit(False)).alias("has_file"),
        )
    )
    return rows.where(F.col("loses_start") | ~F.col("has_file"))
