"""Writers: typed tables, prefix-partitioned postings, text result files, and merges by key.

Writers replace what they own: a whole folder (``overwrite``), or with
``partitionOverwriteMode=dynamic`` only the partitions present in the new rows. Only
:func:`add_to_partitions` keeps the rows that are there. Spark's output
committer publishes files only when a job succeeds, so a rerun after a stop gives the same
tables and never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTINGS_SCHEMA = (
    "prefix string, segment int, term string, ordinal int, doc_freq int, doc_id bigint, "
    "first_pos int, positions array<int>"
)


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a folder brought together, so that it gets few files; adaptive execution splits large folders."""
    return df.hint("rebalance", *map(F.col, partition_by))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there."""
    if partition_by:
        _gathered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], gather: bool = True) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; keep the others.

    Without ``gather`` rows are written by the tasks that have them, which suits many rows for one partition.
    """
    (
        (_gathered(df, partition_by) if gather else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def add_to_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Add rows to a partitioned table, in files beside those it has; each task writes its own rows."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read prefix-partitioned postings back with the prefix kept as text (``00`` stays ``00``)."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def write_postings_by_prefix(postings: DataFrame, path: str) -> None:
    """Lay out postings partitioned by the term's prefix; one lookup then reads one partition.

    Rows are gathered by prefix before writing, so each prefix folder gets few files and a frequent prefix
    several tasks, and sorted by term within them so Parquet row-group statistics skip most of a folder.
    """
    laid_out = _gathered(postings, ["prefix"]).sortWithinPartitions("prefix", "term", "segment", "ordinal")
    laid_out.write.mode("overwrite").partitionBy("prefix").parquet(path)


def write_lines(lines: DataFrame, path: str, order_col: str | None = None, text_col: str = "line") -> None:
    """Write one text line per row. With ``order_col`` the part files, read in name order, list
    the lines in that order (a range-partitioned sort keeps partition order in file names)."""
    out = lines
    if order_col is not None:
        out = out.orderBy(order_col)
    out.select(F.col(text_col).alias("value")).write.mode("overwrite").text(path)


def write_text_by_prefix(lines: DataFrame, path: str) -> None:
    """Write index lines as one text folder per prefix (``prefix=<p>/part-*.txt``)."""
    lines.repartition("prefix").select("prefix", F.col("line").alias("value")).write.mode("overwrite").partitionBy(
        "prefix"
    ).text(path)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as (file, line_in_file, value), ordered as written."""
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        "value",
    )
    return raw.withColumn(
        "line_in_file", F.row_number().over(Window.partitionBy("file").orderBy("block", "mid"))
    ).drop("block", "mid")
