"""Reading article text lines ``doc_id,url,title,body`` into articles.

A line is an article when it has at least three commas and the text before the first comma is
ASCII digits only that fit a signed 64-bit integer. The body is everything after the third comma,
commas included, unchanged. For each (shard file, doc_id) the valid line with the smallest
``line_no`` is the article; later valid lines with that id are repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarrydex.sources.text_lines import file_or_folder_name, numbered_lines

ARTICLE_PATTERN = r"(?s)^([0-9]+),([^,]*),([^,]*),(.*)$"

ARTICLE_COLUMNS = ["shard_id", "doc_id", "url", "title", "body", "line_id"]


def parse_lines(article_lines: DataFrame) -> DataFrame:
    """Article lines with parsed fields; ``doc_id`` is null for a line that is not an article."""
    matched = F.regexp_like(F.col("line"), F.lit(ARTICLE_PATTERN))
    doc_id = F.when(matched, F.expr(f"try_cast(regexp_extract(line, '{ARTICLE_PATTERN}', 1) AS BIGINT)"))
    return article_lines.select(
        "line_id",
        "shard_id",
        "line_no",
        "line",
        doc_id.alias("doc_id"),
        F.regexp_extract("line", ARTICLE_PATTERN, 2).alias("url"),
        F.regexp_extract("line", ARTICLE_PATTERN, 3).alias("title"),
        F.regexp_extract("line", ARTICLE_PATTERN, 4).alias("body"),
    )


def lead_id(line: str = "line") -> Column:
    """The id a line would carry: its text before the first comma when that is digits (else null)."""
    lead = F.substring_index(F.col(line), ",", 1)
    return F.when(F.regexp_like(lead, F.lit("^[0-9]+$")), lead.try_cast("bigint"))


def lines_with_keys(article_lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The article lines that can hold one of ``keys`` (shard_id, doc_id): same shard, same lead id.

    Every line that could be the article of a key, or an earlier valid line of it, passes; so the
    articles of the result are exactly the articles of those keys. The test reads only the text
    before the first comma. The key side is usually small, and adaptive execution broadcasts it
    when its measured size allows, otherwise both sides are shuffled on the key.
    """
    wanted = keys.select("shard_id", F.col("doc_id").alias("_lead")).distinct()
    return (
        article_lines.withColumn("_lead", lead_id())
        .join(wanted, ["shard_id", "_lead"], "left_semi")
        .drop("_lead")
    )


def classify_lines(article_lines: DataFrame) -> DataFrame:
    """Every line with ``status``: 'article', 'repeat' (valid but later) or 'invalid', and a reason.

    The first valid line per (shard_id, doc_id) is found with a window over that key, which
    shuffles each line once; at most a few lines share a key, so no task gets a large group.
    """
    parsed = parse_lines(article_lines)
    valid = F.col("doc_id").isNotNull()
    order = Window.partitionBy("shard_id", "doc_id").orderBy("line_no", "line_id")
    ranked = parsed.withColumn("_n", F.when(valid, F.row_number().over(order)))
    status = F.when(~valid, F.lit("invalid")).when(F.col("_n") == 1, F.lit("article")).otherwise(F.lit("repeat"))
    reason = (
        F.when(F.trim("line") == "", F.lit("empty line"))
        .when(F.size(F.split("line", ",", -1)) < 4, F.lit("fewer than four fields"))
        .when(~valid, F.lit("id is not a plain 64-bit number"))
        .when(F.col("_n") > 1, F.lit("later repeat of an id in this shard file"))
    )
    return ranked.withColumn("status", status).withColumn("reason", reason).drop("_n")


def articles(article_lines: DataFrame) -> DataFrame:
    """One article per (shard_id, doc_id): shard_id, doc_id, url, title, body, line_id."""
    return classify_lines(article_lines).where(F.col("status") == "article").select(*ARTICLE_COLUMNS)


def quarantine(article_lines: DataFrame) -> DataFrame:
    """Lines that are not articles: invalid ones and later repeats of an id in the same file."""
    return classify_lines(article_lines).where(F.col("status") != "article").select(
        "line_id", "shard_id", "line_no", "line", (F.col("status") == "repeat").alias("repeat"), "reason"
    )


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of article shards as article lines.

    The lines of shard ``N`` stand in the file ``wiki<N>.csv``, or in a folder ``file=wiki<N>.csv`` as
    :func:`write_article_shards` writes it; other files are left out. ``line_no`` counts the lines of a shard in file
    order, and ``line_id`` is the shard's number followed by the line's, so it grows with (shard_id, line_no). Shard
    numbers that leave no room for the line's share the highest one, followed by the line's number in the whole folder.
    """

    def shard(file: Column) -> Column:
        name = file_or_folder_name(file, "file")
        return F.when(F.regexp_like(name, F.lit("^wiki[0-9]+[.]csv$")), F.regexp_extract(name, "[0-9]+", 0)).try_cast("bigint")

    lines = numbered_lines(spark, path, shard).withColumnRenamed("name", "shard_id")
    highest = F.lit(2**31 - 1).cast("long")
    number = F.when(F.col("shard_id") < highest, F.col("line_no")).otherwise(F.col("line_id"))
    line_id = F.least("shard_id", highest) * F.lit(2**32) + number
    return lines.select(line_id.alias("line_id"), "shard_id", "line_no", "line")


def write_article_shards(lines: DataFrame, path: str) -> None:
    """Write article lines (``shard_id``, ``line_no``, ``line``) as text, one file ``file=wiki<shard_id>.csv/part-*`` per shard."""
    name = F.concat(F.lit("wiki"), F.col("shard_id").cast("string"), F.lit(".csv"))
    filed = lines.select(name.alias("file"), "line_no", F.col("line").alias("value"))
    in_order = filed.repartition("file").sortWithinPartitions("file", "line_no")
    in_order.select("file", "value").write.mode("overwrite").partitionBy("file").text(path)


def truncate_body(articles_df: DataFrame) -> DataFrame:
    """Articles whose body ends before its first comma, as the original corpus reader cut it."""
    return articles_df.withColumn("body", F.substring_index("body", ",", 1))
