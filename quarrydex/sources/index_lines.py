"""Reading index text lines into posting-list records.

A line is one JSON object ``{"term": [{"doc_id": [pos, ...]}, ...], ...}``. It is valid when it is
an object whose every value is an array of JSON objects; each key is a term kept exactly as
written. For each (segment, term) the valid line with the smallest ``line_id`` wins. Entries
inside a winning list are checked later, one by one, so a bad entry never hides a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrydex.functions.text import prefix_of
from quarrydex.sources.text_lines import file_or_folder_name, numbered_lines

# Fast path: a line of arrays of entry objects whose values are position lists. Positions that
# are numbers come back as their text, so one parse decodes a whole well-formed line.
TYPED_SCHEMA = "array<map<string, array<map<string, array<string>>>>>"
# Fallback for lines the fast path rejects: entries keep their values with their JSON types, so a bad
# entry (say, positions that are not a list) does not make the whole line unreadable.
RAW_SCHEMA = "array<map<string, array<map<string, variant>>>>"
ENTRIES_TYPE = "array<map<string, array<string>>>"

LINE_COLUMNS = ["line_id", "segment", "prefix", "line_no", "line"]


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that may arrive in fewer partitions than cores before heavy per-row work.

    Large inputs arrive in many splits and pass through unchanged; a small table stored as one
    Parquet row group would otherwise be parsed by one task. The size comes from the plan's
    statistics, so no job runs.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return df.repartition(cores) if size < cores * split else df


def _has_null(m: Column) -> Column:
    return F.exists(F.map_values(m), lambda v: v.isNull() | F.exists(v, lambda e: e.isNull()))


def _raw_to_typed(raw: Column) -> Column:
    def positions(_doc_id: Column, value: Column) -> Column:
        return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<string>"))

    return F.transform_values(raw, lambda _k, arr: F.transform(arr, lambda e: F.transform_values(e, positions)))


def classify_lines(index_lines: DataFrame) -> DataFrame:
    """Index lines with ``terms`` (the decoded object, null if bad) and ``reason`` (null if good).

    The line is read as the only element of a JSON array, so text after the object makes it unreadable.
    The JSON is decoded inside a one-row ``inline`` generator. Filters on its result cannot be
    copied below a generator, so each line is decoded once even when later filters test the
    result several times.
    """
    listed, strict = F.concat(F.lit("["), "line", F.lit("]")), {"allowSingleQuotes": "false"}
    typed = F.from_json(listed, TYPED_SCHEMA, strict)
    again = typed.isNull() | _has_null(F.get(typed, F.lit(0)))
    decoded = F.inline(
        F.array(F.struct(typed.alias("_t"), F.when(again, F.from_json(listed, RAW_SCHEMA, strict)).alias("_r")))
    )
    trimmed = F.btrim(F.col("line"), F.lit(" \t\r\n"))
    first_t, first_r = F.get("_t", F.lit(0)), F.get("_r", F.lit(0))
    typed_ok = first_t.isNotNull() & ~_has_null(first_t)
    reason = (
        F.when(trimmed == "", F.lit("empty line"))
        .when(~trimmed.startswith("{"), F.lit("not a JSON object"))
        .when(~trimmed.endswith("}"), F.lit("unreadable JSON"))
        .when(F.coalesce(F.size("_t"), F.lit(0)) > 1, F.lit("more than one JSON object"))
        .when(typed_ok, F.lit(None).cast("string"))
        .when(first_r.isNull(), F.lit("unreadable JSON or values not arrays of objects"))
        .when(F.size("_r") > 1, F.lit("more than one JSON object"))
        .when(_has_null(first_r), F.lit("a value is not an array of objects"))
    )
    terms = F.when(typed_ok, first_t).otherwise(_raw_to_typed(first_r))
    return (
        spread(index_lines.select(*LINE_COLUMNS))
        .select(*LINE_COLUMNS, decoded)
        .withColumn("reason", reason)
        .withColumn("terms", F.when(F.col("reason").isNull(), terms).cast(f"map<string, {ENTRIES_TYPE}>"))
        .drop("_t", "_r")
    )


def quarantine(index_lines: DataFrame) -> DataFrame:
    """The lines that cannot be read as posting-list records, with a short reason."""
    return classify_lines(index_lines).where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def term_records(index_lines: DataFrame) -> DataFrame:
    """Every (line, term) of the valid lines: segment, prefix, term, line_id, line_no, entries."""
    good = classify_lines(index_lines).where(F.col("reason").isNull())
    return good.select(
        "segment", "prefix", "line_id", "line_no", F.explode("terms").alias("term", "entries")
    )


def winning_records(index_lines: DataFrame) -> DataFrame:
    """One record per (segment, term): the valid line with the smallest line_id holding the key.

    Columns: segment, prefix (of the winning line), term, line_id, doc_freq (entries, bad ones
    included) and entries (raw entry maps). Grouping uses a partial aggregation, so only one
    candidate per key and map task crosses the shuffle.
    """
    recs = term_records(index_lines)
    best = recs.groupBy("segment", "term").agg(
        F.min_by(F.struct("line_id", "prefix", "entries"), "line_id").alias("w")
    )
    return best.select(
        "segment",
        F.col("w.prefix").alias("prefix"),
        "term",
        F.col("w.line_id").alias("line_id"),
        F.size("w.entries").alias("doc_freq"),
        F.col("w.entries").alias("entries"),
    )


def winning_sizes(index_lines: DataFrame) -> DataFrame:
    """Like :func:`winning_records` but without the entries: segment, term, line_id, doc_freq.

    Only narrow rows cross the shuffle, which makes vocabulary statistics cheap.
    """
    recs = term_records(index_lines).select("segment", "term", "line_id", F.size("entries").alias("doc_freq"))
    best = recs.groupBy("segment", "term").agg(F.min_by(F.struct("line_id", "doc_freq"), "line_id").alias("w"))
    return best.select("segment", "term", F.col("w.line_id").alias("line_id"), F.col("w.doc_freq").alias("doc_freq"))


def scan_prefix(index_lines: DataFrame, term: str) -> DataFrame:
    """Raw lines of the one prefix file a term is looked up in, across all segments."""
    if not term:
        raise ValueError("term must be a non-empty string")
    return index_lines.where(F.col("prefix") == prefix_of(F.lit(term))).select(*LINE_COLUMNS)


def lookup_term(index_lines: DataFrame, term: str) -> DataFrame:
    """Per segment, the winning record of one term (exact, case-sensitive): segment, line_id, doc_freq.

    Only the term's prefix file can hold it, so the scan is restricted to that prefix first.
    """
    lines = index_lines.where(F.col("prefix") == prefix_of(F.lit(term)))
    recs = (
        classify_lines(lines)
        .where(F.col("reason").isNull() & F.map_contains_key("terms", F.lit(term)))
        .select("segment", "line_id", F.size(F.element_at("terms", F.lit(term))).alias("doc_freq"))
    )
    return recs.groupBy("segment").agg(F.min_by(F.struct("line_id", "doc_freq"), "line_id").alias("w")).select(
        "segment", F.col("w.line_id").alias("line_id"), F.col("w.doc_freq").alias("doc_freq")
    )


def read_json_index(spark: SparkSession, path: str, segment: int = 0) -> DataFrame:
    """Read a text index folder as index lines of one segment.

    The folder holds one file per prefix, named by the prefix, or one folder ``prefix=<prefix>`` as
    :func:`quarrydex.sources.sinks.write_text_by_prefix` writes it. ``line_no`` counts the lines of a prefix, and
    ``line_id`` increases with prefix and line number, so the first line of a term has the smallest id.
    """
    lines = numbered_lines(spark, path, lambda file: file_or_folder_name(file, "prefix"))
    return lines.select(
        "line_id", F.lit(segment).cast("int").alias("segment"), F.col("name").alias("prefix"), "line_no", "line"
    )
