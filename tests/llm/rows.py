"""Small document tables that the tests build; all texts, addresses and card numbers in them are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
# Columns whose names the operators use themselves.
CLASHING = ("size", "kept", "copies", "key", "id", "bands", "spans", "score", "toxicity", "range", "ratio", "value")


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """One document per text, with ids 0, 1, ... and ``lang`` en."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank and long texts, repeated rows and ids, and clashing columns."""
    prose = "the quick brown fox jumps over the lazy dog near the old river bank at noon today"
    rows = [
        (1, prose, "en", "a", len(prose)),
        (1, prose, "en", "a", len(prose)),
        (1, prose + " again", "en", "a", None),
        (2, None, "en", "a", None),
        (3, "", None, None, 0),
        (4, " \n\t\n ", "en", "b", 5),
        (None, prose, None, None, 1),
        (None, None, None, None, None),
        (5, "x" * 50_000, "en", "b", 50_000),
        (6, "word " * 30_000, "de", "c", 150_000),
        (7, "mail zoë🙂 a.b@example.com now +1 (555) 010-9999 or 10.0.0.1\n" * 3, "de", "c", 9),
        (8, prose, "en", "c", len(prose)),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *(f"'own' as {name}" for name in CLASHING))


def labels(spark: SparkSession) -> DataFrame:
    """Labels with nulls, repeats, and ids that no document has."""
    rows = [(i, i % 2, i % 3 == 0) for i in range(12)] + [(1, 1, False), (None, 1, True), (4, None, None)]
    return spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in rows], LABELS)
