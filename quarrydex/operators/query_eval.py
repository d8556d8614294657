"""Evaluating many query texts at once, as one distributed job.

And, or and not all act document by document: whether a document is in the result, and with
which score and first position, depends only on that document's hits in each term of the query.
So instead of one join chain per query, each distinct query is evaluated once over blocks of
documents (:mod:`quarrydex.operators.doc_blocks`). A document that matches no term of a query can
never be in its result, so nothing else needs to be considered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrydex.functions import query_text as qt
from quarrydex.operators.postings import to_hits
from quarrydex.session import checkpoint_dir, task_partitions


def parse_queries(texts: DataFrame, text_col: str = "normalized") -> DataFrame:
    """Normalised query texts with grammar facts: valid, n_terms, depth, terms, rpn."""
    tokens = qt.query_tokens(F.col(text_col))
    state = qt.grammar_state(F.col("_tokens"))
    return (
        texts.withColumn("_tokens", tokens)
        .withColumn("_state", state)
        .withColumn("valid", qt.is_valid(F.col("_state")) & (F.size("_tokens") > 0))
        .withColumn("n_terms", F.col("_state.n_terms"))
        .withColumn("depth", F.when(F.col("valid"), F.col("_state.max_depth")))
        .withColumn("terms", qt.term_tokens(F.col("_tokens")))
        .withColumn("rpn", F.when(F.col("valid"), qt.postfix(F.col("_tokens"))))
        .drop("_tokens", "_state")
    )


def query_term_rows(parsed: DataFrame, key: str = "normalized") -> DataFrame:
    """One row per term token of every valid query: key, ord, term."""
    return parsed.where("valid").select(key, F.posexplode("terms").alias("ord", "term")).withColumn(
        "ord", F.col("ord").cast("int")
    )


def query_ids(parsed: DataFrame, key: str = "normalized") -> DataFrame:
    """Valid parsed queries with a compact id ``_qid``: key, _qid, terms, rpn.

    Rows of the evaluation then carry an 8-byte id instead of the query text, which can be
    sixty terms long. The ids are fixed by a reliable checkpoint, so every later use of this
    table sees the same numbering.
    """
    checkpoint_dir(parsed.sparkSession)
    valid = parsed.where("valid").select(key, "terms", "rpn")
    return valid.withColumn("_qid", F.monotonically_increasing_id()).checkpoint(eager=True)


def asked_terms(ids: DataFrame) -> DataFrame:
    """The distinct terms of the queries in ``ids``: term."""
    return ids.select(F.explode("terms").alias("term")).distinct()


def normalized_queries(query_texts: DataFrame, text_col: str = "query_text") -> DataFrame:
    """Distinct non-null query texts with their normalised form: query_text, normalized.

    Repeats are dropped map-side first, so only distinct texts cross the network. The distinct
    texts are then hash-partitioned into a fixed number of partitions, at least one per core:
    they are few bytes but costly to normalise and parse, and a fixed count keeps adaptive
    execution from merging them into a single task.
    """
    parts = task_partitions(query_texts.sparkSession)
    return (
        query_texts.where(F.col(text_col).isNotNull())
        .select(F.col(text_col).alias("query_text"))
        .distinct()
        .repartition(parts, "query_text")
        .withColumn("normalized", qt.normalize_query(F.col("query_text")))
    )
