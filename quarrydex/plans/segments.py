"""Index segments that were written separately: searching each by itself, and merging them into one index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrydex.functions.text import prefix_of
from quarrydex.operators import boolean
from quarrydex.operators.build import best_first
from quarrydex.operators.postings import explode_postings, score_postings
from quarrydex.sources.index_lines import winning_records


def hits_by_segment(segment_lines: DataFrame, expr: boolean.Expr) -> DataFrame:
    """The hit set of an expression in every segment: segment, doc_id, score, first_pos.

    Each segment is searched as if it were the whole index, so a term in one segment never adds to, or takes away
    from, a document of another.
    """
    terms = list(dict.fromkeys(boolean.leaves(expr)))
    lines = segment_lines.where(F.col("prefix").isin(*(prefix_of(F.lit(term)) for term in terms)))
    records = winning_records(lines).where(F.col("term").isin(*terms))
    return boolean.evaluate_scored(expr, score_postings(explode_postings(records)), ("segment",))


def merge_segments(segment_lines: DataFrame) -> DataFrame:
    """One index of all segments that holds the newest version of each document, in the columns of :func:`best_first`.

    A document's newest segment is the largest one with a valid posting of it. Its postings in all others are
    dropped, also under terms that the newest version has lost. What is left is ranked anew within each term.
    """
    postings = explode_postings(winning_records(segment_lines)).select("segment", "term", "doc_id", "positions")
    # The window and the grouping by (term, doc_id) use the same partitioning by document.
    newest = postings.withColumn("_newest", F.max("segment").over(Window.partitionBy("doc_id"))).where("segment = _newest")
    positions = F.array_distinct(F.flatten(F.collect_list("positions")))
    return best_first(newest.groupBy("term", "doc_id").agg(F.sort_array(positions).alias("positions")))
