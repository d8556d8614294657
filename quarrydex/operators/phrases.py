"""Phrases: documents in which given terms stand side by side, found from the positions in their posting lists."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrydex.operators.postings import list_score


def phrase_hits(postings: DataFrame, terms: list[str]) -> DataFrame:
    """Documents that hold ``terms`` in this order, with one character between neighbours.

    ``postings`` are those of the terms over all segments. Columns: doc_id, score (of all terms together, as for an
    ``and`` of them), first_pos (of the phrase) and occurrences. Each term's positions are moved back by the length of the
    phrase before it, so the phrase stands where all the moved lists agree. One aggregation by document brings the
    lists together, and they are never longer than the document.
    """
    if len(terms) < 2:
        raise ValueError("a phrase has two terms or more")
    distinct = list(dict.fromkeys(terms))
    aggregates = []
    for i, term in enumerate(distinct):
        own = F.col("term") == F.lit(term)
        aggregates += [
            F.collect_list(F.when(own, F.col("positions"))).alias(f"_p{i}"),
            F.sum(F.when(own, list_score("doc_freq", "ordinal"))).alias(f"_s{i}"),
        ]
    documents = postings.where(F.col("term").isin(*distinct)).groupBy("doc_id").agg(*aggregates)
    places = [distinct.index(term) for term in terms]
    before = accumulate((len(term) + 1 for term in terms[:-1]), initial=0)

    def moved(place: int, back: int) -> Column:
        return F.transform(F.flatten(f"_p{place}"), lambda position: position - F.lit(back))

    starts = [moved(place, back) for place, back in zip(places, before)]
    everywhere = [F.size(f"_p{i}") > 0 for i in range(len(distinct))]
    found = documents.where(reduce(lambda a, b: a & b, everywhere)).select(
        "doc_id", reduce(lambda a, b: a + b, [F.col(f"_s{i}") for i in places]).alias("score"),
        reduce(F.array_intersect, starts).alias("_starts"),
    )
    return found.where(F.size("_starts") > 0).select(
        "doc_id", "score", F.array_min("_starts").cast("int").alias("first_pos"), F.size("_starts").alias("occurrences")
    )
