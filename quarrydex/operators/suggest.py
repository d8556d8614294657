"""Spelling suggestions: the closest known term within a few edits, without comparing all pairs of terms.

If at most ``d`` insertions, deletions and replacements turn one term into another, then both can be made equal by
deleting at most ``d`` characters from each. This also holds for their first :data:`PREFIX` characters, whatever follows. So
the forms that up to ``d`` deletions leave of these characters serve as join keys, and only pairs that share one are compared
in full. Long terms have no more keys than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, MAX_EDITS = 10, 2


def deletion_forms(text: Column | str, edits: int = MAX_EDITS) -> Column:
    """The distinct forms of a text's first :data:`PREFIX` characters with up to ``edits`` of them deleted."""
    forms = [F.array(F.substring(text, 1, PREFIX))]

    def shorter(form: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.lit(PREFIX)), lambda i: i <= F.length(form))
        return F.transform(places, lambda i: F.concat(form.substr(F.lit(1), i - 1), form.substr(i + 1, F.lit(PREFIX))))

    for _ in range(edits):
        forms.append(F.array_distinct(F.flatten(F.transform(forms[-1], shorter))))
    return F.array_distinct(F.concat(*forms))


def closest_terms(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For every ``term`` of ``wanted`` that has one: ``suggestion``, ``distance`` and ``documents``.

    ``known`` has ``term`` and ``documents``. Wanted terms are compared in lower case, known ones as written. Among the
    closest, the term with most documents is taken, then the first by code point.
    """
    asked = wanted.select("term", F.lower("term").alias("_lower")).withColumn("_form", F.explode(deletion_forms("_lower")))
    candidates = known.select(F.col("term").alias("suggestion"), "documents", F.explode(deletion_forms("term")).alias("_form"))
    # Spark doesn't foresee how many forms a term has, and would broadcast far more than it allows.
    near = asked.join(candidates.hint("merge"), "_form").withColumn("distance", F.levenshtein("_lower", "suggestion", MAX_EDITS))
    best = F.struct("distance", -F.col("documents"), "suggestion")
    return near.where("distance >= 0").groupBy("term").agg(F.min_by(F.struct("suggestion", "distance", "documents"), best).alias("_b")).select(
        "term", "_b.suggestion", "_b.distance", "_b.documents"
    )
