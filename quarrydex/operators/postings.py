"""From winning posting-list records to scored postings and per-term hit sets.

Entry ``i`` (from 0) of a list of ``n`` entries scores ``(n - i) * (100.0 / n)``: list order is
the only relevance signal. Bad entries are dropped but still count in ``n`` and ``i``, so the
other entries keep their scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A document id is a decimal integer of at most 18 digits, so it always fits a bigint.
DOC_ID_PATTERN = r"^[0-9]{1,18}$"

HIT_COLUMNS = ["doc_id", "score", "first_pos"]


def list_score(doc_freq: Column | str, ordinal: Column | str) -> Column:
    """Linear decay from 100 for the first entry to ``100/n`` for the last, in that exact form."""
    n = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    i = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return (n - i).cast("double") * (F.lit(100.0) / n.cast("double"))


def truncated_positions(texts: Column) -> Column:
    """Positions given as texts (numbers or texts holding numbers), truncated toward zero.

    An element that is not a number becomes null, which makes the entry invalid.
    """
    return F.transform(texts, lambda t: t.try_cast("double").try_cast("int"))


def never_decreases(texts: Column) -> Column:
    """Whether positions given as texts are in ascending order, compared as listed, before truncation."""
    values = F.transform(texts, lambda t: t.try_cast("double"))
    following = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(values, 1, F.size(following)), following, lambda a, b: a <= b)
    return F.forall(pairs, lambda in_order: in_order)


def explode_postings(records: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per valid posting of the winning records.

    Columns: segment, term, ordinal, doc_freq, doc_id, first_pos, positions. A doc_id listed
    twice in a list gives two rows. ``posexplode`` numbers entries before anything moves, so
    ``ordinal`` is the place in the list. ``with_order`` adds ``in_order``, from :func:`never_decreases`.
    """
    exploded = records.select(
        "segment", "term", "doc_freq", F.posexplode("entries").alias("ordinal", "entry")
    )
    key = F.get(F.map_keys("entry"), 0)
    listed = F.get(F.map_values("entry"), 0)
    order = [never_decreases(listed).alias("in_order")] if with_order else []
    with_fields = exploded.select(
        "segment",
        "term",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("doc_freq").cast("int").alias("doc_freq"),
        F.when(F.regexp_like(key, F.lit(DOC_ID_PATTERN)), key.cast("long")).alias("doc_id"),
        truncated_positions(listed).alias("positions"),
        *order,
    )
    valid = (
        F.col("doc_id").isNotNull()
        & (F.size("positions") > 0)
        & ~F.exists("positions", lambda p: p.isNull())
    )
    return with_fields.where(valid).select(
        "segment", "term", "ordinal", "doc_freq", "doc_id",
        F.get("positions", 0).alias("first_pos"), "positions", *(["in_order"] if with_order else []),
    )


def first_position(records: DataFrame) -> DataFrame:
    """Per valid posting: the first listed position, the smallest, and whether the list is in order."""
    return explode_postings(records, with_order=True).select(
        "segment", "term", "ordinal", "doc_id", "first_pos", F.array_min("positions").alias("min_pos"), "in_order"
    )


def score_postings(postings: DataFrame) -> DataFrame:
    """Valid postings with their list score."""
    return postings.select(
        "segment", "term", "ordinal", "doc_freq", "doc_id", "first_pos",
        list_score("doc_freq", "ordinal").alias("score"),
    )


def to_hits(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Collapse scored rows to one hit per (keys..., doc_id): scores add, smallest position wins."""
    return scored.groupBy(*keys, "doc_id").agg(
        F.sum("score").alias("score"), F.min("first_pos").cast("int").alias("first_pos")
    )


def term_hits(scored: DataFrame, term: str) -> DataFrame:
    """Hit set of one term over every segment (exact match): doc_id, score, first_pos."""
    return to_hits(scored.where(F.col("term") == F.lit(term)))


def all_term_hits(scored: DataFrame) -> DataFrame:
    """Hit sets of every term at once: term, doc_id, score, first_pos."""
    return to_hits(scored, ("term",))
