"""Quality rules as a ledger of bits, with Spark's own functions only.

:func:`measure` takes each text's measurements, and :func:`ledger` evaluates every rule on them once: a rule
that fails sets its bit in ``failures``. Policies are versioned sets of rules, so applying another policy, or
asking what a policy would keep without one of its rules (:func:`ablation`), reads the narrow ledger and no text.

Words are runs of anything but space and the characters U+0009 to U+000D. Null and empty texts have no words,
zeros in all measurements, and fail ``few_words``. Repeated rows are judged one by one. Other columns
than ``doc_id`` and ``text`` are not read. Windows of eight words are compared by 64-bit hashes within one text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
_SPACE = "[ \\t-\\r]+"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _rules() -> dict[str, Column]:
    """Each rule's condition for failing a text, by name. A rule's place is its bit: append, never reorder."""
    n = {name: F.col(name) for name in (*MEASURES, "n_lines")}
    return {
        "few_words": n["n_words"] < 20,
        "repeated_windows": 100 * n["n_repeat_words"] > 30 * n["n_words"],
        "many_symbols": 4 * n["n_symbols"] > n["n_words"],
        "repeated_lines": 100 * n["n_dup_lines"] > 30 * n["n_lines"],
        "long_words": n["word_chars"] > 15 * n["n_words"],
        "short_words": n["word_chars"] < 2 * n["n_words"],
    }


RULES = ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words", "short_words")
POLICIES = {1: ("few_words", "repeated_windows"), 2: RULES}


def bits(rules: tuple[str, ...]) -> int:
    """The ledger bits of some rules."""
    return reduce(or_, (1 << RULES.index(rule) for rule in rules), 0)


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, from the hash of the window at each word."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(placed)
    # Equal windows are neighbours after the sort; pairs of neighbours name both places.
    twins = F.zip_with(
        F.slice(placed, 1, n - 1), F.slice(placed, 2, n - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))
    steps = F.zip_with(F.slice(places, 2, F.size(places)), places, lambda after, place: F.least(after - place, F.lit(WINDOW_WORDS)))
    # The last place has none after it and counts in full.
    return F.aggregate(steps, F.lit(0), lambda total, step: total + F.coalesce(step, F.lit(WINDOW_WORDS)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, :data:`MEASURES` and ``n_lines`` (lines with a word) of every text."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    hashes = words.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Hashes of 2, 4 and then 8 words, each from two of the half size.
    span = 1
    while span < WINDOW_WORDS:
        count = F.greatest(F.size("hashes") - span, F.lit(0))
        joined = F.zip_with(F.slice("hashes", 1, count), F.slice("hashes", span + 1, count), lambda a, b: F.xxhash64(a, b))
        hashes = hashes.withColumn("hashes", joined)
        span *= 2
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    return hashes.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("hashes"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every text and ``failures``, with a bit for each rule that it fails."""
    rules = _rules()
    marks = (F.when(rules[rule], 1 << i).otherwise(0) for i, rule in enumerate(RULES))
    failures = reduce(lambda a, b: a.bitwiseOR(b), marks)
    return measure(docs).withColumn("failures", failures.cast("long"))


def passes(policy: int) -> Column:
    """Whether a ledger row fails none of the rules of a policy version."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: int) -> DataFrame:
    """Per rule of a policy: ``rule``, ``failed`` texts, and ``only`` those that no other rule of it fails.

    The ledger is first counted by its bits, which gives at most two to the number of rules rows.
    """
    own = bits(POLICIES[policy])
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(own)).alias("failures")).agg(F.count("*").alias("n"))
    rules = F.explode(F.create_map(*(x for r in POLICIES[policy] for x in (F.lit(r), F.lit(1 << RULES.index(r)).cast("long")))))
    each = counts.select("failures", "n", rules.alias("rule", "bit"))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n")).otherwise(0)).alias("only"),
    )
