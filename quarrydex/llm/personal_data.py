"""Removal of personal data, and of words that give it away, with Spark's own functions only.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by pattern and check. They
are the protected entities. A word that stands beside one gives information about it: of ``e`` bits that
name the entity, ``-log2 P(entity | word)`` are still unknown to somebody who reads the word. The corpus tells
that probability: how often the word stands near the entity, out of all its occurrences. Words that leave
at most :data:`REMOVE_BITS` unknown are removed, words that leave at most :data:`GENERALISE_BITS` are cut to their
first letter, wherever they stand in any text. The same surroundings count as evidence once,
however many copies of them the corpus holds. Few observations prove little, so the estimate allows for
:data:`UNSEEN_USES` more uses of each word that are not near the entity.

Null texts count as empty and have no spans; :func:`sanitise` leaves them null. Rows that repeat a ``doc_id`` are
handled by their own text. Columns other than ``doc_id``, ``text`` and ``n_chars`` are passed through by
:func:`sanitise` and ignored elsewhere. Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrydex.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term", "hint")
BASE_KINDS = KINDS[:4]
REMOVE_BITS, GENERALISE_BITS = 1.0, 2.0
UNSEEN_USES = 4
CONTEXT_CHARS = 80
BROADCAST_ROWS = 200_000
_BLOCK = 256

# The guards before a pattern only keep it from being tried at places inside a run that it can't match from.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_UP_TO_255 = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_WORD = r"\p{L}{3,}+"

_LOCATED = "array<struct<start:int,end:int,value:string>>"
SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place, from the texts between matches and the matches.

    Places are added up within blocks of matches, then over blocks: adding to one long list would copy it each time.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def next_start(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.element_at(starts, -1) + block["at"]))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(
            block["found"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"))
        )

    def from_blocks(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), next_start)
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), moved))

    none = F.array().cast(_LOCATED)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def from_pairs(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(_BLOCK))
        return _once(F.transform(firsts, lambda i: F.aggregate(F.slice(pairs, i, F.lit(_BLOCK)), start, add)), from_blocks)

    return F.when(text.rlike(pattern), _once(pairs, from_pairs)).otherwise(none)


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(f"^{_UP_TO_255}(?:\\.{_UP_TO_255}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """The identifiers of a text, by kind and then by place; ``kind`` is the number in :data:`KINDS`."""
    text = F.coalesce(text, F.lit(""))

    def of(number: int, kind: str) -> Column:
        valid = F.filter(located(text, _PATTERNS[kind]), lambda s: _passes(kind, s["value"]))
        return F.transform(
            valid, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))
        ).cast(SPANS)

    return F.concat(*(of(number, kind) for number, kind in enumerate(BASE_KINDS)))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _surroundings(text: Column, span: Column) -> Column:
    """The text on both sides of a span, each with the place it starts at."""
    before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    return F.struct(
        before.alias("before_at"),
        F.substring(text, before + 1, span["start"] - before).alias("before"),
        F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)).alias("after"),
    )


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``spans`` and their ``sides``."""
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), base_spans(F.col("text")).alias("spans"))
    sides = F.transform("spans", lambda s: _surroundings(F.col("text"), s))
    return found.select("doc_id", "text_key", "spans", sides.alias("sides"))


def _neighbours(found: DataFrame) -> DataFrame:
    """One row for each word beside an identifier: the entity, the word, its place, and its surroundings' hash."""
    each = found.where(F.size("spans") > 0).select(
        "doc_id", "text_key", F.explode(F.arrays_zip("spans", "sides")).alias("x")
    ).select("doc_id", "text_key", "x.spans", "x.sides")
    entity = F.when(F.col("spans.kind") == 0, F.lower("spans.value")).otherwise(F.regexp_replace("spans.value", "[^0-9.]", ""))
    before, after = F.col("sides.before"), F.col("sides.after")
    # A word that the side's far end may have cut is left out.
    left = F.filter(located(before, _WORD), lambda w: (w["start"] > 0) | (F.col("sides.before_at") == 0))
    right = F.filter(located(after, _WORD), lambda w: w["end"] < CONTEXT_CHARS)

    def moved(words: Column, by: Column) -> Column:
        return F.transform(
            words, lambda w: F.struct((w["start"] + by).alias("start"), (w["end"] + by).alias("end"), F.lower(w["value"]).alias("term"))
        )

    words = F.concat(moved(left, F.col("sides.before_at")), moved(right, F.col("spans.end")))
    return each.select(
        "doc_id", "text_key", entity.alias("entity"), F.xxhash64(before, after).alias("context"), F.explode(words).alias("w")
    ).select("doc_id", "text_key", "entity", "context", "w.term", "w.start", "w.end")


def disclosing_terms(docs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``entity``, ``term`` and ``bits``: what is still unknown of the entity to a reader of the term.

    Words of the whole corpus are counted before they are shuffled, so a frequent word is a few rows.
    """
    near = (
        neighbours.groupBy("entity", "term", "context")
        .agg(F.count("*").alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("near"), F.count("*").alias("contexts"))
        # The least that can be unknown of the entity, if the word stood nowhere else; most words drop out here.
        .where(F.log2((F.col("contexts") + UNSEEN_USES) / F.col("contexts")) <= GENERALISE_BITS)
    )
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))).alias("term"))
    everywhere = words.groupBy("term").agg(F.count("*").alias("n"))
    uses = F.greatest(F.col("n") / F.col("near"), F.lit(1.0)) * F.col("contexts")
    bits = F.log2((uses + UNSEEN_USES) / F.col("contexts"))
    return near.join(everywhere, "term").select("entity", "term", bits.alias("bits")).where(F.col("bits") <= GENERALISE_BITS)


def disclosing_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``added``: the words to remove or generalise in each text that has any.

    Every occurrence outside identifiers counts, also in texts without identifiers. Each text's distinct words are
    looked up first, so places are only worked out in texts that hold a disclosing word.
    """
    kind = F.when(F.col("bits") <= REMOVE_BITS, KINDS.index("term")).otherwise(KINDS.index("hint"))
    terms = disclosing_terms(docs, _neighbours(found)).groupBy("term").agg(F.min(kind).alias("kind")).checkpoint()
    if terms.count() <= BROADCAST_ROWS:
        terms = F.broadcast(terms)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    words = keyed.select(
        "doc_id", "text_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))).alias("word")
    )
    told = (
        words.select("doc_id", "text_key", F.lower("word").alias("term"))
        .join(terms, "term")
        .groupBy("doc_id", "text_key")
        .agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("told"))
        .withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    bases = found.select("doc_id", "text_key", F.col("spans").alias("base")).dropDuplicates(["doc_id", "text_key"])
    told = bases.join(told, same, "right").select("_doc_id", "_text_key", "told", F.coalesce("base", F.array().cast(SPANS)).alias("base"))
    told = told.checkpoint()
    holding = keyed.join(F.broadcast(told) if told.count() <= BROADCAST_ROWS else told, same)

    def applies(w: Column) -> Column:
        inside = F.exists("base", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))
        return F.element_at("told", F.lower(w["value"])).isNotNull() & ~inside

    added = F.transform(
        F.filter(located(F.col("text"), _WORD), applies),
        lambda w: F.struct(F.element_at("told", F.lower(w["value"])).alias("kind"), w["start"], w["end"], F.lit("").alias("value")),
    )
    spans = holding.select("doc_id", "text_key", F.sort_array(added).cast(SPANS).alias("added"))
    return spans.dropDuplicates(["doc_id", "text_key"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (the identifiers) and ``spans`` (these and the words that disclose them) of every row."""
    checkpoint_dir(docs.sparkSession)
    found = find_identifiers(docs).checkpoint()
    added = disclosing_spans(docs, found).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("text_key").eqNullSafe(F.col("_text_key"))
    spans = F.concat("spans", F.coalesce("added", F.array().cast(SPANS)))
    return found.join(added, same, "left").select("doc_id", F.col("spans").alias("base"), spans.alias("spans"))


def _rewritten(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; of overlapping spans the parts that stick out are dropped too."""
    marks = F.array(*(F.lit(f"<{kind}>") for kind in BASE_KINDS), F.lit(""), F.lit("*"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        first_letter = F.when(s["kind"] == KINDS.index("hint"), F.substring(text, s["start"] + 1, F.lit(1))).otherwise("")
        new = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), first_letter, F.get(marks, s["kind"]))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(ordered, start, add, rest)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers replaced by their kind and disclosing words removed or generalised.

    ``n_chars`` is brought up to date where a text changes. Texts are not shuffled as long as the disclosing words
    are few enough to broadcast.
    """
    checkpoint_dir(docs.sparkSession)
    added = disclosing_spans(docs, find_identifiers(docs).where(F.size("spans") > 0).checkpoint())
    added = added.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key", "added": "_added"}).checkpoint()
    if (added.agg(F.sum(F.size("_added"))).first()[0] or 0) <= BROADCAST_ROWS:
        added = F.broadcast(added)
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    marked = docs.select("doc_id", "text", own, base_spans(F.col("text")).alias("_base"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    spans = F.concat("_base", F.coalesce("_added", F.array().cast(SPANS)))
    marked = marked.join(added, same, "left").select("_row", "text", spans.alias("_spans"))
    changed = F.when(F.size("_spans") > 0, _rewritten(F.col("text"), F.col("_spans")))
    marked = marked.select("_row", changed.alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return marked.select(*(F.coalesce(new[c], F.col("_row")[c]).alias(c) if c in new else F.col("_row")[c].alias(c) for c in docs.columns))
