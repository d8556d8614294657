"""Ready-to-run jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the inputs as Parquet: ``index_lines``, ``article_lines``, ``shard_starts``,
``search_log`` and, for jobs on index segments that await a merge, ``segment_lines``. Jobs that take a term or a query use, unless one is given,
parameters derived from the data itself: the terms with the longest posting lists and the most
requested valid query of the log. Jobs that store tables write them under the session's
checkpoint folder (``spark.checkpoint.dir``) unless an output folder is given, and return the
stored table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrydex.functions import query_text as qt
from quarrydex.functions.text import before_first_comma, collapsed_context, keyword_context, lead_keyword, spaced_offset
from quarrydex.operators import boolean as B
from quarrydex.operators import postings as P
from quarrydex.operators.build import build_postings as build_postings_from, index_lines_from_postings
from quarrydex.operators.query_eval import normalized_queries
from quarrydex.operators.rank import rank_hits as rank_hit_set, top_k
from quarrydex.operators.routing import route_to_shard as route_ids_to_shard
from quarrydex.operators.suggest import closest_terms
from quarrydex.plans import corpus_reports as CR
from quarrydex.plans import index_reports as IR
from quarrydex.plans import log_reports as LR
from quarrydex.plans import maintenance as M
from quarrydex.plans import segments as SG
from quarrydex.plans.engine import RESULT_COLUMNS, Engine, hot_terms
from quarrydex.plans.index_comparison import compare_with_rebuilt_index
from quarrydex.plans.release import build_release
from quarrydex.plans.reshard import rebuild_shards
from quarrydex.plans.stored_index import StoredIndex, store_index
from quarrydex.session import checkpoint_dir, configure, scratch_path
from quarrydex.sources import article_lines as A
from quarrydex.sources import index_lines as IL
from quarrydex.sources import sinks as S
from quarrydex.sources.shard_map import clean_shard_map, stale_rows
from quarrydex.sources.tables import read_table

HIT_COLUMNS = P.HIT_COLUMNS


def _engine(spark: SparkSession, tables_dir: str) -> Engine:
    return Engine.from_dir(spark, tables_dir)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir if out_dir else scratch_path(spark, name)


# Default parameters derived from the tables, kept per application, parameter and input files,
# so a run of many jobs over the same folder derives each one once.
_DERIVED: dict[tuple, object] = {}


def _derived(source: DataFrame, name: str, compute):
    key = (source.sparkSession.sparkContext.applicationId, name, tuple(sorted(source.inputFiles())))
    if key not in _DERIVED:
        _DERIVED[key] = compute()
    return _DERIVED[key]


def _terms(engine: Engine, terms: list[str] | None, n: int) -> list[str]:
    if terms:
        return list(terms)
    hot = _derived(engine.inputs.index_lines, f"hot_terms:{n}", lambda: engine.hot_terms(n))
    return (hot * n)[:n] if hot else ["" for _ in range(n)]


def hot_query(engine: Engine) -> str:
    """The most requested valid normalised query of the log (ties by text)."""

    def compute() -> str:
        demand = LR.query_demand(engine.requests)
        row = demand.orderBy(F.col("requests").desc(), F.col("normalized").asc()).select("normalized").first()
        return row[0] if row else ""

    return _derived(engine.inputs.search_log, "hot_query", compute)


def flagship_expression(terms: list[str]) -> B.Expr:
    """``((t1 or t2) and t3) not t4``: every Boolean operator once."""
    t1, t2, t3, t4 = terms
    return B.Not(B.And(B.Or(t1, t2), t3), t4)


# Index lines ---------------------------------------------------------------------------------


def scan_prefix(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """Raw index lines of the prefix file a term is looked up in (default: the hottest term)."""
    e = _engine(spark, tables_dir)
    return IL.scan_prefix(e.inputs.index_lines, term or _terms(e, None, 1)[0])


def lookup_term(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """Winning record of a term per segment: segment, line_id, doc_freq."""
    e = _engine(spark, tables_dir)
    return IL.lookup_term(e.inputs.index_lines, term or _terms(e, None, 1)[0])


def ingest_index_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store records, prefix-partitioned postings and quarantine; return the stored records."""
    e = _engine(spark, tables_dir)
    paths = M.ingest_index(e.inputs.index_lines, _out(spark, "index", out_dir))
    return M.read_records(spark, paths["records"]).select("segment", "prefix", "term", "line_id", "doc_freq")


def index_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index lines that cannot be read as posting-list records, with a reason."""
    return IL.quarantine(_engine(spark, tables_dir).inputs.index_lines)


def explode_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid posting of every winning record."""
    return _engine(spark, tables_dir).postings()


def first_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First listed position, smallest position and order check of every valid posting."""
    return P.first_position(_engine(spark, tables_dir).records())


def score_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid posting with its list score."""
    return _engine(spark, tables_dir).scored()


def write_postings_by_prefix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid postings partitioned by the term's prefix and read them back."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "postings", out_dir)
    S.write_postings_by_prefix(M.prefixed_postings(e.postings()), path)
    return S.read_postings(spark, path)


# Hit sets -------------------------------------------------------------------------------------


def term_hits(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """Hit set of one term (default: the term with the longest lists)."""
    e = _engine(spark, tables_dir)
    return e.term_hits(term or _terms(e, None, 1)[0])


def merge_hits(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Merged hit sets of several terms, repeats kept (default: three hot terms, the first twice)."""
    e = _engine(spark, tables_dir)
    if not terms:
        t = _terms(e, None, 2)
        terms = [t[0], t[1], t[0]]
    return e.hits(B.Or(*terms))


def _pair(e: Engine, a: str | None, b: str | None) -> list[str]:
    """Both given terms, or two hot ones if none is given."""
    if bool(a) != bool(b):
        raise ValueError("give both terms or none")
    return [a, b] if a and b else _terms(e, None, 2)


def hits_and(spark: SparkSession, tables_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Documents in both terms' hit sets."""
    e = _engine(spark, tables_dir)
    t = _pair(e, a, b)
    return e.hits(B.And(t[0], t[1]))


def hits_or(spark: SparkSession, tables_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Documents in either term's hit set."""
    e = _engine(spark, tables_dir)
    t = _pair(e, a, b)
    return e.hits(B.Or(t[0], t[1]))


def hits_not(spark: SparkSession, tables_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Documents of the first term absent from the second."""
    e = _engine(spark, tables_dir)
    t = _pair(e, a, b)
    return e.hits(B.Not(t[0], t[1]))


def hits_and_many(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Documents in the hit sets of every listed term (default: three hot terms)."""
    e = _engine(spark, tables_dir)
    return e.hits(B.And(*(terms or _terms(e, None, 3))))


def nested_boolean(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """``((t1 or t2) and t3) not t4`` as one hit set."""
    e = _engine(spark, tables_dir)
    return e.hits(flagship_expression(terms or _terms(e, None, 4)))


def rank_hits(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """A term's hit set ranked 1..n."""
    e = _engine(spark, tables_dir)
    ranked = rank_hit_set(e.term_hits(term or _terms(e, None, 1)[0]))
    return ranked.select("rank", "doc_id", "score", "first_pos")


def write_hits(spark: SparkSession, tables_dir: str, terms: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Save the flagship expression's hit set as a typed table and read it back."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "hits", out_dir)
    S.write_table(e.hits(flagship_expression(terms or _terms(e, None, 4))).select(*HIT_COLUMNS), path)
    return spark.read.schema("doc_id bigint, score double, first_pos int").parquet(path)


# Corpus and routing ----------------------------------------------------------------------------


def ingest_article_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store articles partitioned by shard plus the quarantine; return the stored articles."""
    e = _engine(spark, tables_dir)
    paths = M.ingest_articles(e.inputs.article_lines, _out(spark, "articles", out_dir))
    return M.read_articles_table(spark, paths["articles"]).select(*A.ARTICLE_COLUMNS)


def article_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article lines that are not articles: invalid ones and later repeats."""
    return A.quarantine(_engine(spark, tables_dir).inputs.article_lines)


def read_shard_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned shard map: one id range per distinct start."""
    return _engine(spark, tables_dir).shard_map


def route_to_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed document id with the shard its id routes to."""
    e = _engine(spark, tables_dir)
    return route_ids_to_shard(e.postings(), e.inputs.shard_starts)


def fetch_articles(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """A term's hits with the article of their routed shard."""
    e = _engine(spark, tables_dir)
    fetched = e.fetch(e.term_hits(term or _terms(e, None, 1)[0]))
    return fetched.select("doc_id", "shard_id", "score", "first_pos", "url", "title", "body")


def snippet(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """A term's fetched hits with the snippet around the first match."""
    e = _engine(spark, tables_dir)
    return e.shown(e.term_hits(term or _terms(e, None, 1)[0])).select("doc_id", "first_pos", "snippet")


def dangling_hits(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """A term's hits that cannot be shown."""
    e = _engine(spark, tables_dir)
    return CR.dangling_hits(e.term_hits(term or _terms(e, None, 1)[0]), e.articles, e.inputs.shard_starts)


# Search ----------------------------------------------------------------------------------------


def search(spark: SparkSession, tables_dir: str, expr: B.Expr | None = None, out_dir: str | None = None) -> DataFrame:
    """Ranked articles with snippets for an expression, written to a folder and read back."""
    e = _engine(spark, tables_dir)
    expr = expr if expr is not None else flagship_expression(_terms(e, None, 4))
    path = _out(spark, "search", out_dir)
    S.write_table(e.search(expr), path)
    return spark.read.parquet(path).select(*RESULT_COLUMNS)


def search_truncated_body(spark: SparkSession, tables_dir: str, expr: B.Expr | None = None) -> DataFrame:
    """Search with bodies cut at their first comma, as the original corpus reader did."""
    e = _engine(spark, tables_dir)
    expr = expr if expr is not None else flagship_expression(_terms(e, None, 4))
    return e.search(expr, truncate_body=True)


def top_k_search(spark: SparkSession, tables_dir: str, expr: B.Expr | None = None, k: int = 10) -> DataFrame:
    """The k best articles of a search."""
    e = _engine(spark, tables_dir)
    expr = expr if expr is not None else flagship_expression(_terms(e, None, 4))
    return e.top_k_search(expr, k)


def write_results(spark: SparkSession, tables_dir: str, expr: B.Expr | None = None, out_dir: str | None = None) -> DataFrame:
    """Write ``[url, title, snippet]`` lines in rank order; return rank and line."""
    e = _engine(spark, tables_dir)
    expr = expr if expr is not None else flagship_expression(_terms(e, None, 4))
    results = e.search(expr).select(
        "rank", F.concat(F.lit("["), "url", F.lit(", "), "title", F.lit(", "), "snippet", F.lit("]")).alias("line")
    )
    S.write_lines(results, _out(spark, "results", out_dir), order_col="rank")
    return results


def search_from_text(spark: SparkSession, tables_dir: str, query: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Ranked articles with snippets for one query string as typed (default: the most requested valid query).

    The results are stored in the folder ``results`` of ``out_dir``, and as lines ``[url, title, snippet]`` in ``lines``.
    """
    e = _engine(spark, tables_dir)
    path = _out(spark, "text-search", out_dir)
    S.write_table(LR.search_text(e, query if query is not None else hot_query(e)), os.path.join(path, "results"))
    results = spark.read.parquet(os.path.join(path, "results")).select(*RESULT_COLUMNS)
    line = F.concat(F.lit("["), "url", F.lit(", "), "title", F.lit(", "), "snippet", F.lit("]"))
    S.write_lines(results.select("rank", line.alias("line")), os.path.join(path, "lines"), order_col="rank")
    return results


def search_stored_index(spark: SparkSession, tables_dir: str, expr: B.Expr | None = None, out_dir: str | None = None) -> DataFrame:
    """Store postings, articles and shard ranges, then search these tables; later searches can open them with
    :class:`StoredIndex`."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "stored-index", out_dir)
    store_index(e, path)
    return StoredIndex(spark, path).search(expr if expr is not None else flagship_expression(_terms(e, None, 4)))


def phrase_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Ranked articles that hold the terms side by side in this order (default: the two hottest terms)."""
    e = _engine(spark, tables_dir)
    found = rank_hit_set(e.shown(e.phrase_hits(terms or _terms(e, None, 2))))
    return found.select("rank", "doc_id", "score", "first_pos", "occurrences", "url", "title", "snippet")


def search_all_terms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every indexed term: hits, hits that can be shown, and the top-ranked doc_id."""
    e = _engine(spark, tables_dir)
    hits = P.all_term_hits(e.scored())
    from quarrydex.operators.routing import route_ids

    routed = route_ids(hits, e.inputs.shard_starts)
    keys = e.articles.select("shard_id", "doc_id").withColumn("_has", F.lit(True))
    flagged = routed.join(keys, ["shard_id", "doc_id"], "left")
    best = F.struct(F.round("score", 6).alias("s"), (-F.col("doc_id")).alias("d"))
    return flagged.groupBy("term").agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("_has").isNotNull()).alias("shown"),
        F.max_by("doc_id", best).alias("top_doc_id"),
    )


# Index building -------------------------------------------------------------------------------


def build_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the index from the article text, store it partitioned by prefix, read it back."""
    e = _engine(spark, tables_dir)
    built = build_postings_from(e.articles).withColumn("prefix", F.lower(F.substring("term", 1, 2)))
    path = _out(spark, "built", out_dir)
    S.write_table(built, path, ["prefix"])
    return spark.read.schema(
        "term string, doc_id bigint, tf int, positions array<int>, first_pos int, ordinal int, doc_freq int, "
        "score double, prefix string"
    ).parquet(path).drop("prefix")


def write_index_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the built index as text lines, one folder per prefix; return prefix, term, line."""
    e = _engine(spark, tables_dir)
    lines = index_lines_from_postings(build_postings_from(e.articles)).checkpoint(eager=True)
    S.write_text_by_prefix(lines, _out(spark, "index-text", out_dir))
    return lines


def _segment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, "segment_lines")


def expression_hits_by_segment(spark: SparkSession, tables_dir: str, expr: B.Expr | None = None) -> DataFrame:
    """An expression's hits in each index segment that awaits a merge (default: the flagship shape over their hot terms)."""
    lines = _segment_lines(spark, tables_dir)
    if expr is None:
        hot = _derived(lines, "hot_terms:4", lambda: hot_terms(lines, 4))
        expr = flagship_expression((hot * 4)[:4] if hot else [""] * 4)
    return SG.hits_by_segment(lines, expr)


def merge_index_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the waiting segments into one index of the newest document versions, also written as index text files."""
    merged = SG.merge_segments(_segment_lines(spark, tables_dir))
    S.write_text_by_prefix(index_lines_from_postings(merged), _out(spark, "merged-index", out_dir))
    return merged


def rebuild_article_shards(
    spark: SparkSession, tables_dir: str, articles_per_shard: int = 200, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the articles as evenly filled text shards with a new shard map; return the lines of the new shards."""
    e = _engine(spark, tables_dir)
    checkpoint_dir(spark)
    return rebuild_shards(e.inputs.article_lines, e.inputs.shard_starts, articles_per_shard, _out(spark, "shards", out_dir))


def build_search_release(
    spark: SparkSession, tables_dir: str, articles_per_shard: int = 200, out_dir: str | None = None
) -> DataFrame:
    """Build index files, article shards and shard map from the articles as one checked release; list its files."""
    e = _engine(spark, tables_dir)
    checkpoint_dir(spark)
    return build_release(e.inputs.article_lines, e.inputs.shard_starts, articles_per_shard, _out(spark, "releases", out_dir))


def compare_index_results(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How the answer to every logged query changes if the index is rebuilt from the article text."""
    return compare_with_rebuilt_index(_engine(spark, tables_dir), k)


def index_text_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc_id) pairs found only in the shipped index or only in the article text."""
    e = _engine(spark, tables_dir)
    built = build_postings_from(e.articles)
    return IR.text_drift(e.postings(), built)


# Index and corpus reports ----------------------------------------------------------------------


def index_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IR.quality_report(_engine(spark, tables_dir).inputs.index_lines)


def repeated_index_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IR.repeated_terms(_engine(spark, tables_dir).inputs.index_lines)


def uppercase_index_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IR.uppercase_keys(_engine(spark, tables_dir).records())


def duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IR.duplicate_postings(_engine(spark, tables_dir).postings())


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    recs = e.records()
    return IR.term_document_frequency(recs, P.explode_postings(recs))


def prefix_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    recs = e.records()
    return IR.prefix_partition_stats(e.inputs.index_lines, recs, P.explode_postings(recs))


def positions_past_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose first position is at or past the end of the article they point to."""
    e = _engine(spark, tables_dir)
    return IR.positions_past_end(e.postings(), e.articles, e.shard_starts)


def articles_without_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    return IR.articles_without_postings(e.articles, e.postings())


def shard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    return CR.shard_stats(e.inputs.article_lines, e.articles, e.inputs.shard_starts)


def misplaced_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    return CR.misplaced_articles(e.articles, e.inputs.shard_starts)


def repeated_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CR.repeated_article_ids(_engine(spark, tables_dir).inputs.article_lines)


def stale_shard_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    return stale_rows(e.inputs.shard_starts, e.inputs.article_lines)


# Upkeep of stored tables -----------------------------------------------------------------------


def upsert_index_segment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every segment into a stored postings table, in reverse order, the first one twice."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "segments", out_dir)
    segments = [r[0] for r in e.inputs.index_lines.select("segment").distinct().orderBy(F.col("segment").desc()).collect()]
    for seg in segments + segments[:1]:
        M.upsert_index_segment(e.inputs.index_lines, path, seg)
    return M.read_scored(spark, path).select(
        "segment", "term", "ordinal", "doc_freq", "doc_id", "first_pos", "score"
    )


def upsert_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the shard files into a stored articles table in two overlapping batches."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "articles-upsert", out_dir)
    lines = e.inputs.article_lines
    # Batch one: shards with an odd id; batch two: every shard, so the odd ones are merged twice.
    for batch in (lines.where(F.col("shard_id") % 2 == 1), lines):
        M.upsert_article_shards(batch, path)
    return M.read_articles_table(spark, path).select(*A.ARTICLE_COLUMNS)


def dedupe_search_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the log in three batches by arrival time, the middle one twice, merged by request."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "requests", out_dir)
    log = e.inputs.search_log
    day = F.dayofmonth("logged_at")
    batches = [log.where(day > 20), log.where((day > 10) & (day <= 20)), log.where(day <= 10)]
    for batch in batches + batches[1:2]:
        M.merge_requests(batch, path)
    return M.read_requests(spark, path)


# Search log ------------------------------------------------------------------------------------


def normalize_query_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.normalize_texts(_engine(spark, tables_dir).inputs.search_log)


def parse_query_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = LR.parse_texts(_engine(spark, tables_dir).inputs.search_log)
    return parsed.select("normalized", "valid", F.col("n_terms").cast("int").alias("n_terms"), F.col("depth").cast("int").alias("depth"))


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.query_terms(LR.parse_texts(_engine(spark, tables_dir).inputs.search_log))


def evaluate_query_text(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Hit set of one query string (default: the most requested valid query)."""
    e = _engine(spark, tables_dir)
    text = query if query is not None else hot_query(e)
    one = spark.createDataFrame([(text,)], "query_text string")
    queries = normalized_queries(one)
    hits = LR.evaluated_hits(e, queries)
    return hits.select(*HIT_COLUMNS)


def query_term_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.term_demand(_engine(spark, tables_dir).requests)


def unknown_query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _engine(spark, tables_dir)
    return LR.unknown_terms(LR.term_demand(e.requests), e.records())


def suggest_query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every term asked for that the index lacks: the closest indexed term within two edits, if there is one."""
    e = _engine(spark, tables_dir)
    checkpoint_dir(spark)
    unknown = LR.unknown_terms(LR.term_demand(e.requests), IL.winning_sizes(e.inputs.index_lines)).select("term", "requests").checkpoint()
    known = e.postings().groupBy("term").agg(F.count_distinct("doc_id").alias("documents"))
    return unknown.join(closest_terms(unknown, known), "term", "left").select(
        "term", "requests", "suggestion", "distance", "documents"
    )


def result_count_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.result_counts(_engine(spark, tables_dir))


def hot_query_results(spark: SparkSession, tables_dir: str, n: int = 10, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Ranked results of the n most requested queries, stored as a cache table replaced whole."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "hot-results", out_dir)
    S.write_table(LR.hot_query_results(e, n, k), path)
    return spark.read.parquet(path)


def query_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All ranked results of every distinct valid query of the log, stored once per query."""
    e = _engine(spark, tables_dir)
    path = _out(spark, "query-results", out_dir)
    S.write_table(LR.with_snippets(e, LR.ranked_results(e, LR.parsed_texts(e.requests))), path)
    return spark.read.parquet(path)


def article_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the logged requests showed each article, and how high."""
    return LR.impressions(_engine(spark, tables_dir))


def query_completions(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The completion table of a search box: the k most requested queries for everything a user may have typed."""
    path = _out(spark, "completions", out_dir)
    S.write_table(LR.completions(_engine(spark, tables_dir).requests, k), path)
    return spark.read.parquet(path)


def late_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.late_requests(_engine(spark, tables_dir).requests)


def answer_logged_queries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request: its query, and how many of the query's ranked results it shows.

    The results themselves are stored once for each query, in the folder ``results`` of ``out_dir``; a
    request shows those with ranks up to its count.
    """
    e = _engine(spark, tables_dir)
    path = _out(spark, "answers", out_dir)
    results, ids = LR.query_results(e, e.requests)
    S.write_table(results, os.path.join(path, "results"))
    answers = LR.request_answers(ids, spark.read.parquet(os.path.join(path, "results")))
    S.write_table(answers, os.path.join(path, "requests"))
    return spark.read.parquet(os.path.join(path, "requests"))


def approx_hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.hit_count_estimates(_engine(spark, tables_dir))


def approx_query_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.frequent_queries(_engine(spark, tables_dir).requests)


def approx_distinct_sessions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LR.distinct_sessions_daily(_engine(spark, tables_dir).inputs.search_log)


# Index-free keyword snippets --------------------------------------------------------------------


def lead_keyword_of_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct query text: the lead keyword used for index-free snippets."""
    log = _engine(spark, tables_dir).inputs.search_log
    texts = log.where(F.col("query_text").isNotNull()).select("query_text").distinct()
    return texts.select("query_text", lead_keyword("query_text").alias("keyword"))


def _default_keyword(e: Engine) -> str:
    return lead_keyword_text(hot_query(e))


def lead_keyword_text(query: str) -> str:
    """The lead keyword of one query string (same rule as :func:`lead_keyword`)."""
    return "".join(ch for ch in query.split(" ", 1)[0] if ("a" <= ch <= "z") or ("A" <= ch <= "Z"))


def keyword_snippet(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Per article: 30 characters either side of the first spaced keyword in the body."""
    e = _engine(spark, tables_dir)
    kw = keyword if keyword is not None else _default_keyword(e)
    o = spaced_offset("body", F.lit(kw))
    found = e.articles.withColumn("_o", o).where(F.col("_o") >= 0)
    text = F.concat(F.col("doc_id").cast("string"), F.lit(" -> ..."), keyword_context("body", F.col("_o")), F.lit("..."))
    return found.select("doc_id", "shard_id", text.alias("text"))


def keyword_snippet_line(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Per raw article line: the original collapsing keyword snippet, or empty text."""
    e = _engine(spark, tables_dir)
    kw = keyword if keyword is not None else _default_keyword(e)
    return _keyword_lines(e.inputs.article_lines, kw)


def _keyword_lines(article_lines: DataFrame, kw: str) -> DataFrame:
    o = spaced_offset("line", F.lit(kw))
    text = F.when(
        o >= 0,
        F.concat(before_first_comma("line"), F.lit(" -> ..."), collapsed_context("line", o), F.lit("...")),
    ).otherwise(F.lit(""))
    return article_lines.select("line_id", text.alias("text"))


def drop_unmatched(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Keyword snippet lines that found the keyword."""
    e = _engine(spark, tables_dir)
    kw = keyword if keyword is not None else _default_keyword(e)
    return _keyword_lines(e.inputs.article_lines, kw).where(F.col("text") != "")


def write_snippets(spark: SparkSession, tables_dir: str, query: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Save the keyword snippets of a query's lead keyword as text part files."""
    e = _engine(spark, tables_dir)
    kw = lead_keyword_text(query if query is not None else hot_query(e))
    rows = _keyword_lines(e.inputs.article_lines, kw).where(F.col("text") != "")
    S.write_lines(rows, _out(spark, "snippets", out_dir), text_col="text")
    return rows


# Streams ----------------------------------------------------------------------------------------


def stream_dedupe_requests(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the deduplicating stream over log files in ``source_dir`` to the end; return the table."""
    from quarrydex.streaming import log_stream as LS

    paths = LS.stream_paths(_out(spark, "stream-dedupe", out_dir))
    LS.stream_dedupe(spark, source_dir, paths["requests"], paths["ckpt_dedupe"]).awaitTermination()
    return M.read_requests(spark, paths["requests"])


def stream_query_counts_hourly(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly counting stream over log files in ``source_dir``; return the counts table."""
    from quarrydex.streaming import log_stream as LS

    paths = LS.stream_paths(_out(spark, "stream-counts", out_dir))
    LS.stream_hourly_counts(spark, source_dir, paths["requests"], paths["counts"], paths["ckpt_counts"]).awaitTermination()
    return LS.read_counts(spark, paths["counts"])


def stream_answer_queries(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer log files arriving in ``source_dir`` against the index and corpus in ``tables_dir``."""
    from quarrydex.streaming import log_stream as LS

    e = _engine(spark, tables_dir)
    paths = LS.stream_paths(_out(spark, "stream-answers", out_dir))
    LS.stream_answers(spark, source_dir, e, paths["answers"], paths["ckpt_answers"]).awaitTermination()
    return LS.read_answers(spark, paths["answers"])


def stream_match_saved_queries(spark: SparkSession, source_dir: str, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match article lines arriving in ``source_dir`` with all valid logged queries; return the table of matches."""
    from quarrydex.streaming import article_stream as AS

    queries = LR.parse_texts(read_table(configure(spark), tables_dir, "search_log"))
    out = _out(spark, "stream-matches", out_dir)
    table, progress = os.path.join(out, "table"), os.path.join(out, "progress")
    AS.match_saved_queries(spark, source_dir, queries, table, progress).awaitTermination()
    return AS.read_matches(spark, table)
