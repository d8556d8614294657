"""Jobs over the search log: query cleaning and grammar, demand, result counts and caching.

Requests are first reduced to distinct query texts, and texts to distinct normalised queries,
so the popular query that makes up a large share of the log is normalised, parsed and evaluated
once; request counts are carried as numbers, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrydex.operators.doc_blocks import count_hits
from quarrydex.operators.postings import to_hits
from quarrydex.operators.query_eval import asked_terms, evaluate_query_ids, normalized_queries, parse_queries, query_ids
from quarrydex.operators.rank import rank_hits
from quarrydex.operators.result_lists import RankedResults, count_showings, rank_results, with_texts
from quarrydex.operators.routing import route_ids
from quarrydex.plans.engine import RESULT_COLUMNS, Engine
from quarrydex.session import checkpoint_dir

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def normalize_texts(search_log: DataFrame) -> DataFrame:
    """One row per distinct non-null query text: query_text, normalized."""
    return normalized_queries(search_log)


def parse_texts(search_log: DataFrame) -> DataFrame:
    """One row per distinct normalised text: normalized, valid, n_terms, depth, terms, rpn."""
    normalized = normalize_texts(search_log).select("normalized").distinct()
    return parse_queries(normalized)


def query_terms(parsed: DataFrame) -> DataFrame:
    """Term tokens of every valid normalised query, in order: normalized, ord, term."""
    return parsed.where("valid").select("normalized", F.posexplode("terms").alias("ord", "term")).withColumn(
        "ord", F.col("ord").cast("int")
    )


def parsed_texts(requests: DataFrame) -> DataFrame:
    """Per distinct non-null query text: query_text, normalized, valid, terms, rpn.

    Texts are normalised and parsed once each, and the table is stored with a reliable
    checkpoint in the shared checkpoint folder. The jobs that need a request's validity, its
    terms and its postfix form all read that one table, so the parse, which runs Spark's
    interpreted higher-order functions, never runs twice in a job.
    """
    checkpoint_dir(requests.sparkSession)
    parsed = parse_queries(normalized_queries(requests))
    return parsed.select("query_text", "normalized", "valid", "terms", "rpn").checkpoint(eager=True)


def valid_requests(requests: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Deduplicated requests whose query normalises to a valid query, with ``normalized``.

    ``texts`` is the table of :func:`parsed_texts` of the same requests, when the caller has it.
    """
    texts = parsed_texts(requests) if texts is None else texts
    mapping = texts.where("valid").select("query_text", "normalized")
    return requests.join(mapping, "query_text")


def valid_parsed(texts: DataFrame) -> DataFrame:
    """One row per valid normalised query of :func:`parsed_texts`: normalized, valid, terms, rpn.

    Texts that normalise alike parse alike, so any one of their rows stands for the query.
    """
    return texts.where("valid").select("normalized", "valid", "terms", "rpn").dropDuplicates(["normalized"])


def query_demand(requests: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Per valid normalised query: requests (rows)."""
    return valid_requests(requests, texts).groupBy("normalized").agg(F.count("*").alias("requests"))


def term_demand(requests: DataFrame) -> DataFrame:
    """Per term asked for: requests holding it at least once, and distinct sessions among them.

    Requests are first collapsed to (query text, session) counts, and texts are normalised and
    parsed once each, so a popular query is exploded into its terms once per session instead of
    once per request.
    """
    texts = parsed_texts(requests)
    mapping = texts.where("valid").select("query_text", F.array_distinct("terms").alias("terms"))
    per_session = requests.where(F.col("query_text").isNotNull()).groupBy("query_text", "session_key").agg(
        F.count("*").alias("_n")
    )
    exploded = per_session.join(mapping, "query_text").select("session_key", "_n", F.explode("terms").alias("term"))
    return exploded.groupBy("term").agg(
        F.sum("_n").cast("long").alias("requests"), F.count_distinct("session_key").cast("long").alias("sessions")
    )


def unknown_terms(demand: DataFrame, records: DataFrame) -> DataFrame:
    """Terms asked for that no segment of the index holds, and whether their lower case is held."""
    known = records.select("term").distinct()
    unknown = demand.join(known, "term", "left_anti")
    lower_known = known.select(F.col("term").alias("_lower"), F.lit(True).alias("lower_known"))
    return unknown.withColumn("_lower", F.lower("term")).join(lower_known, "_lower", "left").select(
        "term", "requests", F.coalesce("lower_known", F.lit(False)).alias("lower_known")
    )


def evaluated_hits(engine: Engine, queries: DataFrame) -> DataFrame:
    """Hit sets of the given valid normalised queries: normalized, doc_id, score, first_pos."""
    ids, hits = evaluated_ids(engine, queries)
    return hits.join(ids.select("_qid", "normalized"), "_qid").drop("_qid")


def evaluated_ids(engine: Engine, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Query ids (normalized, _qid, terms, rpn) and their hits (_qid, doc_id, score, first_pos).

    ``queries`` holds normalised queries; when it already carries their parse (valid, terms,
    rpn, one row per query, as from :func:`valid_parsed`) they are not parsed again.
    """
    if {"valid", "terms", "rpn"} <= set(queries.columns):
        parsed = queries.select("normalized", "valid", "terms", "rpn")
    else:
        parsed = parse_queries(queries.select("normalized").distinct())
    ids = query_ids(parsed)
    return ids, evaluate_query_ids(ids, engine.scored_for(asked_terms(ids)))


def search_text(engine: Engine, query: str | None) -> DataFrame:
    """Ranked articles with snippets for one query string as typed; no rows if it is null or invalid."""
    typed = engine.spark.createDataFrame([(query,)], "query_text string")
    hits = evaluated_hits(engine, normalized_queries(typed)).drop("normalized")
    return rank_hits(engine.shown(hits)).select(*RESULT_COLUMNS)


def result_counts(engine: Engine) -> DataFrame:
    """Per valid normalised query in the log: requests, hits, and hits that can be shown.

    A query is counted over all documents and over those with an article, without a row for each of its hits.
    """
    texts = parsed_texts(engine.requests)
    ids = query_ids(valid_parsed(texts))
    hits = to_hits(engine.scored_for(asked_terms(ids)), ("term",)).checkpoint()
    keys = engine.articles.select("shard_id", "doc_id")
    found = route_ids(hits.select("doc_id").distinct(), engine.shard_starts).join(keys, ["shard_id", "doc_id"], "left_semi")
    showable = hits.join(found.select("doc_id"), "doc_id", "left_semi")
    sides = hits.withColumn("side", F.lit(0)).unionByName(showable.withColumn("side", F.lit(1)))
    counts = count_hits(ids, sides, sides=2).groupBy("_qid").agg(
        F.sum(F.when(F.col("side") == 0, F.col("n"))).alias("hits"), F.sum(F.when(F.col("side") == 1, F.col("n"))).alias("shown")
    )
    return _with_demand(query_demand(engine.requests, texts), ids, counts).select(
        "normalized", F.col("requests").cast("long").alias("requests"), *_or_zero("hits", "shown")
    )


def _or_zero(*columns: str) -> list[F.Column]:
    return [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns]


def _with_demand(demand: DataFrame, ids: DataFrame, per_qid: DataFrame) -> DataFrame:
    return demand.join(ids.select("_qid", "normalized"), "normalized").join(per_qid, "_qid", "left")


def hit_count_estimates(engine: Engine) -> DataFrame:
    """Hit counts per valid logged query for a result-count display.

    Counting over blocks of documents is cheap enough to count every query exactly; only the article
    routing and join of :func:`result_counts` is skipped, so the estimate is the exact count.
    """
    ids = query_ids(valid_parsed(parsed_texts(engine.requests)))
    hits = to_hits(engine.scored_for(asked_terms(ids)), ("term",)).withColumn("side", F.lit(0))
    counts = count_hits(ids, hits).groupBy("_qid").agg(F.sum("n").alias("est_hits"))
    return ids.select("_qid", "normalized").join(counts, "_qid", "left").select("normalized", *_or_zero("est_hits"))


def frequent_queries(requests: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Valid queries holding at least ``min_share`` of all valid requests, with their counts.

    One hash aggregation with map-side combining counts every query; its memory per task is
    bounded by the distinct queries in the task and spills beyond that. The default share sits
    between the 0.1% that must never be reported and the 0.2% that must always be.
    """
    return _share_filter(query_demand(requests), min_share)


def _share_filter(demand: DataFrame, min_share: float) -> DataFrame:
    total = demand.agg(F.sum("requests")).first()[0] or 0
    return demand.where(F.col("requests") >= F.lit(total * min_share)).select(
        "normalized", F.col("requests").cast("long").alias("est_requests")
    )


def distinct_sessions_daily(search_log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct non-null sessions per UTC day, estimated with HyperLogLog++ (relative error ``rsd``)."""
    return search_log.groupBy(utc_day("requested_at").alias("day")).agg(
        F.approx_count_distinct("session_key", rsd).cast("long").alias("est_sessions")
    )


def late_requests(requests: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of request time: requests, those logged more than an hour late, worst delay."""
    delay = (F.unix_micros("logged_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return requests.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(delay > late_after_s).alias("late"),
        F.max(delay).cast("double").alias("max_delay_s"),
    )


def hot_query_results(engine: Engine, n: int, k: int) -> DataFrame:
    """Ranked results (ranks 1..k) of the ``n`` most requested valid queries."""
    texts = parsed_texts(engine.requests)
    demand = query_demand(engine.requests, texts)
    top = demand.orderBy(F.col("requests").desc(), F.col("normalized").asc()).limit(n).select("normalized")
    hits = evaluated_hits(engine, valid_parsed(texts).join(top, "normalized", "left_semi"))
    from quarrydex.operators.rank import rank_within

    best = rank_within(engine.with_article(hits), "normalized", k=k).checkpoint()
    return engine.shown(best).select("normalized", "rank", "doc_id", "score", "first_pos", "url", "title", "snippet")


def shown_articles(engine: Engine) -> DataFrame:
    """The articles that search can show, those in the shard that their id routes to: doc_id, url, title, body."""
    articles = engine.articles.select("doc_id", F.col("shard_id").alias("_own"), "url", "title", "body")
    return route_ids(articles, engine.shard_starts).where("shard_id = _own").select("doc_id", "url", "title", "body")


def ranked_results(engine: Engine, texts: DataFrame, most: DataFrame | None = None) -> RankedResults:
    """The ranked hits with an article of every valid query of :func:`parsed_texts`, each query evaluated once.

    ``most`` (``normalized``, ``most``), if given, says how many results of each query are wanted (null: all).
    """
    ids = query_ids(valid_parsed(texts))
    if most is None:
        ids = ids.withColumn("most", F.lit(None).cast("int"))
    else:
        ids = ids.join(most, "normalized").checkpoint()
    hits = to_hits(engine.scored_for(asked_terms(ids)), ("term",))
    return rank_results(ids, hits.join(shown_articles(engine).select("doc_id"), "doc_id", "left_semi"))


def with_snippets(engine: Engine, ranked: RankedResults) -> DataFrame:
    """The results as they are shown: normalized, rank, doc_id, score, first_pos, url, title, snippet."""
    return with_texts(ranked, shown_articles(engine))


def most_shown(requests: DataFrame) -> DataFrame:
    """``normalized`` and ``most``: the largest limit of a query's ``requests``, null if one has none."""
    unlimited = F.max(F.col("max_results").isNull())
    return requests.groupBy("normalized").agg(F.when(~unlimited, F.max("max_results")).alias("most"))


def query_results(engine: Engine, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results that some request shows, with snippets, and each request's query and limit.

    Results are cut to the largest limit any request of their query asks for (null = all) before article bodies are
    read, and don't grow with the number of requests.
    """
    texts = parsed_texts(requests)
    valid = valid_requests(requests, texts).select("request_id", "normalized", "max_results")
    return with_snippets(engine, ranked_results(engine, texts, most_shown(valid))), valid


def impressions(engine: Engine) -> DataFrame:
    """How often, and how high, the logged requests showed each article that search can show.

    Columns: doc_id, title, impressions, queries, best_rank, mean_rank. Requests are counted by query and limit first, so
    a popular query meets its results once, not once for each request.
    """
    texts = parsed_texts(engine.requests)
    asked = valid_requests(engine.requests, texts).groupBy("normalized", "max_results").agg(F.count("*").alias("n")).checkpoint()
    ranked = ranked_results(engine, texts, most_shown(asked))
    seen = count_showings(ranked, asked.join(ranked.ids.select("_qid", "normalized"), "normalized"))
    none = F.lit(0).cast("long")
    return shown_articles(engine).select("doc_id", "title").join(seen, "doc_id", "left").select(
        "doc_id", "title", F.coalesce("impressions", none).alias("impressions"), F.coalesce("queries", none).alias("queries"),
        "best_rank", "mean_rank",
    )


def completions(requests: DataFrame, k: int) -> DataFrame:
    """The ``k`` most requested valid queries for every beginning of a query: typed, rank, completion, requests.

    Spark cuts each beginning to its best ``k`` before the shuffle, so short beginnings don't gather all queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lengths = F.sequence(F.lit(1), F.length("completion"))
    begun = query_demand(requests).withColumnRenamed("normalized", "completion").select(
        "completion", "requests", F.explode(F.transform(lengths, lambda n: F.left("completion", n))).alias("typed")
    )
    order = Window.partitionBy("typed").orderBy(F.desc("requests"), "completion")
    ranked = begun.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("typed", "rank", "completion", "requests")


def request_answers(requests: DataFrame, results: DataFrame) -> DataFrame:
    """``request_id``, ``normalized`` and ``results``: how many ranks of its query's results a request shows."""
    found = results.groupBy("normalized").agg(F.count("*").alias("_n"))
    shown = F.least(F.coalesce("_n", F.lit(0)), F.greatest("max_results", F.lit(0)).cast("long"))
    everything = F.coalesce("_n", F.lit(0))
    return requests.join(found, "normalized", "left").select(
        "request_id", "normalized", F.when(F.col("max_results").isNull(), everything).otherwise(shown).alias("results")
    )
