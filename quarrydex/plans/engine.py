"""The search engine over one set of inputs: index lines, article lines, shard map and search log.

Everything is a lazy DataFrame. A query over a few terms only parses the index lines of those
terms' prefix files (the stored lines are clustered by prefix, so the Parquet scan skips the
rest), and article bodies are read only for the hits being shown.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrydex.functions.text import prefix_of, snippet
from quarrydex.operators import boolean, postings as P
from quarrydex.operators.phrases import phrase_hits
from quarrydex.operators.rank import rank_hits, rank_order, top_k
from quarrydex.operators.routing import fetch_articles, route_ids
from quarrydex.session import checkpoint_dir, configure
from quarrydex.sources import article_lines as A
from quarrydex.sources import index_lines as IL
from quarrydex.sources.search_log import dedupe
from quarrydex.sources.shard_map import clean_shard_map
from quarrydex.sources.tables import Inputs

RESULT_COLUMNS = ["rank", "doc_id", "score", "first_pos", "url", "title", "snippet"]


@dataclass
class Engine:
    """Search and inspection over raw inputs."""

    inputs: Inputs

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Engine":
        configure(spark)
        return cls(Inputs.load(spark, tables_dir))

    @property
    def spark(self) -> SparkSession:
        return self.inputs.index_lines.sparkSession

    # Index ---------------------------------------------------------------------------------

    def lines_for(self, terms: list[str] | None) -> DataFrame:
        """Index lines, only those of the terms' prefix files when terms are given."""
        lines = self.inputs.index_lines
        if terms is None:
            return lines
        return self._prefix_filter(lines, terms)

    @staticmethod
    def _prefix_filter(lines: DataFrame, terms: list[str]) -> DataFrame:
        prefix_cols = [prefix_of(F.lit(t)) for t in dict.fromkeys(terms)]
        return lines.where(F.col("prefix").isin(*prefix_cols))

    def records(self, terms: list[str] | None = None) -> DataFrame:
        recs = IL.winning_records(self.lines_for(terms))
        if terms is not None:
            recs = recs.where(F.col("term").isin(*dict.fromkeys(terms)))
        return recs

    def postings(self, terms: list[str] | None = None) -> DataFrame:
        return P.explode_postings(self.records(terms))

    def scored(self, terms: list[str] | None = None) -> DataFrame:
        return P.score_postings(self.postings(terms))

    def scored_for(self, terms: DataFrame) -> DataFrame:
        """Scored postings of many terms (``term``); index lines of other prefixes are not parsed."""
        prefixes = terms.select(prefix_of("term").alias("prefix")).distinct()
        lines = self.inputs.index_lines.join(prefixes, "prefix", "left_semi")
        records = IL.winning_records(lines).join(terms, "term", "left_semi")
        return P.score_postings(P.explode_postings(records))

    def term_hits(self, term: str) -> DataFrame:
        return P.term_hits(self.scored([term]), term)

    def hits(self, expr: boolean.Expr) -> DataFrame:
        """Hit set of an expression tree: one scan of the leaves' prefixes, one aggregation by doc."""
        return boolean.evaluate_scored(expr, self.scored(boolean.leaves(expr)))

    def phrase_hits(self, terms: list[str]) -> DataFrame:
        """Documents that hold the terms side by side: hit columns and ``occurrences``."""
        return phrase_hits(self.postings(terms), terms)

    # Corpus --------------------------------------------------------------------------------

    @cached_property
    def articles(self) -> DataFrame:
        return A.articles(self.inputs.article_lines)

    @property
    def shard_starts(self) -> DataFrame:
        return self.inputs.shard_starts

    @cached_property
    def shard_map(self) -> DataFrame:
        return clean_shard_map(self.inputs.shard_starts)

    @cached_property
    def requests(self) -> DataFrame:
        return dedupe(self.inputs.search_log)

    def fetch(self, hits: DataFrame, articles: DataFrame | None = None, truncate_body: bool = False) -> DataFrame:
        """Each hit with its article, found in the routed shard under the same id.

        Without ``articles``, only the article lines whose leading id matches a routed hit are
        parsed and de-duplicated: a search touches the lines of its hits, never the whole corpus.
        Pass ``articles`` (e.g. :attr:`articles`) when the hits cover most of the corpus anyway.
        """
        if articles is not None:
            arts = A.truncate_body(articles) if truncate_body else articles
            return fetch_articles(hits, arts, self.shard_starts)
        routed = route_ids(hits, self.inputs.shard_starts).where(F.col("shard_id").isNotNull())
        arts = A.articles(A.lines_with_keys(self.inputs.article_lines, routed))
        if truncate_body:
            arts = A.truncate_body(arts)
        return routed.join(arts.select("shard_id", "doc_id", "url", "title", "body"), ["shard_id", "doc_id"])

    def with_article(self, hits: DataFrame) -> DataFrame:
        """The hits that can be shown: their routed shard holds an article under the same id."""
        routed = route_ids(hits, self.inputs.shard_starts).where(F.col("shard_id").isNotNull())
        keys = A.articles(A.lines_with_keys(self.inputs.article_lines, routed)).select("shard_id", "doc_id")
        return routed.join(keys, ["shard_id", "doc_id"], "left_semi").select(*hits.columns)

    def shown(self, hits: DataFrame, truncate_body: bool = False) -> DataFrame:
        """Fetched hits with url, title and snippet; the body is dropped as soon as it is cut."""
        fetched = self.fetch(hits, truncate_body=truncate_body)
        extra = [c for c in hits.columns if c not in ("doc_id", "score", "first_pos", "shard_id")]
        return fetched.select(
            *extra, "doc_id", "shard_id", "score", "first_pos", "url", "title",
            snippet("body", "first_pos").alias("snippet"),
        )

    # Search --------------------------------------------------------------------------------

    def search(self, expr: boolean.Expr, truncate_body: bool = False) -> DataFrame:
        """Ranked articles with snippets for an expression, no limit."""
        return rank_hits(self.shown(self.hits(expr), truncate_body)).select(*RESULT_COLUMNS)

    def top_k_search(self, expr: boolean.Expr, k: int) -> DataFrame:
        """The ``k`` best articles; hits are cut to ``k`` before any article text is read for the result."""
        checkpoint_dir(self.spark)
        best = top_k(self.with_article(self.hits(expr)), k).checkpoint()
        return self.shown(best).select(*RESULT_COLUMNS)

    # Parameters derived from the data ----------------------------------------------------

    def hot_terms(self, n: int) -> list[str]:
        """The ``n`` terms with the most list entries over all segments (ties by term)."""
        return hot_terms(self.inputs.index_lines, n)


def hot_terms(index_lines: DataFrame, n: int) -> list[str]:
    """The ``n`` terms with the most list entries over all segments of ``index_lines`` (ties by term)."""
    entries = IL.winning_sizes(index_lines).groupBy("term").agg(F.sum("doc_freq").alias("entries"))
    top = entries.orderBy(F.col("entries").desc(), F.col("term").asc()).limit(n).collect()
    return [r["term"] for r in top]


__all__ = ["Engine", "RESULT_COLUMNS", "hot_terms", "rank_order"]
