"""A prepared search index: stored once from the raw lines, then searched from its own tables alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrydex.functions.text import prefix_of
from quarrydex.operators import postings as P
from quarrydex.operators.routing import route_ids
from quarrydex.plans.engine import Engine
from quarrydex.plans.maintenance import prefixed_postings, read_articles_table
from quarrydex.session import configure
from quarrydex.sources.article_lines import ARTICLE_COLUMNS
from quarrydex.sources.sinks import read_postings, write_postings_by_prefix, write_table
from quarrydex.sources.versions import new_version, newest_version, publish

RANGE_SCHEMA = "shard_id bigint, start_doc_id bigint, end_doc_id bigint"


def store_index(engine: Engine, root: str) -> None:
    """Store the valid postings by prefix, the articles by shard and the shard ranges as a new version below ``root``."""
    version = new_version(root)
    write_postings_by_prefix(prefixed_postings(engine.postings()), os.path.join(version, "postings"))
    write_table(engine.articles.select(*ARTICLE_COLUMNS), os.path.join(version, "articles"), ["shard_id"])
    write_table(engine.shard_map, os.path.join(version, "ranges"))
    publish(engine.spark, version)


class StoredIndex(Engine):
    """The search engine over the newest tables that :func:`store_index` wrote below ``root``.

    It answers all that :class:`Engine` does from postings and articles. A search reads the folders of its terms'
    prefixes and of the shards that its hits lie in; raw lines are not read or decoded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, version = configure(spark), root, newest_version(spark, root)
        self._postings = read_postings(spark, os.path.join(version, "postings"))
        self.articles = read_articles_table(spark, os.path.join(version, "articles"))
        self.shard_map = spark.read.schema(RANGE_SCHEMA).parquet(os.path.join(version, "ranges"))

    def __repr__(self) -> str:
        return f"StoredIndex({self._root!r})"

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def shard_starts(self) -> DataFrame:
        return self.shard_map.select("shard_id", "start_doc_id")

    def postings(self, terms: list[str] | None = None) -> DataFrame:
        if terms is None:
            return self._postings.drop("prefix")
        wanted = dict.fromkeys(terms)
        of_prefix = F.col("prefix").isin(*(prefix_of(F.lit(term)) for term in wanted))
        return self._postings.where(of_prefix & F.col("term").isin(*wanted)).drop("prefix")

    def scored_for(self, terms: DataFrame) -> DataFrame:
        wanted = terms.select(prefix_of("term").alias("prefix"), "term")
        return P.score_postings(self._postings.join(wanted, ["prefix", "term"], "left_semi"))

    def fetch(self, hits: DataFrame, articles: DataFrame | None = None, truncate_body: bool = False) -> DataFrame:
        return super().fetch(hits, self.articles if articles is None else articles, truncate_body)

    def with_article(self, hits: DataFrame) -> DataFrame:
        routed = route_ids(hits, self.shard_starts)
        return routed.join(self.articles.select("shard_id", "doc_id"), ["shard_id", "doc_id"], "left_semi").select(*hits.columns)
