"""Loading the four input tables of the engine from one folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one deployment: index lines, article lines, shard starts and search log."""

    index_lines: DataFrame
    article_lines: DataFrame
    shard_starts: DataFrame
    search_log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(
            index_lines=read_table(spark, tables_dir, "index_lines"),
            article_lines=read_table(spark, tables_dir, "article_lines"),
            shard_starts=read_table(spark, tables_dir, "shard_starts"),
            search_log=read_table(spark, tables_dir, "search_log"),
        )
