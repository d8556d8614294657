"""The corpus pipeline: from raw documents to token ids for training, in five stages.

Toxic documents go, one document of each group of near-copies stays, personal data is taken out, sources are mixed
to their target weights, and the mix is encoded. Each stage takes (spark, docs, sf_dir), where ``docs`` has the
columns of the documents table, and its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarrydex.llm import toxicity
from quarrydex.llm.bpe import encode_and_decode
from quarrydex.llm.chunks import short_batches
from quarrydex.llm.jobs import TOXIC_SCORE, WORD_BPE, tokenizer_file
from quarrydex.llm.mixing import mix
from quarrydex.llm.near_duplicates import keep_one_of_each_group
from quarrydex.llm.personal_data import sanitise
from quarrydex.session import configure, scratch_path
from quarrydex.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the toxicity model, learned from ``labels``, rejects."""
    short_batches(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.reject(docs, model, TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    short_batches(spark)
    return keep_one_of_each_group(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace identifiers, and remove or generalise the words that disclose them."""
    return sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target weight."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with digests of the ids and of the text they decode to."""
    short_batches(spark)
    return encode_and_decode(docs, tokenizer_file(WORD_BPE), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result of the last one is read from where it was written."""
    docs = read_table(configure(spark), sf_dir, "documents")
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
