"""Trained models are right on documents that they have not seen."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarrydex.llm import jobs

LEAST = {"language": 0.97, "quality": 0.9, "toxicity": 0.9}


def _share(df, condition) -> float:
    return df.where("held_out").agg(F.avg(condition.cast("double"))).first()[0]


def test_held_out_accuracy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).where("lang is not null")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    langs = jobs.identify_languages(spark, tables).join(docs, "doc_id")
    assert _share(langs, F.col("lang_pred") == F.col("lang")) >= LEAST["language"]
    good = jobs.score_quality(spark, tables).join(labels, "doc_id")
    assert _share(good, F.col("predicted") == F.col("quality")) >= LEAST["quality"]
    toxic = jobs.score_toxicity(spark, tables).join(labels, "doc_id")
    assert _share(toxic, F.col("predicted") == F.col("toxic")) >= LEAST["toxicity"]


def test_texts_without_letters_have_no_language(spark, tmp_path):
    from tests.llm.rows import documents

    texts = ["der hund und die katze im haus", "the dog and the cat in the house"] * 20 + ["12 34!", "", None]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "de").otherwise("en"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.identify_languages(spark, str(tmp_path)).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 40, 41, 42)] == ["de", "en", "und", "und", "und"]
