"""Every operator and every pipeline stage handles odd rows, an empty table and clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarrydex.llm import language_id, mixing, personal_data, quality, quality_rules, toxicity
from quarrydex.llm.bpe import encode_and_decode
from quarrydex.llm.fingerprints import fingerprint
from quarrydex.llm.jobs import BYTE_BPE, PIECES, WORD_BPE, tokenizer_file
from quarrydex.llm.near_duplicates import near_duplicates
from quarrydex.llm.token_files import token_checksums, write_token_files
from tests.llm.rows import labels, odd_documents


def _token_files(spark, docs, path):
    write_token_files(docs, path, tokenizer_file(BYTE_BPE), 2)
    return token_checksums(spark, path)


OPERATORS = {
    "token files": _token_files,
    "language": lambda s, d, p: language_id.identify(d, language_id.train(d, language_id.public_pieces(tokenizer_file(PIECES)))),
    "personal data": lambda s, d, p: personal_data.find_personal_data(d),
    "fingerprints": lambda s, d, p: d.select("doc_id", fingerprint("text").alias("fingerprint")),
    "word bpe": lambda s, d, p: encode_and_decode(d, tokenizer_file(WORD_BPE)),
    "quality": lambda s, d, p: quality.score(d, quality.train(d, labels(s))),
    "toxicity": lambda s, d, p: toxicity.score(d, toxicity.train(d, labels(s))),
    "rules": lambda s, d, p: quality_rules.ledger(d),
    "near duplicates": lambda s, d, p: near_duplicates(d),
    "mixing": lambda s, d, p: mixing.sized(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_a_row_for_each_row(spark, tmp_path, name):
    docs = odd_documents(spark)
    found = OPERATORS[name](spark, docs, str(tmp_path / "odd"))
    ids = sorted((r.doc_id for r in found.select("doc_id").collect()), key=str)
    assert ids == sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)
    assert OPERATORS[name](spark, docs.limit(0), str(tmp_path / "empty")).collect() == []


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stage_keeps_columns_and_takes_odd_rows(spark, tmp_path, number):
    stage = corpus_pipeline.STAGES[number][1]
    labels(spark).write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd_documents(spark)
    found = stage(spark, docs, str(tmp_path))
    if number < len(corpus_pipeline.STAGES) - 1:
        assert found.columns == docs.columns
        assert found.where(F.col("size") != "own").count() == 0
    assert found.count() > 0
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pipeline_runs_whole(spark, data_dir):
    found = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert found.count() > 100 and "ids" in found.columns
