"""Jobs over the ``documents`` table, one function of (spark, tables_dir) each.

They apply the operators of this package with production parameters to the whole table and return one row
for each document. Tokenizer files come from the folder named by ``TOKENIZER_DIR`` unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrydex.llm import language_id, mixing, personal_data, quality, quality_rules, toxicity
from quarrydex.llm.bpe import encode_and_decode
from quarrydex.llm.chunks import short_batches
from quarrydex.llm.near_duplicates import near_duplicates
from quarrydex.llm.samples import held_out
from quarrydex.llm.simhash import similar_documents
from quarrydex.llm.token_files import token_checksums, write_token_files
from quarrydex.session import checkpoint_dir, configure, scratch_path
from quarrydex.sources.tables import read_table

BYTE_BPE, WORD_BPE, PIECES = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
END_ID = 2
TOXIC_SCORE, GOOD_SCORE = 0.5, 0.3


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(short_batches(configure(spark)), tables_dir, "documents")


def write_and_check_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all texts into token files, and read back where each document lies and its ids' checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(_documents(spark, tables_dir), path, tokenizer_file(BYTE_BPE), END_ID)
    return token_checksums(spark, path)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each text, by a model of the texts of known language outside the held-out fold."""
    docs = _documents(spark, tables_dir)
    model = language_id.train(docs, language_id.public_pieces(tokenizer_file(PIECES)))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identifiers in each text, counted by kind, and with them the words that disclose them."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))

    def count(number: int) -> F.Column:
        return F.size(F.filter("base", lambda span: span["kind"] == number)).cast("long")

    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.BASE_KINDS)),
        F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )


def encode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each text under the word-level vocabulary, and the text they decode to, as digests."""
    return encode_and_decode(_documents(spark, tables_dir), tokenizer_file(WORD_BPE))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each text, learned from trusted good texts and unlabelled ones."""
    docs = _documents(spark, tables_dir)
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score(docs.select("doc_id", "text"), model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each text, learned from the labels outside the held-out fold."""
    docs = _documents(spark, tables_dir)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model).withColumnRenamed("toxicity", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rule ledger of all texts, and read back which texts the latest policy keeps."""
    path = scratch_path(spark, "rule-ledger")
    quality_rules.ledger(_documents(spark, tables_dir)).write.parquet(path)
    entries = spark.read.parquet(path)
    return entries.select(
        "doc_id",
        *quality_rules.MEASURES,
        (~quality_rules.passes(1)).alias("base_failed"),
        quality_rules.passes(max(quality_rules.POLICIES)).alias("kept"),
        "failures",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to, by shingles of three words."""
    groups = near_duplicates(_documents(spark, tables_dir), shingle_words=3, threshold=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def group_similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit fingerprint of each text, and the group of near-identical fingerprints it belongs to."""
    found = similar_documents(_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, with its source's size and target."""
    checkpoint_dir(spark)
    docs = _documents(spark, tables_dir).select("doc_id", "text", "source")
    rows = mixing.sized(docs).select("doc_id", "source", "size", "draw").checkpoint()
    counted = mixing.count_copies(rows, mixing.plan_mix(rows, mixing.source_targets(rows)))
    return counted.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
