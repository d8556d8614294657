"""Jobs whose work must grow with the tables and not with every pair of a query or row and a document."""

from __future__ import annotations

import datetime as dt
import glob
import os
import quarrydex.sources.search_log as SL
from quarrydex.plans import log_reports as LR
from tests.conftest import LOG_SCHEMA, make_engine

# Requests made up for these tests.
DAY = dt.datetime(2026, 10, 1, 12)
QUERIES = ["apple", "apple or banana", "apple not banana", "(apple and cherry) or banana", "unknown", "Apple", "apple and ("]
LOG = [(i, DAY, DAY, None, "web", q, None) for i, q in enumerate(QUERIES)]


def test_counts_of_logged_queries(spark):
    engine = make_engine(spark, log_rows=LOG)
    counts = {r.normalized: (r.requests, r.hits, r.shown) for r in LR.result_counts(engine).collect()}
    assert counts == {
        "apple": (1, 4, 4), "apple or banana": (1, 5, 5), "apple not banana": (1, 3, 3),
        "(apple and cherry) or banana": (1, 4, 4), "unknown": (1, 0, 0), "Apple": (1, 0, 0),
    }
    assert {r.normalized: r.est_hits for r in LR.hit_count_estimates(engine).collect()} == {q: c[1] for q, c in counts.items()}


def test_long_log_is_deduplicated_in_more_shares(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SL, "BYTES_PER_TASK", 100)
    path = str(tmp_path / "log")
    spark.createDataFrame(LOG + LOG, LOG_SCHEMA).write.parquet(path)
    kept = SL.dedupe(spark.read.parquet(path))
    assert kept.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert kept.count() == len(LOG)
