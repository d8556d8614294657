"""Written tables and text files read back to what was written."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import quarrydex.jobs as J
from quarrydex.operators.postings import explode_postings
from quarrydex.plans.engine import Engine


def test_postings_by_prefix_round_trip_and_pruning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="post-"), "postings")
    back = J.write_postings_by_prefix(spark, tables, out)
    want = J.explode_postings(spark, tables)
    cols = ["segment", "term", "ordinal", "doc_freq", "doc_id", "first_pos", "positions"]
    assert back.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert back.count() == want.count()
    assert back.where(F.col("prefix") != F.lower(F.substring("term", 1, 2))).count() == 0
    plan = back.where(F.col("prefix") == "th")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(prefix" in plan and "(prefix" in plan


def test_results_folder_in_rank_order(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="res-"), "results")
    results = J.write_results(spark, tables, out_dir=out)
    want = [r.line for r in results.orderBy("rank").collect()]
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    got = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            got.extend(line.rstrip("\n") for line in fh)
    assert got == want


def test_hits_table_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    back = J.write_hits(spark, tables, out_dir=os.path.join(tempfile.mkdtemp(prefix="hits-"), "hits"))
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "double", "int"]
    want = J.nested_boolean(spark, tables)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_merges_are_idempotent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    from quarrydex.sources import article_lines as A

    engine = Engine.from_dir(spark, tables)
    stored = J.upsert_articles(spark, tables, os.path.join(tempfile.mkdtemp(prefix="art-"), "a"))
    assert stored.exceptAll(A.articles(engine.inputs.article_lines)).count() == 0
    assert A.articles(engine.inputs.article_lines).exceptAll(stored).count() == 0
    log = J.dedupe_search_log(spark, tables, os.path.join(tempfile.mkdtemp(prefix="log-"), "r"))
    assert log.count() == log.select("request_id").distinct().count()
    assert log.count() == engine.inputs.search_log.select("request_id").distinct().count()
    seg = J.upsert_index_segment(spark, tables, os.path.join(tempfile.mkdtemp(prefix="seg-"), "s"))
    want = J.score_postings(spark, tables)
    assert seg.exceptAll(want).count() == 0 and want.exceptAll(seg).count() == 0
