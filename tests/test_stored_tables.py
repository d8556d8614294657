"""Streams, merges, answers, strict parsing and routing, on small rows with results written by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from quarrydex.operators.postings import explode_postings
from quarrydex.operators.routing import route_ids
from quarrydex.plans import log_reports as LR
from quarrydex.sources import index_lines as IL
from quarrydex.sources.sinks import write_table
from tests.conftest import ARTICLE_SCHEMA, INDEX_SCHEMA, LOG_SCHEMA, SHARD_SCHEMA


def _request(number: int, query: str, limit: int | None, day: int = 1):
    at = dt.datetime(2026, 10, day, 12)
    return (number, at, at, "s", "web", query, limit)


def test_answers_follow_each_requests_limit(spark, fixture_engine):
    log = [_request(1, "apple", 1), _request(2, "apple", 3), _request(3, "banana", None), _request(4, "kiwi", 5), _request(5, "(", 5)]
    requests = spark.createDataFrame(log, LOG_SCHEMA)
    results, asked = LR.query_results(fixture_engine, requests)
    results = results.checkpoint()
    ranked = {(r.normalized, r["rank"]): (r.doc_id, r.snippet) for r in results.collect()}
    assert [ranked[k][0] for k in sorted(ranked)] == [12, 13289, 25447, 13288, 25447]
    assert ranked["apple", 1][1].startswith("apple trees flower")
    answers = {r.request_id: r.results for r in LR.request_answers(asked, results).collect()}
    assert answers == {1: 1, 2: 3, 3: 2, 4: 0}


def _articles(spark, rows):
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


@pytest.mark.parametrize(
    ("line", "good"),
    [
        ('{"a":[{"1":["2"]}]}', True),
        ('\t{"a":[{"1":["2"]}]}\t\r', True),
        ('{"a":[{"1":["2"]}]} {"b":[]}', False),
        ('{"a":[{"1":["2"]}]},{"b":[]}', False),
        ('{"a":[{"1":["2"]}]}x}', False),
        ("{'a':[{'1':['2']}]}", False),
        ('{"a":[5]}', False),
        ('{"a":[{"1":"text"}]}', True),
    ],
)
def test_lines_must_hold_one_json_object(spark, line, good):
    lines = spark.createDataFrame([(1, 0, "a", 1, line)], INDEX_SCHEMA)
    assert (IL.quarantine(lines).count() == 0) == good


def test_a_text_that_looks_like_a_list_is_no_position_list(spark):
    lines = spark.createDataFrame([(1, 0, "a", 1, '{"a":[{"1":"[3]"},{"2":[3]},{"4":7}]}')], INDEX_SCHEMA)
    rows = explode_postings(IL.winning_records(lines)).collect()
    assert [(r.doc_id, r.ordinal, r.positions) for r in rows] == [(2, 1, [3])]


def test_large_ids_route_to_the_last_range(spark):
    top = 2**59 - 1
    starts = spark.createDataFrame([(0, 0), (1, top)], SHARD_SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (-1, 0, top - 1, top, top + 1, 2**63 - 1)], "doc_id bigint")
    assert {r.doc_id: r.shard_id for r in route_ids(ids, starts).collect()} == {
        -1: None, 0: 0, top - 1: 0, top: 1, top + 1: 1, 2**63 - 1: 1
    }


def test_partitioned_tables_get_few_files(spark, tmp_path):
    rows = spark.range(20_000).repartition(8).select((F.col("id") % 40).alias("part"), "id")
    write_table(rows, str(tmp_path / "t"), ["part"])
    assert len(glob.glob(os.path.join(str(tmp_path / "t"), "part=*", "part-*.parquet"))) <= 48


def test_top_results_equal_the_start_of_the_full_search(spark, fixture_engine):
    full = fixture_engine.search("apple").orderBy("rank").limit(2).collect()
    assert [tuple(r) for r in fixture_engine.top_k_search("apple", 2).orderBy("rank").collect()] == [tuple(r) for r in full]


