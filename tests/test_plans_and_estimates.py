"""Plan shape (pruning, no Python UDF or cartesian product) and the error bounds of estimates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import quarrydex.jobs as J
from quarrydex.plans.engine import Engine


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_lookup_pushes_prefix_to_scan(spark, data_dir):
    engine = Engine.from_dir(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(engine.term_hits("with"))
    assert "PushedFilters: [IsNotNull(prefix), In(prefix, [wi])]" in plan or "EqualTo(prefix,wi)" in plan


def test_search_plan_stays_in_the_jvm(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    engine = Engine.from_dir(spark, tables)
    plan = plan_text(engine.shown(engine.hits(J.flagship_expression(["a", "e", "o", "i"]))))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_query_frequency_thresholds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {r.normalized: r.requests for r in J.result_count_per_query(spark, tables).collect()}
    total = sum(exact.values())
    est = {r.normalized: r.est_requests for r in J.approx_query_frequency(spark, tables).collect()}
    for q, n in exact.items():
        if n >= 0.002 * total:
            assert q in est
        if n < 0.001 * total:
            assert q not in est
    for q, n in est.items():
        assert abs(n - exact[q]) <= 0.0005 * total


def test_distinct_sessions_within_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    log = spark.read.parquet(os.path.join(tables, "search_log.parquet"))
    from quarrydex.plans.log_reports import utc_day

    exact = {
        r.day: r.n for r in log.groupBy(utc_day("requested_at").alias("day")).agg(F.count_distinct("session_key").alias("n")).collect()
    }
    for r in J.approx_distinct_sessions_daily(spark, tables).collect():
        n = exact[r.day]
        assert abs(r.est_sessions - n) <= (2 if n < 100 else 0.02 * n)


def test_hit_estimates_match_result_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    exact = {r.normalized: r.hits for r in J.result_count_per_query(spark, tables).collect()}
    est = {r.normalized: r.est_hits for r in J.approx_hit_count(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for q, n in exact.items():
        assert abs(est[q] - n) <= (5 if n < 100 else 0.05 * n)
