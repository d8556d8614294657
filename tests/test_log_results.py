"""Results, impressions and completions of logged queries, against rows written by hand."""

from __future__ import annotations

import datetime

from quarrydex.plans.log_reports import completions, impressions, parsed_texts, ranked_results, search_text, with_snippets
from tests.conftest import make_engine


def log(*requests: tuple[str | None, int | None]) -> list[tuple]:
    """Made-up requests (query, limit)."""
    at = datetime.datetime(2026, 10, 1)
    return [(i, at, at, None, "web", query, limit) for i, (query, limit) in enumerate(requests)]


def test_results_are_those_of_each_query(spark):
    engine = make_engine(spark, log_rows=log(("apple", 1), (' "apple"', 2), ("cherry", None), ("nothing", 3), ("apple and", 3), (None, 1)))
    stored = with_snippets(engine, ranked_results(engine, parsed_texts(engine.requests))).collect()
    expected = {("apple", *r) for r in search_text(engine, "apple").collect()} | {("cherry", *r) for r in search_text(engine, "cherry").collect()}
    assert {tuple(r) for r in stored} == expected and len(stored) == 6


def test_impressions_count_each_request(spark):
    # "apple" ranks 12, 13289, 25447, 56290341; "cherry" ranks 13289, 56290341.
    requests = log(("apple", 1), ("apple ", 2), ("apple", 0), ("cherry", None), ("cherry", 1), ("apple and", 9))
    engine = make_engine(spark, log_rows=requests + requests[:2])
    rows = {r.doc_id: (r.title, r.impressions, r.queries, r.best_rank, r.mean_rank) for r in impressions(engine).collect()}
    assert rows == {
        12: ("Apple", 2, 1, 1, 1.0), 13288: ("Banana", 0, 0, None, None), 13289: ("Orchard", 3, 2, 1, 4 / 3),
        25447: ("Breakfast", 0, 0, None, None), 56290341: ("Pie", 1, 1, 2, 2.0),
    }


def test_completions_of_every_beginning(spark):
    engine = make_engine(spark, log_rows=log(*[("ab", None)] * 2, *[("a or b", 1)] * 2, ("abé", 1), ("B", 1), ("a or", 1)))
    rows = sorted((r.typed, r.rank, r.completion, r.requests) for r in completions(engine.requests, 2).collect())
    assert rows == [
        ("B", 1, "B", 1), ("a", 1, "a or b", 2), ("a", 2, "ab", 2), ("a ", 1, "a or b", 2), ("a o", 1, "a or b", 2),
        ("a or", 1, "a or b", 2), ("a or ", 1, "a or b", 2), ("a or b", 1, "a or b", 2), ("ab", 1, "ab", 2), ("ab", 2, "abé", 1),
        ("abé", 1, "abé", 1),
    ]
