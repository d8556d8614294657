"""Stored index, phrases, segments, suggestions and index comparison, against results written by hand."""

from __future__ import annotations

import datetime
import itertools

import pytest

from quarrydex import And, Not, Or
from quarrydex.operators.rank import rank_hits
from quarrydex.operators.suggest import closest_terms
from quarrydex.plans.log_reports import query_results, search_text
from quarrydex.plans.segments import hits_by_segment, merge_segments
from quarrydex.plans.stored_index import StoredIndex, store_index
from tests.conftest import INDEX_SCHEMA, make_engine

EXPRESSIONS = ["apple", And("apple", "banana"), Not(Or("apple", "banana"), "cherry"), "unknown", "q"]


def log(*queries: str | None) -> list[tuple]:
    """Made-up requests, one per query text."""
    at = datetime.datetime(2026, 10, 1)
    return [(i, at, at, None, "web", query, None) for i, query in enumerate(queries)]


def results(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_stored_index_answers_like_the_raw_lines(spark, tmp_path, fixture_engine, capsys):
    store_index(fixture_engine, str(tmp_path))
    stored = StoredIndex(spark, str(tmp_path))
    for expr in EXPRESSIONS:
        assert results(stored.search(expr)) == results(fixture_engine.search(expr))
    assert results(stored.top_k_search("apple", 2)) == results(fixture_engine.top_k_search("apple", 2))
    assert results(search_text(stored, "apple and banana")) == results(stored.search(And("apple", "banana")))
    requests = make_engine(spark, log_rows=log("apple", "cherry or apple", "nothing")).requests
    assert results(query_results(stored, requests)[0]) == results(query_results(fixture_engine, requests)[0])
    stored.hits("apple").explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(prefix" in plan or "PartitionFilters: [(prefix" in plan
    # A later version replaces what is found, but not under a reader that is already open.
    store_index(make_engine(spark, index_lines=[]), str(tmp_path))
    assert StoredIndex(spark, str(tmp_path)).search("apple").count() == 0 and stored.search("apple").count() == 4


def test_unpublished_versions_are_not_opened(spark, tmp_path, fixture_engine):
    with pytest.raises(FileNotFoundError):
        StoredIndex(spark, str(tmp_path))
    store_index(fixture_engine, str(tmp_path))
    (tmp_path / "version-99999999999999999999").mkdir()
    assert StoredIndex(spark, str(tmp_path)).search("apple").count() == 4


@pytest.mark.parametrize("query", ['"apple and banana"', " (apple   and\tbanana) ", "apple and banana"])
def test_search_from_text(fixture_engine, query):
    assert results(search_text(fixture_engine, query)) == results(fixture_engine.search(And("apple", "banana")))


@pytest.mark.parametrize("query", [None, "", "apple and", "(apple", "Apple"])
def test_invalid_texts_find_nothing(fixture_engine, query):
    assert search_text(fixture_engine, query).collect() == []


def test_phrases(spark):
    # Made-up lists: positions out of order, split over segments and repeated; "é" counts as one character.
    body = "é bé é bé é bé x"
    lines = [
        (1, 0, "é", 1, '{"é":[{"1":["10","0"]},{"2":["0"]}]}'), (2, 1, "é", 1, '{"é":[{"1":["5","5"]}]}'),
        (3, 0, "bé", 1, '{"bé":[{"1":["12","2","7"]},{"2":["3"]}]}'), (4, 0, "x", 1, '{"x":[{"1":["15"]},{"3":["0"]}]}'),
    ]
    arts = [(i, 0, i, f"{i},u,t,{body}") for i in (1, 2, 3)]
    engine = make_engine(spark, index_lines=lines, article_lines=arts, shard_starts=[(0, 0)])

    def found(*terms: str) -> list[tuple]:
        return [tuple(r) for r in engine.phrase_hits(list(terms)).select("doc_id", "first_pos", "occurrences").collect()]

    assert found("é", "bé") == [(1, 0, 3)] and found("bé", "é") == [(1, 2, 2)]
    assert found("é", "bé", "é", "bé") == [(1, 0, 2)] and found("bé", "x") == [(1, 12, 1)]
    assert found("x", "é") == [] == found("é", "unknown") == found("é", "é")
    scores = {r.doc_id: r.score for r in engine.hits(And("é", "bé", "é")).collect()}
    assert engine.phrase_hits(["é", "bé", "é"]).first().score == scores[1]
    assert [r.occurrences for r in rank_hits(engine.shown(engine.phrase_hits(["é", "bé"]))).collect()] == [3]
    with pytest.raises(ValueError):
        engine.phrase_hits(["é"])


# Made-up segments: document 1 is in all three, its newest version lost "old"; 2 has no valid posting in segment 3.
SEGMENT_LINES = [
    (1, 1, "ol", 1, '{"old":[{"1":["4"]},{"2":["0"]}]}'),
    (2, 1, "wo", 1, '{"word":[{"1":["0"]},{"2":["9","4"]},{"4":["1"]}]}'),
    (3, 2, "wo", 1, '{"word":[{"1":["7"]}]}'),
    (4, 3, "wo", 1, '{"word":[{"3":["5"]},{"1":["6","2.0","6"]},{"3":["1","5"]},{"2":[]}]}'),
    (5, 3, "wo", 2, '{"word":[{"9":["0"]}]}'),
]
SEGMENT_SCHEMA = INDEX_SCHEMA.replace("segment int", "segment bigint")


def test_segments_are_searched_on_their_own(spark):
    lines = spark.createDataFrame(SEGMENT_LINES, SEGMENT_SCHEMA)
    found = results(hits_by_segment(lines, Not("word", "old")).select("segment", "doc_id", "first_pos"))
    assert found == [(1, 4, 1), (2, 1, 7), (3, 1, 6), (3, 3, 1)]
    rest = results(hits_by_segment(lines.where("segment != 1"), Not("word", "old")).select("segment", "doc_id", "first_pos"))
    assert rest == found[1:]
    assert results(hits_by_segment(lines, And("word", "old")).select("segment", "doc_id", "score")) == [(1, 1, 200.0), (1, 2, 200 * 7 / 12)]


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_suggestions_are_the_closest_terms(spark):
    import random

    # Made-up terms over few letters, short and long, so that many lie close to each other.
    draw = random.Random(3)
    known = {"".join(draw.choices("abé", k=draw.choice([1, 2, 3, 6, 11, 14]))): draw.randrange(1, 4) for _ in range(150)}
    wanted = {"".join(draw.choices("abéxA", k=draw.choice([1, 3, 6, 11, 13]))) for _ in range(80)}
    for term in list(known)[:60]:
        at = draw.randrange(len(term))
        wanted |= {term[:at] + term[at + 1 :] + "x", "xx" + term, term + "yy", term.upper()}
    wanted -= known.keys()
    expected = {}
    for term in wanted:
        distance, documents, best = min((plain_distance(term.lower(), k), -n, k) for k, n in known.items())
        if distance <= 2:
            expected[term] = (best, distance, -documents)
    asked = spark.createDataFrame([(t,) for t in wanted], "term string")
    found = closest_terms(asked, spark.createDataFrame(list(known.items()), "term string, documents bigint"))
    assert {r.term: (r.suggestion, r.distance, r.documents) for r in found.collect()} == expected
    assert 20 < len(expected) < len(wanted)
