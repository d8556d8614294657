"""Golden results of the Boolean operators, routing, snippets and result lines on five articles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarrydex import And, Not, Or
from quarrydex.operators.rank import rank_hits
from quarrydex.operators.routing import route_ids
from tests.conftest import make_engine


def ranked(engine, expr):
    rows = rank_hits(engine.hits(expr)).orderBy("rank").collect()
    return [(r.doc_id, round(r.score, 6), r.first_pos) for r in rows]


CASES = [
    ("apple", [(12, 100, 0), (13289, 75, 43), (25447, 50, 16), (56290341, 25, 17)]),
    ("banana", [(13288, 100, 0), (25447, 50, 2)]),
    ("cherry", [(13289, 100, 68), (56290341, 50, 0)]),
    ("Apple", []),
    (And("apple", "banana"), [(25447, 100, 2)]),
    (And("banana", "cherry"), []),
    (Or("apple", "banana"), [(12, 100, 0), (13288, 100, 0), (25447, 100, 2), (13289, 75, 43), (56290341, 25, 17)]),
    (Not("apple", "banana"), [(12, 100, 0), (13289, 75, 43), (56290341, 25, 17)]),
    (Not("banana", "apple"), [(13288, 100, 0)]),
    (Or("apple", "apple"), [(12, 200, 0), (13289, 150, 43), (25447, 100, 16), (56290341, 50, 17)]),
    (And("apple", "apple"), [(12, 200, 0), (13289, 150, 43), (25447, 100, 16), (56290341, 50, 17)]),
    (And(Or("banana", "cherry"), "apple"), [(13289, 175, 43), (25447, 100, 2), (56290341, 75, 0)]),
    (Or(Not("apple", "banana"), "cherry"), [(13289, 175, 43), (12, 100, 0), (56290341, 75, 0)]),
    (Not("apple", Or("banana", "cherry")), [(12, 100, 0)]),
    (
        Or(Or("apple", "banana"), "cherry"),
        [(13289, 175, 43), (12, 100, 0), (13288, 100, 0), (25447, 100, 2), (56290341, 75, 0)],
    ),
    (Or("apple", And("banana", "cherry")), [(12, 100, 0), (13289, 75, 43), (25447, 50, 16), (56290341, 25, 17)]),
    (
        And(Or("apple", "banana"), Or("apple", "cherry")),
        [(13289, 250, 43), (12, 200, 0), (25447, 150, 2), (56290341, 100, 0)],
    ),
    (And("apple", "banana", "apple"), [(25447, 150, 2)]),
]


@pytest.mark.parametrize("expr,expected", CASES, ids=[repr(c[0]) for c in CASES])
def test_expressions(fixture_engine, expr, expected):
    assert ranked(fixture_engine, expr) == expected


def test_routing_boundaries(spark, fixture_engine):
    ids = spark.createDataFrame([(i,) for i in (11, 12, 13288, 13289, 25447, 56290340, 56290341)], "doc_id bigint")
    got = dict(route_ids(ids, fixture_engine.inputs.shard_starts).select("doc_id", "shard_id").collect())
    assert got == {11: None, 12: 0, 13288: 0, 13289: 1, 25447: 2, 56290340: 135, 56290341: 135}


def test_result_lines(fixture_engine):
    results = fixture_engine.search("apple").orderBy("rank").collect()
    lines = [f"[{r.url}, {r.title}, {r.snippet}]" for r in results]
    assert lines == [
        "[u/12, Apple, apple trees flower in spring a]",
        "[u/13289, Orchard, n the northern hill grows one apple variety and a sour cherr]",
        "[u/25447, Breakfast, a banana and an apple, sliced for breakfast]",
        "[u/56290341, Pie, cherry pie beats apple]",
    ]
    assert [r["rank"] for r in results] == [1, 2, 3, 4]


def test_truncated_body_snippet(fixture_engine):
    rows = {r.doc_id: r.snippet for r in fixture_engine.search("apple", truncate_body=True).collect()}
    assert rows[25447] == "a banana and an apple"


def test_top_k_is_prefix_of_search(fixture_engine):
    full = [tuple(r) for r in fixture_engine.search(Or("apple", "cherry")).orderBy("rank").collect()]
    top = [tuple(r) for r in fixture_engine.top_k_search(Or("apple", "cherry"), 2).orderBy("rank").collect()]
    assert top == full[:2]


def test_one_letter_term_and_missing_prefix(spark):
    # Made-up index lines for the test.
    lines = [(1, 0, "a", 1, '{"a":[{"12":["5"]}]}'), (2, 0, "zz", 1, '{"zz":[]}')]
    engine = make_engine(spark, index_lines=lines)
    assert [tuple(r) for r in engine.term_hits("a").collect()] == [(12, 100.0, 5)]
    assert engine.term_hits("qq").count() == 0
    assert engine.term_hits("zz").count() == 0


def test_snippet_counts_code_points_and_past_end(spark):
    # Made-up article with an emoji before the match and a position past the end of the body.
    arts = [(1, 0, 1, "12,u,t,\U0001F600 apple pie"), (2, 0, 2, "13,u,t,short")]
    lines = [(1, 0, "ap", 1, '{"apple":[{"12":["2"]},{"13":["400"]}]}')]
    engine = make_engine(spark, index_lines=lines, article_lines=arts, shard_starts=[(0, 0)])
    rows = {r.doc_id: r.snippet for r in engine.shown(engine.term_hits("apple")).collect()}
    assert rows == {12: "\U0001F600 apple pie", 13: ""}


def test_repeated_posting_counts_twice_and_bad_entries_keep_ordinals(spark):
    # Made-up list: entry 1 is repeated, entry 2 has a non-numeric id, entry 3 no positions.
    lines = [(1, 0, "ap", 1, '{"apple":[{"12":["0"]},{"12":["9"]},{"13x":["1"]},{"14":[]},{"15":["3.0"]}]}')]
    engine = make_engine(spark, index_lines=lines)
    scored = {(r.ordinal, r.doc_id): r.score for r in engine.scored().collect()}
    assert scored == {(0, 12): 100.0, (1, 12): 80.0, (4, 15): 20.0}
    hits = {r.doc_id: (r.score, r.first_pos) for r in engine.term_hits("apple").collect()}
    assert hits == {12: (180.0, 0), 15: (20.0, 3)}


def test_malformed_lines_are_quarantined(spark):
    from quarrydex.sources.index_lines import quarantine, winning_records

    # Made-up damaged lines for the test.
    lines = [
        (1, 0, "ap", 1, ""),
        (2, 0, "ap", 2, '{"apple":[{"12":["0"]}'),
        (3, 0, "ap", 3, "[1, 2]"),
        (4, 0, "ap", 4, '{"apple": 5}'),
        (5, 0, "ap", 5, '{"apple":[{"12":"7"}]}'),
        (6, 0, "ap", 6, '{"apple":[{"13":["1"]}]}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, segment int, prefix string, line_no int, line string")
    assert sorted(r.line_id for r in quarantine(df).collect()) == [1, 2, 3, 4]
    winners = [(r.term, r.line_id, r.doc_freq) for r in winning_records(df).collect()]
    assert winners == [("apple", 5, 1)]


def test_keyword_snippets(spark, fixture_engine):
    from quarrydex.functions.text import collapsed_context, keyword_context, spaced_offset

    arts = fixture_engine.articles
    for kw, expected in [("banana", "25447 -> ...a banana and an apple, sliced f..."),
                         ("cherry", "13289 -> ...s one apple variety and a sour cherry for jam...")]:
        o = spaced_offset("body", F.lit(kw))
        text = F.concat(F.col("doc_id").cast("string"), F.lit(" -> ..."), keyword_context("body", o), F.lit("..."))
        got = [r[0] for r in arts.where(o >= 0).select(text).collect()]
        assert got == [expected]
    lines = fixture_engine.inputs.article_lines
    for kw, expected in [("banana", "25447 -> ... banana and an apple, sliced f..."),
                         ("cherry", "13289 -> ...s one apple variety and a sour...")]:
        o = spaced_offset("line", F.lit(kw))
        text = F.concat(F.substring_index("line", ",", 1), F.lit(" -> ..."), collapsed_context("line", o), F.lit("..."))
        got = [r[0] for r in lines.where(o >= 0).select(text).collect()]
        assert got == [expected]


def test_order_of_positions_is_that_of_the_listed_numbers(spark):
    from quarrydex.operators.postings import first_position

    # Made-up positions: 2.9 comes before 2.1, although both are truncated to 2.
    lines = [(1, 0, "ap", 1, '{"apple":[{"12":["2.9","2.1"]},{"13":["2.1","2.9"]},{"14":[7]},{"15":["9","10"]},{"16":["3","1","4"]}]}')]
    rows = first_position(make_engine(spark, index_lines=lines).records()).collect()
    assert {r.doc_id: (r.first_pos, r.min_pos, r.in_order) for r in rows} == {
        12: (2, 2, False), 13: (2, 2, True), 14: (7, 7, True), 15: (9, 9, True), 16: (3, 1, False)
    }
