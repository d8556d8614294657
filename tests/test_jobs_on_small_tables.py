"""Jobs run from a folder of tables, against results written by hand."""

from __future__ import annotations

import datetime

import pytest

import quarrydex.jobs as J
from tests.conftest import ARTICLE_SCHEMA, INDEX_SCHEMA, LOG_SCHEMA, SHARD_SCHEMA

# A made-up deployment. Shards begin at 10, 20 and 40, so article 20 lies in a wrong file, and 3 in none.
LONG_LINE = "x" * 40 + " apple " + "y" * 40
TABLES = {
    "index_lines": (INDEX_SCHEMA, [
        (1, 0, "ap", 1, '{"apple":[{"12":["3"]},{"20":["0"]},{"3":["0"]},{"99x":["1"]}]}'),
        (2, 0, "ap", 2, '{"apple":[{"12":["1"]}]}'),
        (3, 0, "ap", 3, '{"Apt":[{"12":["0"]}],"apt":[{"12":["0"]}]}'),
        (4, 0, "ap", 4, ""),
        (5, 1, "ap", 1, '{"apple":[{"30":["4"]}]}'),
        (6, 1, "pi", 1, '{"Pie":[{"30":["10"]}]}'),
        (7, 0, "a", 1, '{"a":[{"12":["9"]}]}'),
    ]),
    "article_lines": (ARTICLE_SCHEMA, [
        (1, 0, 1, "12,u/12,Twelve,An apple a day, keeps"),
        (2, 0, 2, "12,u/late,Late,a later line"),
        (3, 0, 3, "20,u/20,Stray,apple tart"),
        (4, 1, 1, "30,u/30,Thirty,Hot apple Pie here"),
        (5, 1, 2, "three,fields,only"),
        (6, 1, 3, ""),
        (7, 1, 4, " 31,u,t,padded id"),
        (8, 1, 5, LONG_LINE),
    ]),
    "shard_starts": (SHARD_SCHEMA, [(0, 10), (1, 20), (2, 40)]),
    "search_log": (LOG_SCHEMA, [
        (i, datetime.datetime(2026, 10, 1), datetime.datetime(2026, 10, 1), session, "web", query, None)
        for i, session, query in [
            (1, "s1", "apple and pie"), (1, "s1", "apple and pie"), (2, "s1", "apple and  apple"), (3, None, "Pie"),
            (4, "s2", "apple and"), (5, "s2", None), (6, "s3", "APPLE"), (7, "s1", "Pie"), (8, "s2", "apple and  apple"),
            (9, None, "apple and  apple"),
        ]
    ]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.mark.parametrize("term, found", [("apple", [1, 2, 3, 4, 5]), ("APt", [1, 2, 3, 4, 5]), ("A", [7]), ("zebra", [])])
def test_scan_prefix(spark, tables, term, found):
    stored = {line[0]: line for line in TABLES["index_lines"][1]}
    assert rows(J.scan_prefix(spark, tables, term)) == [stored[i] for i in found]


@pytest.mark.parametrize("term, found", [("apple", [(0, 1, 4), (1, 5, 1)]), ("Apple", []), ("Apt", [(0, 3, 1)])])
def test_lookup_term(spark, tables, term, found):
    assert rows(J.lookup_term(spark, tables, term)) == found


def test_lines_that_are_no_articles(spark, tables):
    found = rows(J.article_line_quarantine(spark, tables), "line_id", "repeat")
    assert found == [(2, True), (5, False), (6, False), (7, False), (8, False)]


def test_uppercase_keys(spark, tables):
    assert rows(J.uppercase_index_keys(spark, tables)) == [(0, "Apt", "apt", True), (1, "Pie", "pie", False)]


def test_index_against_text(spark, tables):
    index_only = {("apple", 3), ("Apt", 12), ("apt", 12), ("Pie", 30)}
    text_only = {("an", 12), ("day", 12), ("keeps", 12), ("tart", 20), ("hot", 30), ("pie", 30), ("here", 30)}
    expected = {(*pair, "index_only") for pair in index_only} | {(*pair, "text_only") for pair in text_only}
    found = J.index_text_drift(spark, tables).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_hits_that_cannot_be_shown(spark, tables):
    assert rows(J.dangling_hits(spark, tables, "apple")) == [(20, 1, True), (3, None, False)]
    assert rows(J.search_all_terms_report(spark, tables)) == [
        ("Apt", 1, 1, 12), ("Pie", 1, 1, 30), ("a", 1, 1, 12), ("apple", 4, 2, 12), ("apt", 1, 1, 12),
    ]


def test_terms_that_users_ask_for(spark, tables):
    assert rows(J.query_terms(spark, tables)) == [
        ("APPLE", 0, "APPLE"), ("Pie", 0, "Pie"), ("apple and apple", 0, "apple"), ("apple and apple", 1, "apple"),
        ("apple and pie", 0, "apple"), ("apple and pie", 1, "pie"),
    ]
    assert rows(J.query_term_demand(spark, tables)) == [("APPLE", 1, 1), ("Pie", 2, 1), ("apple", 4, 2), ("pie", 1, 1)]
    assert rows(J.unknown_query_terms(spark, tables)) == [("APPLE", 1, True), ("pie", 1, False)]


def test_results_of_the_most_requested_queries(spark, tables, tmp_path):
    out = str(tmp_path / "hot")
    J.hot_query_results(spark, tables, 1, 5, out_dir=out)
    # The second run replaces the table of the first.
    assert rows(J.hot_query_results(spark, tables, 2, 1, out_dir=out)) == [
        ("Pie", 1, 30, 100.0, 10, "u/30", "Thirty", "Hot apple Pie here"),
        ("apple and apple", 1, 12, 200.0, 3, "u/12", "Twelve", "An apple a day, keeps"),
    ]


def test_keywords_without_the_index(spark, tables, tmp_path):
    assert dict(rows(J.lead_keyword_of_queries(spark, tables))) == {
        "apple and pie": "apple", "apple and  apple": "apple", "Pie": "Pie", "apple and": "apple", "APPLE": "APPLE",
    }
    assert rows(J.keyword_snippet(spark, tables, "apple")) == [
        (12, 0, "12 -> ...An apple a day, keeps..."), (30, 1, "30 -> ...Hot apple Pie here..."),
    ]
    # In the two short lines both sides of the window reach an edge, so nothing is left between them.
    found = [(1, "12 -> ......"), (4, "30 -> ......"), (8, f"{LONG_LINE} -> ...{'x' * 30} apple {'y' * 23}...")]
    texts = dict.fromkeys(range(1, 9), "") | dict(found)
    assert rows(J.keyword_snippet_line(spark, tables, "apple")) == sorted(texts.items())
    assert rows(J.drop_unmatched(spark, tables, "apple")) == found
    out = str(tmp_path / "snippets")
    assert rows(J.write_snippets(spark, tables, "apple! or pie", out)) == found
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(text for _, text in found)
