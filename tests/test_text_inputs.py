"""Text folders as inputs: plain files, folders written by the library, and files split over several tasks."""

from __future__ import annotations

import pytest
from quarrydex.plans.corpus_reports import misplaced_articles
from quarrydex.sources.article_lines import parse_lines, read_articles, write_article_shards
from quarrydex.sources.index_lines import lookup_term, read_json_index
from quarrydex.sources.sinks import write_text_by_prefix
from tests.conftest import ARTICLE_SCHEMA, INDEX_LINES


@pytest.fixture
def small_splits(spark):
    """Text files are cut into parts of a few dozen bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "64b")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_plain_index_files(spark, tmp_path, small_splits):
    for _, _, prefix, _, line in INDEX_LINES:
        with open(tmp_path / prefix, "a", encoding="utf-8") as file:
            file.write(line + "\n")
    (tmp_path / "a+").write_text('{"a+b c":[{"12":["0"]}]}\n\n{"a+x":[]}\n')
    lines = read_json_index(spark, str(tmp_path), segment=3)
    rows = sorted((r.line_id, r.prefix, r.line_no, r.line) for r in lines.collect())
    assert [r[0] for r in rows] == list(range(1, 8))
    assert [r[1:3] for r in rows] == [("a+", 1), ("a+", 2), ("a+", 3), ("ap", 1), ("ap", 2), ("ba", 1), ("ch", 1)]
    assert [tuple(r) for r in lookup_term(lines, "apple").collect()] == [(3, 4, 4)]


def test_article_files_keep_their_line_order(spark, tmp_path, small_splits):
    expected = []
    for shard in (3, 12):
        lines = [f"{n},u/{n},t,body {n} " + "x" * (n % 50) for n in range(400)] + ["", "no article"]
        (tmp_path / f"wiki{shard}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected += [(shard, n + 1, line) for n, line in enumerate(lines)]
    (tmp_path / "notes.txt").write_text("left out\n")
    read = read_articles(spark, str(tmp_path))
    rows = read.orderBy("line_id").collect()
    assert [(r.shard_id, r.line_no, r.line) for r in rows] == expected
    assert read.rdd.getNumPartitions() > 2


def test_shards_with_very_large_numbers(spark, tmp_path):
    shards = [7, 2**31 - 1, 3_000_000_000, 2**62]
    lines = [(0, shard, n, f"{n},u,t,{shard}") for shard in shards for n in (1, 2)]
    write_article_shards(spark.createDataFrame(lines, ARTICLE_SCHEMA), str(tmp_path / "shards"))
    rows = sorted(read_articles(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.line_id)
    assert [(r.shard_id, r.line_no, r.line) for r in rows] == [line[1:] for line in lines]
    assert len({r.line_id for r in rows}) == len(rows) and rows[0].line_id == 7 * 2**32 + 1
