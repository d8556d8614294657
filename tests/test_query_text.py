"""Query-text normalisation, grammar and set-oriented evaluation, checked against a plain model.

The model below tokenises and evaluates a query with a recursive descent over Python sets; the
engine does the same with Spark array functions over many queries at once.
"""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from quarrydex.operators.query_eval import parse_queries
from quarrydex.plans.engine import Engine

OPS = ("and", "or", "not")


def model_normalize(q: str) -> str:
    s = unicodedata.normalize("NFC", q).strip(" \t")
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1].strip(" \t")
    out, blank = [], False
    for ch in s:
        if ch in " \t":
            if not blank:
                out.append(" ")
            blank = True
        else:
            out.append(ch)
            blank = False
    return "".join(out)


def model_tokens(s: str) -> list[str]:
    return [w for w in s.replace("(", " ( ").replace(")", " ) ").split(" ") if w]


def model_parse(tokens):
    """(valid, depth) by recursive descent: expr := operand (op operand)*."""
    pos, max_depth = 0, 0

    def operand(depth):
        nonlocal pos, max_depth
        if pos >= len(tokens):
            raise ValueError
        t = tokens[pos]
        if t == "(":
            pos += 1
            max_depth = max(max_depth, depth + 1)
            expr(depth + 1)
            if pos >= len(tokens) or tokens[pos] != ")":
                raise ValueError
            pos += 1
        elif t in OPS or t == ")":
            raise ValueError
        else:
            pos += 1

    def expr(depth):
        nonlocal pos
        operand(depth)
        while pos < len(tokens) and tokens[pos] in OPS:
            pos += 1
            operand(depth)

    try:
        expr(0)
        if pos != len(tokens):
            raise ValueError
        return True, max_depth
    except ValueError:
        return False, None


def model_eval(tokens, hits):
    """Evaluate valid tokens; hits maps term -> {doc: (score, pos)}."""
    pos = 0

    def operand():
        nonlocal pos
        t = tokens[pos]
        if t == "(":
            pos += 1
            v = expr()
            pos += 1
            return v
        pos += 1
        return dict(hits.get(t, {}))

    def expr():
        nonlocal pos
        acc = operand()
        while pos < len(tokens) and tokens[pos] in OPS:
            op = tokens[pos]
            pos += 1
            right = operand()
            if op == "and":
                acc = {d: (acc[d][0] + right[d][0], min(acc[d][1], right[d][1])) for d in acc if d in right}
            elif op == "or":
                merged = dict(acc)
                for d, (s, p) in right.items():
                    merged[d] = (merged[d][0] + s, min(merged[d][1], p)) if d in merged else (s, p)
                acc = merged
            else:
                acc = {d: v for d, v in acc.items() if d not in right}
        return acc

    return expr()


TRICKY = [
    "a and b", "a or", "(a and b", "a b", "", "  ", '"a or b"', "\ta  or\t\tb ", "((a))", "()", "a and (b or (c not d))",
    "And or b", "a (b)", "(a) b", ") a (", "not a", "a not not b", "é or a", '"', '""', "a)", "(a or b) and (c)",
]


def test_grammar_matches_model(spark):
    rows = [(q,) for q in TRICKY]
    texts = spark.createDataFrame(rows, "query_text string").withColumn("normalized", F.lit(None).cast("string"))
    from quarrydex.functions.query_text import normalize_query

    got = texts.select("query_text", normalize_query(F.col("query_text")).alias("normalized")).collect()
    for r in got:
        assert r.normalized == model_normalize(r.query_text), r.query_text
    parsed = {r.normalized: r for r in parse_queries(spark.createDataFrame([(r.normalized,) for r in got], "normalized string")).collect()}
    for norm, r in parsed.items():
        toks = model_tokens(norm)
        valid, depth = model_parse(toks)
        assert r.valid == valid, norm
        assert r.depth == depth, norm
        assert r.n_terms == sum(1 for t in toks if t not in OPS and t not in "()"), norm


@pytest.fixture(scope="module")
def small_engine(spark, data_dir):
    return Engine.from_dir(spark, os.path.join(data_dir, "sf0.001"))


def test_single_query_evaluation(spark, small_engine):
    import quarrydex.jobs as J

    q = J.hot_query(small_engine)
    one = J.evaluate_query_text(spark, small_engine_dir(small_engine), q)
    model = {}
    for r in small_engine.scored().groupBy("term", "doc_id").agg(F.sum("score").alias("s"), F.min("first_pos").alias("p")).collect():
        model.setdefault(r.term, {})[r.doc_id] = (r.s, r.p)
    expected = {d: (round(s, 6), p) for d, (s, p) in model_eval(model_tokens(q), model).items()}
    assert {r.doc_id: (round(r.score, 6), r.first_pos) for r in one.collect()} == expected
    assert J.evaluate_query_text(spark, small_engine_dir(small_engine), "a and (").count() == 0


def small_engine_dir(engine) -> str:
    files = engine.inputs.index_lines.inputFiles()
    return os.path.dirname(files[0].replace("file://", "").replace("file:", ""))
