"""Logged query strings as columns: normalisation, tokens, grammar check and postfix form.

The grammar is ``expr := operand (operator operand)*`` with ``operand := term | ( expr )``. The
lower-case words ``and``, ``or`` and ``not`` are operators and every other word is a term, compared
case-sensitively. Within one parenthesis level operators apply left to right with equal precedence.

All of it is built from Spark's higher-order array functions, so a whole log is checked and
converted on the executors; only Unicode NFC composition needs Python, as an Arrow-batched UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

OPERATORS = ("and", "or", "not")

# Postfix token: kind is 'T' for a term (ord = its index among the query's terms) or an operator.
RPN_TYPE = "array<struct<k:string,ord:int>>"


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition of each text; nulls stay null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def normalize_query(text: Column) -> Column:
    """Canonical query text: NFC, trimmed, outer double quotes removed, blank runs made one space."""
    trimmed = F.regexp_replace(nfc(text), r"^[ \t]+|[ \t]+$", "")
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    unquoted = F.when(
        quoted,
        F.regexp_replace(trimmed.substr(F.lit(2), F.length(trimmed) - 2), r"^[ \t]+|[ \t]+$", ""),
    ).otherwise(trimmed)
    return F.regexp_replace(unquoted, r"[ \t]+", " ")


def query_tokens(normalized: Column) -> Column:
    """Tokens of a normalised query: each parenthesis alone and the space-separated words between."""
    spaced = F.regexp_replace(normalized, r"([()])", " $1 ")
    return F.filter(F.split(spaced, " "), lambda w: w != F.lit(""))


def _kind(token: Column) -> Column:
    return (
        F.when(token == "(", F.lit("L"))
        .when(token == ")", F.lit("R"))
        .when(token.isin(*OPERATORS), F.lit("O"))
        .otherwise(F.lit("T"))
    )


def grammar_state(tokens: Column) -> Column:
    """Fold the tokens through the grammar; gives struct(ok, depth, max_depth, prev, n_terms)."""
    init = F.struct(
        F.lit(True).alias("ok"),
        F.lit(0).alias("depth"),
        F.lit(0).alias("max_depth"),
        F.lit("S").alias("prev"),
        F.lit(0).alias("n_terms"),
    )

    def step(acc: Column, tok: Column) -> Column:
        kind = _kind(tok)
        after_operand = acc["prev"].isin("T", "R")
        allowed = F.when(kind.isin("T", "L"), ~after_operand).otherwise(
            after_operand & ((kind == "O") | (acc["depth"] > 0))
        )
        depth = acc["depth"] + F.when(kind == "L", 1).when(kind == "R", -1).otherwise(0)
        return F.struct(
            (acc["ok"] & allowed).alias("ok"),
            depth.alias("depth"),
            F.greatest(acc["max_depth"], depth).alias("max_depth"),
            kind.alias("prev"),
            (acc["n_terms"] + F.when(kind == "T", 1).otherwise(0)).alias("n_terms"),
        )

    return F.aggregate(tokens, init, step)


def is_valid(state: Column) -> Column:
    """A grammar fold that ended after an operand at depth zero, with every step allowed."""
    return state["ok"] & (state["depth"] == 0) & state["prev"].isin("T", "R")


def term_tokens(tokens: Column) -> Column:
    """The term tokens of a query, in order."""
    return F.filter(tokens, lambda t: ~t.isin("(", ")", *OPERATORS))


def postfix(tokens: Column) -> Column:
    """Postfix (RPN) form of a valid query's tokens, left-to-right with equal precedence.

    With equal precedence a parenthesis level holds at most one pending operator, so the
    shunting-yard loop needs no inner loop and fits one ``aggregate`` step per token.
    """
    init = F.struct(
        F.array().cast(RPN_TYPE).alias("out"),
        F.array().cast("array<string>").alias("stack"),
        F.lit(0).alias("next_ord"),
    )

    def top(stack: Column) -> Column:
        return F.when(F.size(stack) > 0, F.element_at(stack, -1))

    def pop(stack: Column) -> Column:
        return F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))

    def emit_op(op: Column) -> Column:
        return F.array(F.struct(op.alias("k"), F.lit(None).cast("int").alias("ord")))

    def step(acc: Column, tok: Column) -> Column:
        kind = _kind(tok)
        stack, out = acc["stack"], acc["out"]
        top_is_op = F.coalesce(top(stack).isin(*OPERATORS), F.lit(False))
        flushed_out = F.when(top_is_op, F.concat(out, emit_op(top(stack)))).otherwise(out)
        flushed_stack = F.when(top_is_op, pop(stack)).otherwise(stack)
        term = F.array(F.struct(F.lit("T").alias("k"), acc["next_ord"].alias("ord")))
        new_out = F.when(kind == "T", F.concat(out, term)).when(kind.isin("O", "R"), flushed_out).otherwise(out)
        new_stack = (
            F.when(kind == "O", F.concat(flushed_stack, F.array(tok)))
            .when(kind == "R", pop(flushed_stack))
            .when(kind == "L", F.concat(stack, F.array(tok)))
            .otherwise(stack)
        )
        return F.struct(
            new_out.alias("out"),
            new_stack.alias("stack"),
            (acc["next_ord"] + F.when(kind == "T", 1).otherwise(0)).alias("next_ord"),
        )

    def finish(acc: Column) -> Column:
        rest = F.filter(F.reverse(acc["stack"]), lambda s: s.isin(*OPERATORS))
        return F.concat(
            acc["out"],
            F.transform(rest, lambda s: F.struct(s.alias("k"), F.lit(None).cast("int").alias("ord"))),
        )

    return F.aggregate(tokens, init, step, finish)
