"""Text expressions: index prefixes, snippets and index-free keyword matches.

Spark strings count code points, so every offset and length here is in code points and an emoji
counts as one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept on each side of a match when a snippet is cut.
SNIPPET_RADIUS = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_of(term: Column | str) -> Column:
    """Index file name of a term: its first two characters lower-cased (one for a one-letter term)."""
    return F.lower(F.substring(_col(term), 1, 2))


def code_points(text: Column | str) -> Column:
    """Length of a text in code points."""
    return F.length(_col(text))


def window_cut(text: Column | str, pos: Column | str, radius: int = SNIPPET_RADIUS) -> Column:
    """Code points of ``text`` in ``[max(pos - r, 0), min(pos + r, len))``; empty when that is empty."""
    text, pos = _col(text), _col(pos)
    start = F.greatest(pos - F.lit(radius), F.lit(0))
    end = F.least(pos + F.lit(radius), F.length(text))
    return F.when(start < end, text.substr(start + F.lit(1), end - start)).otherwise(F.lit(""))


def snippet(body: Column | str, first_pos: Column | str, radius: int = SNIPPET_RADIUS) -> Column:
    """Context window of at most ``2 * radius`` characters centred on the start of a match."""
    return window_cut(body, first_pos, radius)


def before_first_comma(text: Column | str) -> Column:
    """The text before its first comma, or the whole text when it has none."""
    return F.substring_index(_col(text), ",", 1)


def lead_keyword(query: Column | str) -> Column:
    """Keyword for index-free snippets: the text before the first space, ASCII letters only."""
    return F.regexp_replace(F.substring_index(_col(query), " ", 1), "[^A-Za-z]", "")


def spaced_offset(text: Column | str, keyword: Column | str) -> Column:
    """0-based code-point offset of the first ``' ' + keyword + ' '`` in ``text``, or -1."""
    needle = F.concat(F.lit(" "), _col(keyword), F.lit(" "))
    return F.call_function("instr", _col(text), needle) - F.lit(1)


def keyword_context(text: Column | str, offset: Column, radius: int = SNIPPET_RADIUS) -> Column:
    """Clamped window around a keyword offset, as :func:`window_cut` does for index positions."""
    return window_cut(text, offset, radius)


def collapsed_context(text: Column | str, offset: Column, radius: int = SNIPPET_RADIUS) -> Column:
    """Window around an offset where a side that would reach an edge collapses to the offset.

    ``s = o - r`` unless that is ``<= 0``, then ``o``; ``e = o + r`` unless that is ``>= len``,
    then ``o``. This reproduces the original index-free snippet, which can cut off the keyword.
    """
    text = _col(text)
    start = F.when(offset - F.lit(radius) <= 0, offset).otherwise(offset - F.lit(radius))
    end = F.when(offset + F.lit(radius) >= F.length(text), offset).otherwise(offset + F.lit(radius))
    return F.when(start < end, text.substr(start + F.lit(1), end - start)).otherwise(F.lit(""))
