"""quarrydex: ranked Boolean search over positional inverted indexes, as Spark DataFrame jobs.

The package reads raw index and article text lines, cleans them into typed tables, evaluates
Boolean queries (and / or / not) into scored hit sets, ranks them, fetches the articles from a
range-sharded corpus and cuts a snippet around each match. Everything is lazy DataFrame code
built from Spark's own functions, so Catalyst plans and distributes the work.
"""

from quarrydex.operators.boolean import And, Not, Or, Term

__all__ = ["And", "Not", "Or", "Term"]
