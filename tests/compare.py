"""Helpers for tests: compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb

TABLES = ("index_lines", "article_lines", "shard_starts", "search_log")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_key(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # Keep a runaway reference query from filling the disk or memory.
    con.execute("SET memory_limit = '4GB'")
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='duck-')}'")
    con.execute("SET max_temp_directory_size = '2GB'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    """Collect with timestamps as UTC (the session time zone is set to UTC by the tests)."""
    return [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the first differences."""
    a = rows_key(spark_rows(spark_df))
    b = rows_key(duckdb_rows(sql, tables_dir))
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} sql={len(b)} only_spark={only_a} only_sql={only_b}"
