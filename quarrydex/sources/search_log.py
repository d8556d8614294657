"""The search log: one row per request as the front end delivered it, possibly more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["request_id", "requested_at", "logged_at", "session_key", "client", "query_text", "max_results"]


# Stored bytes of the log that one task deduplicates; in memory they are about ten times as many.
BYTES_PER_TASK = 16 << 20


def dedupe(search_log: DataFrame) -> DataFrame:
    """One row per request_id. Repeated deliveries are exact copies, so any one of them is kept.

    A task sorts its share of the rows, so a long log is first dealt into as many shares as its size asks for.
    """
    rows, spark = search_log.select(*LOG_COLUMNS), search_log.sparkSession
    # Tables that are not stored have no size that is known, so they count as few rows.
    size = sum_of_file_sizes(search_log)
    shares = 1 + size // BYTES_PER_TASK
    if shares > int(spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(shares, "request_id")
    return rows.dropDuplicates(["request_id"])


def sum_of_file_sizes(table: DataFrame) -> int:
    """Bytes of a table's files, from its plan; 0 if it has none."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) if table.inputFiles() else 0
