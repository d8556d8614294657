"""Shared Spark session and the small five-article fixture."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from quarrydex.plans.engine import Engine  # noqa: E402
from quarrydex.session import configure  # noqa: E402
from quarrydex.sources.tables import Inputs  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarrydex-test-ckpt-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


# The five-article fixture. Ids sit on or next to shard boundaries; the second apple line must
# lose to the first; cherry uses bare numeric positions; one body holds a comma.
INDEX_LINES = [
    (1, 0, "ap", 1, '{"apple":[{"12":["0","39"]},{"13289":["43"]},{"25447":["16"]},{"56290341":["17"]}]}'),
    (2, 0, "ap", 2, '{"apple":[{"13288":["1"]}]}'),
    (3, 0, "ba", 1, '{"banana":[{"13288":["0"]},{"25447":["2"]}]}'),
    (4, 0, "ch", 1, '{"cherry":[{"13289":[68]},{"56290341":[0]}]}'),
]
ARTICLE_LINES = [
    (1, 0, 1, "12,u/12,Apple,apple trees flower in spring and every apple is picked by hand in autumn"),
    (2, 0, 2, "13288,u/13288,Banana,banana plants are herbs"),
    (3, 1, 1, "13289,u/13289,Orchard,the orchard on the northern hill grows one apple variety and a sour cherry for jam"),
    (4, 2, 1, "25447,u/25447,Breakfast,a banana and an apple, sliced for breakfast"),
    (5, 135, 1, "56290341,u/56290341,Pie,cherry pie beats apple"),
]
SHARD_STARTS = [(0, 12), (1, 13289), (2, 25447), (135, 56290340)]

INDEX_SCHEMA = "line_id bigint, segment int, prefix string, line_no int, line string"
ARTICLE_SCHEMA = "line_id bigint, shard_id bigint, line_no int, line string"
SHARD_SCHEMA = "shard_id bigint, start_doc_id bigint"
LOG_SCHEMA = (
    "request_id bigint, requested_at timestamp, logged_at timestamp, session_key string, client string, "
    "query_text string, max_results int"
)


def make_engine(spark, index_lines=None, article_lines=None, shard_starts=None, log_rows=None) -> Engine:
    return Engine(
        Inputs(
            index_lines=spark.createDataFrame(index_lines if index_lines is not None else INDEX_LINES, INDEX_SCHEMA),
            article_lines=spark.createDataFrame(
                article_lines if article_lines is not None else ARTICLE_LINES, ARTICLE_SCHEMA
            ),
            shard_starts=spark.createDataFrame(shard_starts if shard_starts is not None else SHARD_STARTS, SHARD_SCHEMA),
            search_log=spark.createDataFrame(log_rows or [], LOG_SCHEMA),
        )
    )


@pytest.fixture(scope="session")
def fixture_engine(spark) -> Engine:
    return make_engine(spark)
