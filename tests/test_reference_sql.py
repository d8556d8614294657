"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

import quarrydex.jobs as J
from quarrydex.jobs_sql import ORACLES
from tests.compare import diff

JOB_FOR = {"lead_keyword": J.lead_keyword_of_queries}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    job = JOB_FOR.get(name) or getattr(J, name)
    assert diff(job(spark, tables), ORACLES[name], tables) is None
