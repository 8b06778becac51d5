"""Each job with reference SQL equals it, on the small table set and on the one with odd rows."""

from __future__ import annotations

import pytest
from compare import diff, duck

from slipwatch import jobs
from slipwatch.plans.reference_sql import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_equals_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, tables)
    problem = diff(result, duck(tables), oracle_queries()[name])
    assert problem is None, problem
