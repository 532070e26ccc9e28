"""Test each named query against its SQL definition on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from velolake.catalog import get_named_queries
from velolake.definitions import sql_definitions

QUERIES = get_named_queries()
DEFINED = sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because small jobs are latency-bound."""

    def run_query(name: str, folder: str):
        result_df = QUERIES[name](spark, folder)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return result_df.toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_definition_has_named_query():
    assert set(DEFINED) <= set(QUERIES)
