"""Tests that each job with a reference SQL query matches it on the sample, edge-case and empty datasets."""

import importlib
import importlib.util
import re

import pytest

from nextbuy.cli import find_jobs
from nextbuy.session import run_concurrently
from tests.support import assert_same_rows, run_sql

SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


def find_jobs_with_reference_sql():
    for name, job in find_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module_name) and hasattr(
            importlib.import_module(sql_module_name), name.upper()
        ):
            yield pytest.param(
                job,
                getattr(importlib.import_module(sql_module_name), name.upper()),
                id=name,
            )


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_reference_sql()))
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, job, sql):
    def check_job(data_dir):
        result_df = job(spark, data_dir)
        assert_same_rows(result_df, run_sql(data_dir, sql))
        assert not SLOW_OPERATORS.search(
            result_df._jdf.queryExecution().executedPlan().toString()
        )

    run_concurrently(spark, check_job, [sample_dir, odd_dir, empty_dir])
