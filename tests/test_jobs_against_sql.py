"""Check every job with an exact result against an independent SQL reference implementation."""

import pytest

from lumenfold.plans.registry import all_jobs
from tests.support import assert_matches_sql, get_job_sql

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(spark, data_dir, name):
    assert assert_matches_sql(spark, JOBS[name], data_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, without_broadcasts, name):
    assert assert_matches_sql(spark, JOBS[name], odd_dir) > 0
