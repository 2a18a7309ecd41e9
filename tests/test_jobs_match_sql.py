"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

import pytest

from cohortkit.jobs import JOBS
from tests.support import assert_matches_sql, get_reference_sql

pytestmark = pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if get_reference_sql(job)]
)


def test_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), job, sample_dir)


def test_on_edge_case_tables_with_large_table_plans(
    spark, awkward_dir, as_if_large, job
):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


def test_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), job, empty_dir)
