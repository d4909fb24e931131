"""Test every job with exact results against its reference SQL."""

import pytest

from escale import statements
from escale.cli import discover_jobs
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    name for name in discover_jobs() if name in statements.names()
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_case_data(
    spark, awkward_dir, many_partitions, name
):
    expected = run_reference_sql(awkward_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(discover_jobs()[name](spark, awkward_dir), expected)
