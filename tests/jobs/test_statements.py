"""Check that each batch job with a reference SQL statement returns the same rows as that SQL."""

import pytest

from lodgemart import streaming
from lodgemart.jobs import JOBS
from lodgemart.statements import statement_path
from tests.support.compare import assert_matches_statement

JOBS_WITH_SQL = [
    job
    for name, job in JOBS.items()
    if statement_path(job).exists() and name not in streaming.__all__
]

pytestmark = pytest.mark.parametrize("job", JOBS_WITH_SQL)


def test_matches_sql_on_sample_tables(spark, sample_source, job):
    assert_matches_statement(job(spark, sample_source), job, sample_source)


def test_matches_sql_on_messy_tables_without_broadcast(
    spark, messy_source, no_broadcast, job
):
    assert_matches_statement(job(spark, messy_source), job, messy_source)


def test_matches_sql_on_empty_tables(spark, empty_source, job):
    assert_matches_statement(job(spark, empty_source), job, empty_source)
