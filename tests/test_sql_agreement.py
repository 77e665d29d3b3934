"""Tests that every deterministic job matches its reference SQL query run in DuckDB."""

import pytest

from duecast.plans import quality
from duecast.plans.catalog import JOBS
from duecast.plans.sql import has_statement
from tests.support import assert_same_rows, run_in_duckdb, get_selected_param_values


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder, in_background):
    def run_job(job: str):
        return JOBS[job](spark, folder).toArrow()

    return {
        job: in_background(run_job, job)
        for job in get_selected_param_values(request, "job")
    }


@pytest.mark.parametrize("job", [job for job in JOBS if has_statement(job)])
def test_job_matches_reference_sql(folder, results, job):
    assert_same_rows(results[job].result(), run_in_duckdb(folder, job))


def test_quality_log_matches_reference_sql(spark, folder):
    log_df = quality.data_quality_run(spark, folder)
    assert_same_rows(log_df.drop("details"), run_in_duckdb(folder, "quality_log"))


def test_union_of_check_groups_matches_quality_log(spark, folder):
    expected = run_in_duckdb(folder, "quality_log")
    bronze_df, silver_df, gold_df, distribution_df = (
        JOBS[f"quality_checks_{group}"](spark, folder).select(expected.column_names)
        for group in ("bronze", "silver", "gold", "distribution")
    )
    assert_same_rows(
        bronze_df.union(silver_df).union(gold_df).union(distribution_df), expected
    )
