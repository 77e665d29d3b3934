"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from duecast.plans.catalog import JOBS


@pytest.fixture
def plan_of(spark, tables, setting, capsys):
    """Return a function that captures a job's plan when every table has more splits than cores."""
    setting("spark.sql.files.maxPartitionBytes", 2_000)

    def explain(job: str) -> str:
        JOBS[job](spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("default_rate_by_education")
    assert "GreaterThan(credit_limit,0.0), GreaterThan(age,0)" in plan
    assert (
        "struct<credit_limit:double,education:int,age:int,default_payment:int>" in plan
    )


@pytest.mark.parametrize(
    "job",
    ["feature_matrix", "score_requests", "tree_contributions", "customer_reason_codes"],
)
def test_row_level_jobs_avoid_shuffles_and_row_at_a_time_udfs(plan_of, job):
    assert {"Exchange", "BatchEvalPython"}.isdisjoint(
        parse_plan_operators(plan_of(job))
    )


def test_score_filter_does_not_duplicate_scoring_udf(plan_of):
    assert plan_of("customer_reason_codes").count("tree_margins(") == 1


def test_scorecard_and_model_are_evaluated_in_one_scan(plan_of):
    assert parse_plan_operators(plan_of("scorecard_versus_model")).count("Scan") == 1


@pytest.mark.parametrize("job", ["quality_gate", "application_drift"])
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, job):
    assert {"CartesianProduct", "BroadcastNestedLoopJoin"}.isdisjoint(
        parse_plan_operators(plan_of(job))
    )
