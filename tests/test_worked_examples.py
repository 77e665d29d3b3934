"""Tests that compare reports on small synthetic datasets with hand-calculated values."""

from datetime import datetime

import pytest

from duecast.models.serving import aggregate_batch_predictions
from duecast.operators import monitoring
from duecast.plans import risk_reports
from duecast.schema import BRONZE_COLUMNS
from tests.support import make_account, make_arrow_table, write_input_file


def make_scored_df(spark, **counts_by_gender):
    """Build a DataFrame of correct predictions from (row count, default count) per gender."""
    rows = [
        ("m", gender, int(i < default_count), 0.75 if i < default_count else 0.5)
        for gender, (row_count, default_count) in counts_by_gender.items()
        for i in range(row_count)
    ]
    return spark.createDataFrame(
        rows, "model_name string, gender string, actual int, score double"
    )


@pytest.mark.parametrize(
    ("flagged", "verdict"), [(28, (0.8, "PASS")), (27, (0.771, "WARNING"))]
)
def test_four_fifths_rule_threshold_is_inclusive(spark, flagged, verdict):
    scored_df = make_scored_df(
        spark, female=(100, flagged), male=(100, 35), unknown=(50, 1)
    )
    assert monitoring.check_four_fifths_rule(scored_df).collect() == [
        ("m", 2, flagged / 100, 0.35, *verdict)
    ]


def test_group_metrics_require_at_least_51_rows(spark):
    scored_df = make_scored_df(spark, female=(51, 17), male=(50, 10))
    assert monitoring.compute_fairness_metrics(scored_df).collect() == [
        ("m", "female", 51, 0.3333, 0.3333, 0.5833, 1)
    ]
    segments_df = monitoring.compute_segment_performance(scored_df, "gender")
    assert segments_df.collect() == [("m", "female", 51, 0.3333, 1, 1)]
    assert monitoring.check_four_fifths_rule(scored_df).isEmpty()


def test_row_with_null_segment_is_excluded_only_from_that_dimension(spark):
    scored_df = make_scored_df(spark, female=(60, 20), unknown=(60, 15)).selectExpr(
        "*",
        "IF(gender = 'female', 30, NULL) AS age",
        "0D AS credit_limit",
        "7 AS total_risk_score",
    )
    female_metrics = (60, 20, 20, 0, 0.3333, 0.3333, 1, 0.5833, 1, 0.5)
    assert sorted(monitoring.evaluate_segments(scored_df).collect()) == [
        ("age", "Young (<30)", *female_metrics, None, None),
        ("gender", "female", *female_metrics, 0.75, "WARNING"),
        (
            "gender",
            "unknown",
            60,
            15,
            15,
            0,
            0.25,
            0.25,
            1,
            0.5625,
            1,
            0.5,
            0.75,
            "WARNING",
        ),
    ]


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        (["MONITOR", "MONITOR", "STABLE"], (1, 2, 0, "OK", "")),
        (["MONITOR", "MONITOR", "MONITOR"], (0, 3, 0, "WATCH", "")),
        (["DRIFT", "DRIFT", "MONITOR"], (0, 1, 2, "RETRAIN", "z,y")),
    ],
)
def test_retraining_recommendation_reflects_drift_statuses(spark, statuses, expected):
    rows = zip("zyx", statuses, (1, 2, 3))
    drift_df = spark.createDataFrame(rows, ["feature", "status", "psi_rank"])
    assert monitoring.recommend_retraining(drift_df).collect() == [expected]


def test_batch_mean_uses_half_up_rounding(spark):
    columns = [
        "request_id",
        "position",
        "default_probability",
        "risk_label",
        "risk_score",
    ]
    predictions_df = spark.createDataFrame(
        [(1, 1, 0.1002, "LOW", 4), (1, 0, 0.1001, "LOW", 3)], columns
    )
    expected_predictions = [(0.1001, "LOW", 3), (0.1002, "LOW", 4)]
    assert aggregate_batch_predictions(predictions_df).collect() == [
        (1, expected_predictions, 2, 0.1002)
    ]


def test_monthly_metrics_use_first_month_as_baseline(spark):
    records_by_month = {
        1: [(0.2, 0), (0.8, 1)],
        2: [(0.2, 1), (0.8, 1), (0.8, 0), (0.8, None)],
    }
    rows = [
        ("m", datetime(2024, month, 9), *row)
        for month, records in records_by_month.items()
        for row in records
    ]
    log_df = spark.createDataFrame(rows, ["model_name", "scored_at", "score", "actual"])
    first_month, second_month = (
        monitoring.compute_monthly_metrics(log_df).orderBy("score_month").collect()
    )
    assert first_month[2:] == (2, 2, 0.5, 0, 0.5, 1, 1, 1, 1, 1)
    # PSI: the outer bins contribute 0.17346 and 0.10110; smoothing the eight empty bins adds 0.00138.
    assert second_month[2:] == (
        4,
        3,
        pytest.approx(0.65),
        0.2759,
        0.6667,
        0.25,
        0.3333,
        0.5,
        0.5,
        0.5,
    )


def test_default_rates_and_scorecard_metrics(spark, tmp_path):
    delinquent_fields = {"pay_status_1": 3, "education": 1}
    rows = [
        *(
            make_account(**delinquent_fields, default_payment=label)
            for label in (1, 1, 0)
        ),
        *(make_account(default_payment=label) for label in (1, 0, 0, 0, 0)),
        make_account(credit_limit=0.0, default_payment=1),
    ]
    source = write_input_file(
        tmp_path, "bronze_accounts", make_arrow_table(rows, BRONZE_COLUMNS)
    )
    by_education = risk_reports.default_rate_by_education(spark, source).collect()
    assert sorted((row[0], row[1], row[-1]) for row in by_education) == [
        ("graduate_school", 3, 66.7),
        ("university", 5, 20.0),
    ]
    assert set(
        risk_reports.scorecard_metrics(spark, source).first().asDict().items()
    ) >= {
        ("true_positives", 2),
        ("true_negatives", 4),
        ("false_positives", 1),
        ("false_negatives", 1),
        ("accuracy_pct", 75.0),
        ("precision_pct", 66.67),
    }
