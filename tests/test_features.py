"""Tests for features and scorecard points against hand-calculated values."""

import math
import sys

import pytest

from duecast.layers.features import select_model_features, with_gold_columns
from duecast.layers.gold import warehouse_gold
from duecast.layers.scorecard import scorecard
from duecast.layers.silver import warehouse_silver
from duecast.plans.layers import gold_of
from duecast.schema import BILL_AMOUNTS, FEATURES, PAY_STATUSES
from tests.support import make_account, assert_same_rows, make_df


def make_pay_statuses(*values):
    return dict(zip(PAY_STATUSES, values, strict=True))


def make_bill_amounts(*values):
    return dict(zip(BILL_AMOUNTS, values, strict=True))


FEATURE_CASES = {
    "half the limit used": ({"bill_amt_1": 60_000}, {"credit_utilization": 0.5}),
    "over the limit": (
        {"bill_amt_1": 144_000},
        {"credit_utilization": 1.2, "utilization_risk": 3},
    ),
    "little of the limit used": ({"bill_amt_1": 24_000}, {"utilization_risk": 0}),
    "utilization on an edge": ({"bill_amt_1": 36_000}, {"utilization_risk": 1}),
    "no limit": ({"credit_limit": 0}, {"credit_utilization": 0, "log_credit_limit": 0}),
    "negative limit": (
        {"credit_limit": -5},
        {"credit_utilization": 0, "log_credit_limit": 0},
    ),
    "logarithm of the limit": ({}, {"log_credit_limit": math.log(120_001)}),
    "half paid": ({"pay_amt_1": 9_000}, {"payment_ratio": 0.5, "pays_full_balance": 0}),
    "all paid": ({"pay_amt_1": 18_000}, {"payment_ratio": 1, "pays_full_balance": 1}),
    "nothing paid": ({"pay_amt_1": 0}, {"payment_ratio": 0, "pays_full_balance": 0}),
    "nothing owed": ({"bill_amt_1": 0}, {"payment_ratio": 1, "pays_full_balance": 1}),
    "delay points": (
        make_pay_statuses(-1, 1, 2, 0, 0, 0),
        {"delay_risk_1": 0, "delay_risk_2": 1, "delay_risk_3": 2},
    ),
    "long delay": ({"pay_status_1": 5}, {"delay_risk_1": 3}),
    "several delays": (
        make_pay_statuses(0, 4, -2, 1, 0, 2),
        {"months_delayed": 3, "max_delay_months": 4},
    ),
    "never late": (
        make_pay_statuses(-2, -1, -2, -1, -2, -2),
        {"months_delayed": 0, "max_delay_months": -1},
    ),
    "graduate": ({"education": 1}, {"education_risk": 0, "total_risk_score": 0}),
    "high school": ({"education": 3}, {"education_risk": 2}),
    "single": ({"marriage": 2}, {"marital_risk": 1}),
    "unknown codes": (
        {"education": 6, "marriage": None},
        {"education_risk": 3, "marital_risk": 2},
    ),
    "worst case": (
        {
            **make_pay_statuses(8, 8, 8, 8, 8, 8),
            "education": 4,
            "marriage": 3,
            "bill_amt_1": 1e6,
        },
        {"total_risk_score": 17},
    ),
    "young": ({"age": 29}, {"is_young_borrower": 1}),
    "no longer young": ({"age": 30}, {"is_young_borrower": 0}),
    "totals": (
        make_bill_amounts(1, 2, 3, 4, 5, 9),
        {"total_bill_amt": 24, "avg_bill_amount": 4},
    ),
    "missing months are skipped": (
        make_bill_amounts(3, None, 5, None, None, None),
        {"avg_bill_amount": 4},
    ),
    "nulls become 0 last": (
        {"pay_status_1": None, "bill_amt_1": None},
        {
            "pay_status_1": 0,
            "delay_risk_1": 3,
            "credit_utilization": 0,
            "utilization_risk": 3,
        },
    ),
    "overflow stays finite": (
        make_bill_amounts(*[1e308] * 6),
        {"total_bill_amt": sys.float_info.max},
    ),
}

SCORECARD_CASES = {
    "best": (make_pay_statuses(-1, -1, -1, -1, -1, -1), (0, "LOW RISK", 0)),
    "worst": (
        {**make_pay_statuses(3, 3, 3, 3, 0, 0), "age": 24, "bill_amt_1": 1e5},
        (100, "HIGH RISK", 1),
    ),
    "rounds to the edge": (
        {"credit_limit": 1e5, "bill_amt_1": 80_004},
        (25, "MEDIUM RISK", 0),
    ),
    "rounds past the edge": (
        {"credit_limit": 1e5, "bill_amt_1": 80_005},
        (30, "MEDIUM RISK", 0),
    ),
    "one short of default": ({"pay_status_1": 1}, (39, "MEDIUM RISK", 0)),
    "nulls earn nothing": (
        {**make_pay_statuses(*[None] * 6), "bill_amt_1": None},
        (0, "LOW RISK", 0),
    ),
}


def make_accounts_df(spark, cases):
    rows = (
        make_account(id=i, **overrides)
        for i, (overrides, _) in enumerate(cases.values())
    )
    return make_df(spark, rows)


@pytest.fixture(scope="module")
def features(spark):
    rows = (
        select_model_features(gold_of(make_accounts_df(spark, FEATURE_CASES)), "id")
        .orderBy("id")
        .collect()
    )
    return dict(zip(FEATURE_CASES, rows, strict=True))


@pytest.fixture(scope="module")
def scores(spark):
    gold_df = warehouse_gold(warehouse_silver(make_accounts_df(spark, SCORECARD_CASES)))
    return dict(
        zip(SCORECARD_CASES, scorecard(gold_df).orderBy("id").collect(), strict=True)
    )


@pytest.mark.parametrize("case", FEATURE_CASES)
def test_feature(features, case):
    _, expected = FEATURE_CASES[case]
    assert {name: features[case][name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("case", SCORECARD_CASES)
def test_scorecard(scores, case):
    row = scores[case]
    actual = (row.weighted_risk_score, row.risk_category, row.predicted_default)
    assert actual == SCORECARD_CASES[case][1]


def test_applications_get_the_same_38_features_as_accounts(spark):
    accounts_df = make_accounts_df(spark, FEATURE_CASES)
    features_df = select_model_features(with_gold_columns(accounts_df), "id")
    assert len(set(FEATURES)) == 38 and features_df.columns == ["id", *FEATURES]
    assert_same_rows(features_df, select_model_features(gold_of(accounts_df), "id"))


def test_warehouse_ratios_round_half_away_from_zero(spark):
    halfway_bills = range(-2_001, 40_000, 2)
    rows = (
        make_account(id=bill, credit_limit=20_000, bill_amt_1=bill)
        for bill in halfway_bills
    )
    gold_df = warehouse_gold(warehouse_silver(make_df(spark, rows)))
    actual = dict(gold_df.select("id", "credit_utilization").collect())
    assert actual == {
        bill: math.copysign(abs(bill) + 1, bill) / 20_000 for bill in halfway_bills
    }
