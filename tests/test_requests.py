"""Tests for JSON request validation. All request bodies, including malformed ones, are synthetic."""

import json

import pytest

from duecast.operators.validation import explode_applications, validate_requests
from duecast.plans import scoring
from duecast.sources.store import TableStore
from tests.support import read_table

MINIMAL_APPLICATION = {
    "credit_limit": 500,
    "age": 18,
    "sex": 2,
    "education": 4,
    "marriage": 3,
}
VALID_BODY = json.dumps(MINIMAL_APPLICATION)
MALFORMED = ("malformed", None, "")
ACCEPTED = ("accepted", 1, "")


def make_single_request(extra_fields: str) -> tuple[str, str]:
    return "/predict", f"{VALID_BODY[:-1]}, {extra_fields}}}"


def make_batch_request(*applications: str) -> tuple[str, str]:
    return "/predict_batch", f'{{"applications": [{", ".join(applications)}]}}'


def make_invalid_result(
    invalid_fields: str, application_count: int = 1
) -> tuple[str, int, str]:
    return "invalid", application_count, invalid_fields


CASES = {
    "white space": (("/predict", f"\n {VALID_BODY}\t"), ACCEPTED),
    "numbers in quotes": (
        make_single_request('"age": " 35.0 ", "bill_amt_1": "-1e3"'),
        ACCEPTED,
    ),
    "statuses have no range": (
        make_single_request('"pay_status_1": 1e15, "pay_status_2": -99.0'),
        ACCEPTED,
    ),
    "unknown keys": (
        make_single_request('"Age": 5, "note": {"age": [null], "age": 1}, "seal": [1]'),
        ACCEPTED,
    ),
    "last repeated key is good": (
        make_single_request('"age": null, "age": 30'),
        ACCEPTED,
    ),
    "last repeated key is bad": (
        make_single_request('"age": 17'),
        make_invalid_result("age"),
    ),
    "escaped key": (
        make_single_request('"\\u0061ge": 101'),
        make_invalid_result("age"),
    ),
    "explicit null": (
        make_single_request('"pay_amt_6": null'),
        make_invalid_result("pay_amt_6"),
    ),
    "fractions": (
        make_single_request('"sex": 1.5, "pay_status_3": "0.5"'),
        make_invalid_result("pay_status_3,sex"),
    ),
    "wrong types": (
        make_single_request(
            '"sex": true, "age": [30], "pay_amt_1": {"a": 1}, "bill_amt_1": ""'
        ),
        make_invalid_result("age,bill_amt_1,pay_amt_1,sex"),
    ),
    "repeated key in a wrong type": (
        make_single_request('"pay_amt_1": {"a": 1, "a": 2}'),
        make_invalid_result("pay_amt_1"),
    ),
    "not finite": (
        make_single_request('"pay_amt_1": 1e999'),
        make_invalid_result("pay_amt_1"),
    ),
    "not a number": (
        make_single_request('"pay_amt_2": "NaN", "age": "35d"'),
        make_invalid_result("age,pay_amt_2"),
    ),
    "only a boolean is wrong": (
        make_single_request('"sex" :\n true'),
        make_invalid_result("sex"),
    ),
    "only a list is wrong": (
        make_single_request('"pay_amt_1": [5]'),
        make_invalid_result("pay_amt_1"),
    ),
    "no limit": (
        make_single_request('"credit_limit": 0'),
        make_invalid_result("credit_limit"),
    ),
    "empty object": (
        ("/predict", "{}"),
        make_invalid_result("age,credit_limit,education,marriage,sex"),
    ),
    "no body": (("/predict", None), MALFORMED),
    "empty body": (("/predict", ""), MALFORMED),
    "json null": (("/predict", "null"), MALFORMED),
    "json string": (("/predict", json.dumps(VALID_BODY)), MALFORMED),
    "json list": (("/predict", f"[{VALID_BODY}]"), MALFORMED),
    "cut off": (("/predict", VALID_BODY[:-1]), MALFORMED),
    "trailing text": (("/predict", f"{VALID_BODY} x"), MALFORMED),
    "trailing bracket": (("/predict", f"{VALID_BODY}]"), MALFORMED),
    "two values": (("/predict", f"{VALID_BODY},{VALID_BODY}"), MALFORMED),
    "single quotes": (("/predict", str(MINIMAL_APPLICATION)), MALFORMED),
    "bare NaN": (make_single_request('"pay_amt_1": NaN'), MALFORMED),
    "leading zero": (make_single_request('"age": 030'), MALFORMED),
    "other endpoint": (("/health", VALID_BODY), MALFORMED),
    "empty batch": (make_batch_request(), ("accepted", 0, "")),
    "largest batch": (make_batch_request(*[VALID_BODY] * 1000), ("accepted", 1000, "")),
    "too large": (make_batch_request(*[VALID_BODY] * 1001), ("too_large", 1001, "")),
    "invalid and too large": (
        make_batch_request(*[VALID_BODY] * 1000, make_single_request('"sex": 0')[1]),
        make_invalid_result("sex", 1001),
    ),
    "offenders are listed once": (
        make_batch_request(
            make_single_request('"sex": 0')[1],
            VALID_BODY,
            make_single_request('"sex": 3, "age": 1')[1],
        ),
        make_invalid_result("age,sex", 3),
    ),
    "null in a batch": (make_batch_request(VALID_BODY, "null"), MALFORMED),
    "number in a batch": (make_batch_request(VALID_BODY, "7", VALID_BODY), MALFORMED),
    "string in a batch": (make_batch_request(json.dumps(VALID_BODY)), MALFORMED),
    "list in a batch": (make_batch_request(f"[{VALID_BODY}]"), MALFORMED),
    "batch without a list": (
        ("/predict_batch", f'{{"applications": {VALID_BODY}}}'),
        MALFORMED,
    ),
    "batch as text": (
        ("/predict_batch", json.dumps({"applications": f"[{VALID_BODY}]"})),
        MALFORMED,
    ),
    "batch under another key": (
        ("/predict_batch", f'{{"Applications": [{VALID_BODY}]}}'),
        MALFORMED,
    ),
    "bare list as batch": (
        ("/predict_batch", f"[{make_batch_request(VALID_BODY)[1]}]"),
        MALFORMED,
    ),
    "last list counts": (
        (
            "/predict_batch",
            f'{{"applications": [{{}}, {{}}], "applications": [{VALID_BODY}]}}',
        ),
        ACCEPTED,
    ),
    "list after a wrong type": (
        ("/predict_batch", f'{{"applications": [7], "applications": [{VALID_BODY}]}}'),
        ACCEPTED,
    ),
    "wrong type after a list": (
        ("/predict_batch", f'{{"applications": [{VALID_BODY}], "applications": 7}}'),
        MALFORMED,
    ),
}


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(case, *request) for case, (request, _) in CASES.items()]
    return validate_requests(spark.createDataFrame(rows, ["name", "endpoint", "body"]))


@pytest.fixture(scope="module")
def verdicts(validated):
    rows = validated.select(
        "name", "status", "application_count", "invalid_fields"
    ).collect()
    return {row.name: row[1:] for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_validation_returns_expected_result(verdicts, case):
    assert verdicts[case] == CASES[case][1]


def test_casts_numeric_strings_and_defaults_missing_monthly_fields_to_zero(validated):
    row = (
        explode_applications(validated, "name")
        .filter("name = 'numbers in quotes'")
        .first()
    )
    assert (row.position, row.age, row.bill_amt_1, row.bill_amt_2) == (1, 35, -1000, 0)


def test_rejected_requests_are_stored_with_original_body(spark, tables, tmp_path):
    validated_df = scoring.validate_requests(spark, tables, str(tmp_path))
    requests = read_table(tables, "scoring_requests").to_pylist()
    bodies_by_id = {request["request_id"]: request["body"] for request in requests}
    rejected_rows = (
        TableStore(spark, str(tmp_path)).read(scoring.REJECTED_REQUESTS).collect()
    )
    assert {(row.request_id, row.status, row.body) for row in rejected_rows} == {
        (row.request_id, row.status, bodies_by_id[row.request_id])
        for row in validated_df.filter("status <> 'accepted'").collect()
    }
