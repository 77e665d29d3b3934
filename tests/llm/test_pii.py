"""Tests for PII surrogate replacement. All names, addresses, numbers and keys are synthetic."""

import ipaddress
import re

import pytest

from duecast.llm import pii
from duecast.llm.pii import SurrogateExhaustedError, assign_surrogates, replace_pii
from duecast.llm.pii_patterns import GIVEN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_query_plan,
)

KEY = "a key for the tests"
# Each entry is (mention, PII kind, regex that the surrogate must match).
PII_MENTIONS = [
    ("jo.81@mail7.example.com", "email", r"[a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
    ("ÉTÉ_9@EXAMPLE.ORG", "email", r"[A-Z]{3}_\d@[A-Z]{7}\.ORG"),
    ("почта@пример.рф", "email", r"[а-я]{5}@[а-я]{6}\.рф"),
    ("+1 (017) 555-7713", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("+49 30 5550 1234", "phone", r"\+49 \d\d \d{4} \d{4}"),
    ("203.0.113.42", "ipv4", r"\d{3}\.\d\.\d{3}\.\d\d"),
    (
        "2001:db8:0:0:0:ff00:42:8329",
        "ipv6",
        r"\d{4}:[a-f]{2}\d:\d:\d:\d:[a-f]{2}\d\d:\d\d:\d{4}",
    ),
    ("4111 1111 1111 1111", "card", r"4\d{3} \d{4} \d{4} \d{4}"),
    ("9807915762804490", "card", r"9\d{15}"),
    ("000-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("DE00 1234 5678 9012 3456 78", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ('token = "04dbebab91ab85687d33eeaaf9ac"', "secret", r'token = "[0-9a-f]{28}"'),
    (
        "ghp_madeUp0123456789abcdXYZ",
        "secret",
        r"ghp_[a-z]{4}[A-Z][a-z]\d{10}[a-z]{4}[A-Z]{3}",
    ),
]
PII_FREE_TEXTS = [
    "Version 1.2.3.4.5, pi is 3.1415926535897932 and 999.1.1.1 is no address.",
    "On 2024-01-15 the MIT License cost 1,250.00; Mark the token = next_token_in_the_stream.",
    "Anna said so. Write to @someone, 100% of %s.",
]
PERSON_NAME_TEXTS = [
    "Anna Quillfeather met Dr. John Brackwater. Quillfeather left, and Anna too.",
    "Mrs Quillfeather",
    "Иван Тестов и Ольга Тестова",
    "Ελένη Δοκιμοπούλου",
]
FORMAT_VARIANTS = [
    "JO.81@MAIL7.EXAMPLE.COM!!",
    "a@mail7.example.com",
    "017.555.7713",
    "4111111111111111",
]
TEXTS = [
    *(f"See {mention}, please." for mention, *_ in PII_MENTIONS),
    *PII_FREE_TEXTS,
    *PERSON_NAME_TEXTS,
    *FORMAT_VARIANTS,
]


@pytest.fixture(scope="module")
def replaced(spark):
    rows = replace_pii(make_documents_df(spark, TEXTS + EDGE_CASE_TEXTS), KEY).collect()
    assert len(rows) == len(TEXTS + EDGE_CASE_TEXTS)
    return {(TEXTS + EDGE_CASE_TEXTS)[row.doc_id]: row for row in rows}


def extract_surrogate(replaced, mention: str) -> str:
    return re.fullmatch(
        r"See (.*), please\.", replaced[f"See {mention}, please."].text
    )[1]


@pytest.mark.parametrize(("mention", "kind", "form"), PII_MENTIONS)
def test_surrogate_preserves_type_and_format(replaced, mention, kind, form):
    assert replaced[f"See {mention}, please."][-2:] == (1, [kind])
    assert re.fullmatch(form, extract_surrogate(replaced, mention))
    assert extract_surrogate(replaced, mention) != mention


def test_surrogates_preserve_luhn_checksum_and_ip_validity(replaced):
    digits = [
        int(digit)
        for digit in extract_surrogate(replaced, "4111 1111 1111 1111")
        if digit != " "
    ]
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0
    assert ipaddress.ip_address(extract_surrogate(replaced, "203.0.113.42"))


def test_texts_without_pii_are_unchanged(replaced):
    for text in PII_FREE_TEXTS + EDGE_CASE_TEXTS:
        assert (replaced[text].text, *replaced[text][-2:]) == (text, 0, [])


def test_format_variants_get_consistent_surrogates(replaced):
    uppercase_email, same_domain_email, phone, card = (
        replaced[text].text for text in FORMAT_VARIANTS
    )
    email = extract_surrogate(replaced, "jo.81@mail7.example.com")
    assert uppercase_email == f"{email.upper()}!!"
    assert same_domain_email.split("@")[1] == email.split("@")[1]
    assert phone.split(".") == re.findall(
        r"\d{3,}", extract_surrogate(replaced, "+1 (017) 555-7713")
    )
    assert card == extract_surrogate(replaced, "4111 1111 1111 1111").replace(" ", "")


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    english, titled, russian, greek = (
        replaced[text].text for text in PERSON_NAME_TEXTS
    )
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. \2 left, and \1 too\."
    given, surname, other_given, other_surname = re.fullmatch(pattern, english).groups()
    assert (
        given in GIVEN_NAMES["Latin", "female"]
        and other_given in GIVEN_NAMES["Latin", "male"]
    )
    assert not {given, surname, other_given, other_surname} & set(
        re.findall(r"\w+", PERSON_NAME_TEXTS[0])
    )
    assert titled == f"Mrs {surname}" and surname != other_surname

    male, stem, female = re.fullmatch(
        r"(\w+) ([А-Я][а-я]{3})ов и (\w+) \2ова", russian
    ).groups()
    assert (
        male in GIVEN_NAMES["Cyrillic", "male"]
        and female in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert stem != "Тест"
    assert (
        re.fullmatch(r"(\w+) [Α-Ω][α-ω]+ου", greek)[1] in GIVEN_NAMES["Greek", "female"]
    )


def test_surrogates_depend_on_key_but_not_partitioning(spark, replaced):
    docs = make_documents_df(spark, TEXTS).coalesce(1)
    same_key_texts, other_key_texts = (
        collect_by_doc_id(replace_pii(docs, key), "text") for key in (KEY, "other")
    )
    assert same_key_texts == [replaced[text].text for text in TEXTS]
    assert not set(same_key_texts[: len(PII_MENTIONS)]) & set(other_key_texts)


def test_surrogates_are_unique_in_small_value_space(spark):
    values = [f"{number:02d}" for number in range(20)]
    entities = spark.createDataFrame(
        [("ssn", value) for value in values * 2], ["kind", "value"]
    )
    surrogates = dict(
        assign_surrogates(entities, KEY).select("value", "surrogate").collect()
    )
    assert (
        sorted(surrogates) == values and len({*surrogates, *surrogates.values()}) == 40
    )


def test_raises_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(pii, "MAX_ATTEMPTS", 2)
    entities = spark.createDataFrame(
        [("ssn", digit) for digit in "0123456789"], ["kind", "value"]
    )
    with pytest.raises(SurrogateExhaustedError):
        assign_surrogates(entities, KEY)


def test_handles_duplicates_long_texts_and_column_conflicts_without_python_udfs(
    spark, capsys
):
    texts = ["a@example.com", "a@example.com", "a@example.com\n" * 5_000]
    docs = make_documents_df(spark, texts, [1, 1, None]).selectExpr(
        "*", "1 AS n_mentions", "2 AS row_no"
    )
    result = replace_pii(docs, KEY)
    first, duplicate, long_row = sorted(
        result.collect(), key=lambda row: row.n_mentions
    )
    assert (
        first == duplicate
        and first.text != texts[0]
        and long_row.text == f"{first.text}\n" * 5_000
    )
    assert (
        result.columns[5:] == ["row_no", "n_mentions", "pii_kinds"]
        and long_row.row_no == 2
    )
    assert not re.search("Python|InArrow|InPandas", get_query_plan(result, capsys))


def test_empty_input_returns_no_rows(spark):
    assert replace_pii(make_documents_df(spark, []), KEY).count() == 0
