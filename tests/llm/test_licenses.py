"""Tests for the suffix automaton (against brute force) and license scans of synthetic files."""

from hypothesis import given, settings
from hypothesis import strategies as some

from duecast.llm.license_texts import LICENSE_NOTICES
from duecast.llm.licenses import scan_licenses
from duecast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_text,
)

MIT_NOTICE = LICENSE_NOTICES[0][1]
SEQUENCES = some.lists(some.integers(0, 2), min_size=1, max_size=12)


@settings(max_examples=300, deadline=None, database=None)
@given(
    some.lists(SEQUENCES, min_size=1, max_size=4),
    some.lists(some.integers(0, 3), max_size=20),
)
def test_matching_statistics_and_occurrences_match_brute_force(templates, stream):
    automaton = SuffixAutomaton(templates)
    for position, state, length in automaton.matching_statistics(enumerate(stream)):
        expected = {
            (template_idx, end): size
            for template_idx, template in enumerate(templates)
            for end in range(len(template) + 1)
            for size in range(1, min(end, position + 1) + 1)
            if template[end - size : end] == stream[position + 1 - size : position + 1]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.occurrences(state, length, shortest=1) == expected


def test_finds_all_license_name_mentions(spark):
    texts = [
        "MIT-License; mit mit license\nGeneral public LICENSE, general public",
        "submit license, mit licenses, mit é license, apache",
        "license",
    ]
    scanned = scan_licenses(make_documents_df(spark, texts).coalesce(1))
    assert collect_by_doc_id(scanned, "mentions") == [
        [("mit", 0), ("mit", 3), ("gpl", 5)],
        [],
        [],
    ]
    assert collect_by_doc_id(scanned, "n_words") == [10, 8, 1]


def test_distinguishes_similar_license_notices(spark):
    texts = [
        f"{make_text(1, 40)} {notice} {make_text(2, 40)}"
        for _, notice in LICENSE_NOTICES
    ]
    spans_by_doc = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "spans"
    )
    actual = [
        [(span.label, span.start, span.coverage) for span in spans]
        for spans in spans_by_doc
    ]
    assert actual == [[(label, 40, 1.0)] for label, _ in LICENSE_NOTICES]


def test_edited_notices_are_chained_but_fragments_are_not_reported(spark):
    words = " ".join(MIT_NOTICE.replace("/", " ").split()).split(" ")
    edited = ["Example" if i % 10 == 3 else word for i, word in enumerate(words)]
    texts = [
        "\n * ".join([*edited[:30], make_text(3, 20), *edited[30:]]),
        " ".join([*words[:40], make_text(3, 200), *words[40:]]),
        " ".join([*words[60:], *words[30:60], *words[:30]]),
        " ".join([MIT_NOTICE] * 500),
        "GNU General Public License, version 7",
    ]
    scanned = scan_licenses(make_documents_df(spark, texts))
    chained, fragmented, shuffled, repeated, unknown = collect_by_doc_id(
        scanned, "spans"
    )
    coverage = (len(words) - edited.count("Example")) / len(words)
    assert chained == [("mit", 0, len(words) + 20, coverage)]
    assert fragmented == shuffled == unknown == []
    assert [span.start for span in repeated] == list(
        range(0, 500 * len(words), len(words))
    )


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS Spans", "2 AS row", "3 AS `a.b`"
    )
    scanned = scan_licenses(docs)
    assert scanned.columns[5:] == ["row", "a.b", "n_words", "mentions", "spans"]
    assert collect_by_doc_id(scanned, "spans") == [[]] * len(EDGE_CASE_TEXTS)
    assert collect_by_doc_id(scanned, "n_words")[:6] == [0, 0, 0, 0, 1, 3]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
