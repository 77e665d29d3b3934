"""Test Merkle fingerprints against a pure-Python reference, and edit detection on known changes."""

from hashlib import sha256

from duecast.llm.merkle import (
    find_first_edit,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_query_plan,
    make_text,
)

LINES = [make_text(seed, 9) for seed in range(200)]


def compute_merkle_root(text: str) -> str:
    def digest(level: str, content: str) -> str:
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in text.split("\n"):
        sections[-1].append(digest("paragraph", paragraph) + str(len(paragraph) + 1))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "root",
        ",".join(digest("section", ",".join(leaves)) for leaves in sections if leaves),
    )


def compare(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    trees = pairs_df.select(
        build_merkle_tree("one").alias("one"), build_merkle_tree("other").alias("other")
    )
    tree_cols = trees.one, trees.other
    return trees.select(
        tree_similarity(*tree_cols), find_first_edit(*tree_cols)
    ).collect()


def test_roots_match_reference_and_are_unique_per_text(spark, capsys):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\na", "a\nb\n", "a\n\nb"]
    fingerprinted = with_fingerprints(
        make_documents_df(spark, texts).selectExpr("*", "1 AS tree")
    )
    roots = collect_by_doc_id(fingerprinted, "fingerprint")
    assert roots == [compute_merkle_root(text or "") for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})
    assert "Python" not in get_query_plan(fingerprinted, capsys)


def test_similarity_weights_shared_paragraphs_by_length(spark):
    pairs = [
        (None, ""),
        ("abc", "xyz"),
        ("abcdefg\nx", "abcdefg\ny\ny"),
        ("a", "a\nb"),
        ("", "a"),
    ]
    assert compare(spark, pairs) == [(1, None), (0, 0), (8 / 12, 1), (0.5, 1), (0, 0)]


def test_finds_first_edit_at_any_position(spark):
    positions = range(1, 60)
    changed = ["\n".join([*LINES[:i], "new", *LINES[i + 1 : 60]]) for i in positions]
    truncated = ["\n".join(LINES[:i]) for i in positions]
    actual = compare(
        spark, [("\n".join(LINES[:60]), other) for other in changed + truncated]
    )
    assert [position for _, position in actual] == [*positions, *positions]


def test_insertion_changes_at_most_one_section_hash(spark):
    texts = ["\n".join(LINES), "\n".join(["new", *LINES])]
    trees = collect_by_doc_id(
        with_fingerprints(make_documents_df(spark, texts)), "tree"
    )
    before, after = ({section.hash for section in tree.sections} for tree in trees)
    assert len(before) > 10 and len(before - after) <= 1


def test_locates_edits_between_corpus_versions(spark):
    edited = [*LINES[:20], "inserted", *LINES[20:90], "changed", *LINES[91:]]
    before = make_documents_df(
        spark, ["\n".join(LINES), "kept", "kept", "gone", "a"], [1, 2, 2, 3, None]
    )
    after = make_documents_df(spark, ["\n".join(edited), "kept", "a"], [1, 2, None])
    assert sorted(locate_edits(*map(with_fingerprints, (before, after))).collect()) == [
        (1, "added", 20),
        (1, "added", 91),
        (1, "removed", 90),
        (3, "removed", 0),
    ]


def test_empty_input_has_no_edits(spark):
    empty_df = with_fingerprints(make_documents_df(spark, []))
    assert locate_edits(empty_df, empty_df).isEmpty()
