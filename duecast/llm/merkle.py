"""Merkle tree document fingerprints, computed with only built-in Spark functions.

The leaves are a text's paragraphs (lines), each section hashes its leaves, and the root hashes the
sections. Equal roots imply equal texts; otherwise, only the differing sections need to be compared
to locate the edits. Sections use content-defined chunking: each ends at an empty line or at a
paragraph whose hash meets a boundary condition, so an inserted paragraph affects only its section.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from duecast.llm.columns import let, sanitize_text

_HEX_DIGITS = 64
# A leaf that sorts before this digit ends its section (one in eight on average).
_SECTION_BOUNDARY_DIGIT = "2"


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` with a level prefix so a paragraph cannot collide with a section or root."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    """Concatenate a paragraph's digest and weight (character count including the line break)."""
    return concat(
        _digest("paragraph", paragraph), (length(paragraph) + 1).cast("string")
    )


def _leaf_weight(leaf: Column) -> Column:
    return substr(leaf, lit(_HEX_DIGITS + 1)).cast("long")


def _split_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = element_at(leaves, position)
        return (
            (position == size(leaves))
            | (leaf < _SECTION_BOUNDARY_DIGIT)
            | (_leaf_weight(leaf) == 1)
        )

    def build_section(start: Column, end: Column) -> Column:
        section_leaves = F.slice(leaves, start + 1, end - start)
        digest = _digest("section", array_join(section_leaves, ","))
        return struct(
            digest.alias("hash"),
            start.alias("first_paragraph"),
            section_leaves.alias("leaves"),
        )

    def split_at(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: build_section(zeroifnull(get(ends, i - 1)), end)
        )

    return let(F.filter(sequence(lit(1), size(leaves)), is_section_end), split_at)


def build_merkle_tree(text: Column | str) -> Column:
    """Build a struct of ``root`` and ``sections`` (``hash``, ``first_paragraph``, ``leaves``).

    Null text is treated as empty, and empty text as a single empty paragraph. Run time and output
    size are linear in the text length.
    """

    def build_tree(sections: Column) -> Column:
        root = _digest("root", array_join(sections["hash"], ","))
        return struct(root.alias("root"), sections.alias("sections"))

    leaves = transform(split(sanitize_text(text), "\n"), _build_leaf)
    return let(let(leaves, _split_sections), build_tree)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of ``text`` and its root hash as ``fingerprint``.

    Existing columns with those names are replaced. All rows are preserved, including duplicates.
    """
    trees_df = docs.withColumn("tree", build_merkle_tree("text"))
    return trees_df.withColumn("fingerprint", col("tree.root"))


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two trees' paragraphs, weighted by character count.

    Duplicate paragraphs count once.
    """

    def sum_weights(leaves: Column) -> Column:
        return aggregate(
            leaves, lit(0).cast("long"), lambda acc, leaf: acc + _leaf_weight(leaf)
        )

    leaves = [flatten(tree["sections"]["leaves"]) for tree in (left_tree, right_tree)]
    jaccard = sum_weights(array_intersect(*leaves)) / sum_weights(array_union(*leaves))
    return when(left_tree["root"] == right_tree["root"], 1.0).otherwise(jaccard)


def find_first_edit(left_tree: Column, right_tree: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null if the trees are equal."""

    def find_first_mismatch(left: Column, right: Column) -> Column:
        is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
        return (array_position(is_equal, False) - 1).cast("int")

    def find_edit_in_section(index: Column) -> Column:
        left, right = (get(tree["sections"], index) for tree in (left_tree, right_tree))
        start = coalesce(left["first_paragraph"], right["first_paragraph"])
        return start + zeroifnull(find_first_mismatch(left["leaves"], right["leaves"]))

    section_index = find_first_mismatch(
        left_tree["sections"]["hash"], right_tree["sections"]["hash"]
    )
    return when(
        left_tree["root"] != right_tree["root"],
        let(section_index, find_edit_in_section),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two fingerprinted versions of a corpus.

    Both inputs need ``doc_id`` and ``tree``, but not the text. Returns ``doc_id``, ``change``
    ('removed' or 'added') and the ``paragraph`` index in the version that contains it. Paragraphs
    that only moved are not reported. If a document is missing from one version, all its paragraphs
    are reported. Rows with the same id, including null, are treated as one document.
    """

    def anti_join_both_ways(dfs: list[DataFrame], hash_col: str) -> list[DataFrame]:
        old_df, new_df = (
            df.withColumn("key", struct("doc_id", hash_col)) for df in dfs
        )
        return [
            old_df.join(new_df, "key", "left_anti"),
            new_df.join(old_df, "key", "left_anti"),
        ]

    unmatched_dfs = anti_join_both_ways(
        [df.select("doc_id", "tree.*") for df in (before, after)], "root"
    )
    unmatched_dfs = anti_join_both_ways(
        [df.select("doc_id", inline("sections")) for df in unmatched_dfs], "hash"
    )
    leaf_exprs = ("doc_id", "first_paragraph", "posexplode(leaves) AS (at, leaf)")
    unmatched_dfs = anti_join_both_ways(
        [df.selectExpr(*leaf_exprs) for df in unmatched_dfs], "leaf"
    )
    removed_df, added_df = (
        df.selectExpr(
            "doc_id", f"'{change}' AS change", "first_paragraph + at AS paragraph"
        )
        for df, change in zip(unmatched_dfs, ("removed", "added"))
    )
    return removed_df.union(added_df).distinct()
