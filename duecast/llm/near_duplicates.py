"""Near-duplicate detection using MinHash candidates, exact verification and connected components.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Chosen-path trees (``chosen_path``) produce small candidate groups and oversized (``crowded``)
   groups.
3. Candidates are assigned to cells of bounded size, where their full shingle sets are compared. A
   text is shuffled once per cell rather than once per pair, and a cell emits one edge per document.
4. An oversized group is first split into cells that share a pivot, which connects a cluster of near
   duplicates in linear time. Documents outside its largest component are then compared with all
   other members block by block, so no edges are missed because of group size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, min_by, struct

from duecast.llm.batches import (
    to_binary_array,
    chunk_slices,
    frugal,
    run_start_mask,
    rebatch_by_key,
)
from duecast.llm.chosen_path import Similarity, find_candidate_groups, to_sketch_matrix
from duecast.llm.columns import pack_row, unpack_row, sanitize_text
from duecast.llm.components import connected_components
from duecast.llm.joins import broadcast_if_fits
from duecast.llm.minhash import (
    ShingleSets,
    label_components,
    find_similar_pairs,
    hamming_distance,
)
from duecast.sources.scratch import materialize_as_parquet

_LEAVES_PER_BLOCK = 4


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    shingle_size = similarity.shingle_words
    seed = similarity.seed

    @frugal
    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            sets = ShingleSets.of(batch["text"], shingle_size)
            (tokens, sketches), row_offsets = sets.minwise(seed), np.arange(
                len(batch) + 1
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(sets.bounds),
                "digest": sets.digests(),
                "tokens": pa.ListArray.from_arrays(
                    row_offsets * tokens.shape[1], tokens.ravel()
                ),
                "sketch": to_binary_array(
                    sketches.ravel(), row_offsets * sketches.shape[1]
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, tokens array<short>, sketch binary"
    return texts.mapInArrow(minhash_batches, schema)


def _repartition_by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "doc_id")


def _iter_cell_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    starts = np.flatnonzero(run_start_mask(batch["cell"].to_numpy())).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(batch)]))


def _confirmed_links(
    cells: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare full shingle sets per ``cell``; link each document to its component's smallest id."""
    shingle_size = similarity.shingle_words
    threshold = similarity.exact_threshold

    @frugal
    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            chunks = (
                batch["text"][chunk_slice]
                for chunk_slice in chunk_slices(batch["text"])
            )
            sets = [
                hashes
                for chunk in chunks
                for hashes in ShingleSets.of(chunk, shingle_size).split()
            ]
            ids = batch["doc_id"].to_numpy()
            root_ids = ids.copy()
            for cell in _iter_cell_slices(batch):
                pairs = find_similar_pairs(sets[cell], threshold)
                root_ids[cell] = ids[cell][label_components(len(ids[cell]), *pairs)]
            yield pa.record_batch({"doc_id": ids, "reached": root_ids}).filter(
                ids != root_ids
            )

    members = _repartition_by_cell(
        texts.join(broadcast_if_fits(materialize_as_parquet(cells)), "doc_id")
    )
    return members.mapInArrow(verify_candidates, "doc_id long, reached long")


def _build_pivot_cells(oversized_groups: DataFrame, rows: int) -> DataFrame:
    """Split oversized groups into cells of about ``rows`` documents that all include the pivot.

    The pivot is the group's smallest id. A document in oversized groups from several trees is
    assigned only to the group with the smallest pivot.
    """
    pivots = oversized_groups.groupBy("group").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    members = oversized_groups.join(
        broadcast_if_fits(materialize_as_parquet(pivots)), "group"
    )
    assignments = members.groupBy("doc_id").agg(
        F.min(struct("pivot", "size")).alias("crowd")
    )
    return assignments.selectExpr(
        f"xxhash64(crowd.pivot, pmod(xxhash64(doc_id), ceil(crowd.size / {rows}))) AS cell",
        "explode(array(doc_id, crowd.pivot)) AS doc_id",
    ).distinct()


def _find_multi_component_groups(
    oversized_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``core``, ``doc_id`` and ``component_id`` for members of multi-component groups.

    ``core`` is a group's largest component. Groups with the same core are merged across trees so
    that their members are compared only once.
    """
    members = oversized_groups.join(components, "doc_id", "left")
    members = materialize_as_parquet(
        members.withColumn("component_id", coalesce("component_id", "doc_id"))
    )
    largest_component = min_by("component_id", struct(-col("count"), "component_id"))
    cores = (
        members.groupBy("group", "component_id")
        .count()
        .groupBy("group")
        .agg(largest_component.alias("core"), count("*").alias("components"))
        .filter("components > 1")
    )
    members = members.join(broadcast_if_fits(materialize_as_parquet(cores)), "group")
    return members.select("core", "doc_id", "component_id").distinct()


def _build_cross_component_cells(
    members: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build cells that pair each block of non-core documents with every block in its group.

    Each cell keeps only the documents within the sketch radius of one from another component.
    """
    block_rows = _LEAVES_PER_BLOCK * similarity.leaf_rows
    radius = similarity.sketch_radius

    @frugal
    def filter_by_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            bits = to_sketch_matrix(batch)
            components = batch["component_id"].to_numpy()
            is_candidate = np.zeros(len(batch), bool)
            for cell in _iter_cell_slices(batch):
                in_radius = (
                    hamming_distance(bits[cell, None], bits[None, cell]) <= radius
                )
                is_candidate[cell] = (
                    in_radius & (components[cell, None] != components[cell])
                ).any(axis=1)
            yield batch.select(["cell", "doc_id"]).filter(is_candidate)

    block_counts = members.groupBy("core").agg(
        expr(f"ceil(count_if(component_id != core) / {block_rows}) AS outer_blocks"),
        expr(f"ceil(count_if(component_id = core) / {block_rows}) AS core_blocks"),
    )
    doc_hash = "xxhash64(core, doc_id)"
    core_block = f"outer_blocks + pmod({doc_hash}, core_blocks)"
    outer_block = f"pmod({doc_hash}, outer_blocks)"
    partner_blocks = (
        "sequence(0, outer_blocks + IF(component_id = core, 0, core_blocks) - 1)"
    )
    cells = (
        sketches.join(broadcast_if_fits(members), "doc_id")
        .join(broadcast_if_fits(materialize_as_parquet(block_counts)), "core")
        .withColumn(
            "block", expr(f"IF(component_id = core, {core_block}, {outer_block})")
        )
        .withColumn("partner", expr(f"explode({partner_blocks})"))
        .withColumn("cell", expr("xxhash64(core, sort_array(array(block, partner)))"))
        .select("cell", "doc_id", "component_id", "sketch")
    )
    return _repartition_by_cell(cells).mapInArrow(
        filter_by_sketch, "cell long, doc_id long"
    )


def _find_near_duplicate_components(
    signatures: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    groups = materialize_as_parquet(find_candidate_groups(signatures, similarity))
    cells = groups.filter("NOT crowded").selectExpr("group AS cell", "doc_id")
    oversized_groups = groups.filter("crowded").drop("crowded")
    if oversized_groups.isEmpty():
        return connected_components(_confirmed_links(cells, texts, similarity))

    cells = cells.union(_build_pivot_cells(oversized_groups, similarity.leaf_rows))
    components = connected_components(_confirmed_links(cells, texts, similarity))
    multi_component_groups = materialize_as_parquet(
        _find_multi_component_groups(oversized_groups, components)
    )
    if multi_component_groups.isEmpty():
        return components
    cells = _build_cross_component_cells(
        multi_component_groups, signatures.select("doc_id", "sketch"), similarity
    )
    return connected_components(
        components.union(_confirmed_links(cells, texts, similarity))
    )


def find_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and the row count ``rows`` per ``doc_id``.

    ``text`` is split on ASCII whitespace with A-Z lowercased; other columns are ignored.
    ``component_id`` is the smallest id in the document's connected component of near duplicates,
    and the document with that id is marked ``kept``. Every edge is verified on the full texts, and
    the threshold is inclusive.

    A text shorter than the shingle size is a single shingle. Null or blank texts have no shingles
    and never match. Rows with a null id are ignored. Rows that share an id are treated as one
    document, with the maximum shingle count and minimum component id across its texts.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    signatures = materialize_as_parquet(_compute_signatures(texts, similarity))
    distinct_signatures = materialize_as_parquet(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(first(c).alias(c) for c in ("tokens", "sketch")),
        )
    )
    components = _find_near_duplicate_components(
        distinct_signatures, texts, similarity
    ).toDF("original", "component_id")

    # Assign a component to each set's representative, then propagate it to the exact duplicates.
    # Spark's skew join handling splits hot digest keys.
    representatives = distinct_signatures.selectExpr("digest", "doc_id AS original")
    digest_components = representatives.join(components, "original", "left")
    min_component_id = F.min(coalesce("component_id", "original", "doc_id"))
    return (
        signatures.join(digest_components, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            min_component_id.alias("component_id"),
            (min_component_id == col("doc_id")).alias("kept"),
            count("*").alias("rows"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group from ``find_duplicate_groups``.

    All columns are preserved. If several rows share a kept id, only the one whose text sorts first
    is retained. Rows with a null id or no words are all retained.
    """
    groups = find_duplicate_groups(docs, similarity)
    affected_ids = materialize_as_parquet(
        groups.filter("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    rows = pack_row(docs, doc_id=col("doc_id"))
    unaffected_docs = unpack_row(
        rows.join(broadcast_if_fits(affected_ids), "doc_id", "left_anti")
    )
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_rows = rows.join(broadcast_if_fits(duplicate_ids), "doc_id", "left_semi")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", sanitize_text("row.text")).alias("row")
    )
    return unaffected_docs.union(unpack_row(deduplicated))
