"""Score toxicity with a classifier chain that predicts each abuse category, then the overall label.

Spark takes a size-limited sample of the labelled documents and extracts its features. The chain is
fitted on that sample (see ``classifier_chain``), and all documents are scored without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    xxhash64,
)

from duecast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    chunk_slices,
    frugal,
    release_memory,
)
from duecast.llm.classifier_chain import (
    NUM_HASHED_FEATURES,
    Features,
    ChainLink,
    fit_chain,
    predict_chain,
)
from duecast.llm.columns import sanitize_text
from duecast.sources.scratch import materialize_as_parquet

# Keywords for insults and contempt. They only assign training categories to documents already
# labelled toxic and are not used as a blocklist.
_INSULTS = "clown fool idiot imbecile jerk loser moron scum"
_CONTEMPT_WORDS = "disgusting dumb garbage pathetic stupid trash useless worthless"
# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
THRESHOLD = 0.25


class ToxicityModel(NamedTuple):
    """A fitted classifier chain and its categories. The last category is the overall label."""

    categories: tuple[str, ...]
    links: list[ChainLink]


def refined_categories() -> dict[str, Column]:
    """Derive insult, contempt and other-abuse categories from a single ``toxic`` label."""
    is_toxic = col("toxic").cast("boolean")
    has_insult, has_contempt = (
        col("text").rlike(rf"(?i)\b(?:{'|'.join(words.split())})s?\b")
        for words in (_INSULTS, _CONTEMPT_WORDS)
    )
    return {
        "insult": is_toxic & has_insult,
        "contempt": is_toxic & has_contempt,
        "other_abuse": is_toxic & ~has_insult & ~has_contempt,
        "toxic": is_toxic,
    }


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    targets: Column,
    max_rows: int,
    max_characters: int,
) -> DataFrame:
    """Sample labelled documents in ``doc_id`` hash order, up to the row and character limits."""
    labels, id_hash = labels.drop("text").dropna(), xxhash64("doc_id")
    max_labels = (F.max(name).alias(name) for name in labels.drop("doc_id").columns)
    sampled_labels = (
        labels.groupBy("doc_id").agg(*max_labels).orderBy(id_hash).limit(max_rows)
    )
    joined_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample_df = materialize_as_parquet(
        joined_df.select(id_hash.alias("draw"), "text", targets.alias("labels"))
    )
    sizes = (
        sample_df.groupBy("draw")
        .agg(F.sum(length("text") + 1))
        .orderBy("draw")
        .toArrow()
    )
    id_hashes, sizes = (column.to_numpy() for column in sizes.columns)
    over_limit = id_hashes[sizes.cumsum() > max_characters]
    return (
        sample_df.filter(col("draw") < int(over_limit[0]))
        if len(over_limit)
        else sample_df
    )


@frugal
def _extract_feature_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        features = Features.of(batch["text"])
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        columns, values = (
            to_binary_array(array, array.itemsize * offsets) for array in features[2:]
        )
        rows = batch.drop_columns("text")
        yield rows.append_column("columns", columns).append_column("values", values)


def _collect_training_set(
    sample_df: DataFrame,
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and ID hashes to the driver, ordered by hash.

    Row sizes are collected first so that each row can be written directly to a preallocated matrix.
    """
    schema = "draw long, labels array<boolean>, columns binary, values binary"
    features_df = materialize_as_parquet(
        sample_df.mapInArrow(_extract_feature_batches, schema)
    )
    features_df = features_df.withColumn(
        "key", struct("draw", xxhash64("labels", "columns", "values"))
    )
    metadata = sorted(
        features_df.selectExpr(
            "key", "labels", "length(columns) DIV 4 AS entries"
        ).collect()
    )
    lengths = np.array([meta.entries for meta in metadata], np.int64)
    offsets = lengths_to_offsets(lengths)
    slices_by_key = defaultdict(list)
    for meta, (start, end) in zip(metadata, pairwise(offsets.tolist())):
        slices_by_key[meta.key].append(slice(start, end))

    columns = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    for row in features_df.select("key", "columns", "values").toLocalIterator():
        row_slice = slices_by_key[row.key].pop()
        columns[row_slice] = np.frombuffer(row["columns"], np.int32)
        values[row_slice] = np.frombuffer(row["values"], np.float32)
    row_indices = np.repeat(
        np.arange(len(metadata), dtype=np.min_scalar_type(len(metadata))), lengths
    )
    labels = np.array([meta.labels for meta in metadata], bool)
    id_hashes = np.array([meta.key.draw for meta in metadata], np.int64)
    return Features(len(metadata), row_indices, columns, values), labels, id_hashes


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column] | None = None,
    max_rows: int = 20_000,
    max_characters: int = 32_000_000,
    folds: int = 4,
) -> ToxicityModel:
    """Fit a chain on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and label columns).

    ``categories`` maps names to conditions on ``text`` and the label columns, in chain order, and
    defaults to ``refined_categories``. Training uses a deterministic sample of at most ``max_rows``
    untruncated labelled documents, totalling at most ``max_characters``. Fitting needs about ten
    bytes of memory per character.

    Label rows containing nulls are ignored, and duplicate IDs take the maximum of each label. A
    category with no examples (e.g. when the input is empty) has probability 0 for every text.
    """
    categories = categories or refined_categories()
    targets = F.array(
        *(coalesce(c.cast("boolean"), lit(False)) for c in categories.values())
    )
    sample_df = _sample_labelled_docs(docs, labels, targets, max_rows, max_characters)
    features, label_matrix, id_hashes = _collect_training_set(sample_df)
    release_memory()
    links, _ = fit_chain(
        features, label_matrix.reshape(-1, len(categories)), id_hashes % folds
    )
    del features
    release_memory()
    return ToxicityModel(tuple(categories), links)


def _probabilities_column(model: ToxicityModel) -> Column:
    categories, links = model

    @arrow_udf(", ".join(f"`{name}` double" for name in categories))
    @frugal
    def chain_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_mask = np.zeros(NUM_HASHED_FEATURES, bool)
        for link in links:
            feature_mask[link.columns] = True
        for texts in batches:
            predictions = [
                predict_chain(links, Features.of(texts[chunk], feature_mask))
                for chunk in chunk_slices(texts)
            ]
            yield pa.StructArray.from_arrays(
                list(np.concatenate(predictions).T), categories
            )

    return chain_probabilities(sanitize_text())


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the ``toxicity`` (per-category probabilities) and ``toxic`` columns.

    ``toxic`` is true when the last category's probability exceeds ``threshold``. All rows are
    preserved, including duplicates. Null text is scored as empty, and long text is not truncated.
    """
    scored_df = docs.withColumn("toxicity", _probabilities_column(model))
    return scored_df.withColumn(
        "toxic", col("toxicity")[model.categories[-1]] > threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``with_toxicity`` would flag as toxic, leaving the columns unchanged."""
    return docs.filter(_probabilities_column(model)[model.categories[-1]] <= threshold)
