"""Jobs that run the operators with production settings on the tables in an input folder."""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    size,
    sort_array,
    when,
    zeroifnull,
)

from duecast.llm import bpe, mixing, toxicity, warc
from duecast.llm.chosen_path import Similarity
from duecast.llm.licenses import scan_licenses
from duecast.llm.merkle import with_fingerprints
from duecast.llm.near_duplicates import find_duplicate_groups
from duecast.llm.pii import replace_pii
from duecast.llm.search import top_k
from duecast.llm.token_counts import with_token_counts
from duecast.operators.frames import ensure_parallelism
from duecast.session import apply_query_settings
from duecast.sources.folders import escape_glob
from duecast.sources.inputs import read_parquet
from duecast.sources.scratch import create_scratch_folder, materialize_as_parquet

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
PII_KEY_SETTING = "spark.duecast.pii.secret"

# Training mix settings: mean weights (cycled across sources), total size as a multiple of the
# corpus size, and the maximum number of times a document may be sampled.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` after applying the session settings for wide rows."""
    return read_parquet(
        apply_query_settings(spark), f"{escape_glob(str(source))}/{name}.parquet"
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the folder set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document using a SentencePiece model's vocabulary."""
    model_path = tokenizer or get_tokenizer_path("piece_bpe_32k.model")
    return with_token_counts(_read_documents(spark, source), model_path).select(
        "doc_id", "n_tokens"
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself.

    Components are quantized to fixed point with eight fractional bits, so scores are exact on
    every platform.
    """
    fixed_point_expr = "IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)"
    vectors = read_table(spark, source, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {fixed_point_expr}) AS embedding"
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash; store them to diff against a later crawl."""
    return with_fingerprints(_read_documents(spark, source)).select(
        "doc_id", "fingerprint", "tree"
    )


def train_toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train the classifier chain on the labelled documents in the input folder."""
    labels = read_table(spark, source, "labels").select("doc_id", "toxic")
    return toxicity.train(read_table(spark, source, "documents"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    model = train_toxicity_model(spark, source)
    scored_df = toxicity.with_toxicity(_read_documents(spark, source), model)
    probability_exprs = (
        f"toxicity.{name} AS {name}_probability" for name in model.categories
    )
    return scored_df.selectExpr("doc_id", "toxic", *probability_exprs)


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licence name mentions (the base findings) and licence notices.

    ``score`` is the highest coverage among its findings. A mention is an exact match and scores 1.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    max_coverage = zeroifnull(array_max("spans.coverage"))
    return scan_licenses(_read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "spans.label")).alias("labels"),
        when(size("mentions") > 0, 1.0).otherwise(max_coverage).alias("score"),
        size("spans").cast("long").alias("n_spans"),
    )


def load_bpe_tokenizer(path: str | None = None) -> bpe.ByteLevelBpe:
    """Load the tokenizer at ``path``, defaulting to the 50k-vocabulary one in TOKENIZER_DIR."""
    return bpe.ByteLevelBpe(path or get_tokenizer_path("byte_bpe_50k.json"))


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    return bpe.encode_and_decode(
        _read_documents(spark, source), load_bpe_tokenizer(tokenizer)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def even_start(rank: int, source: str | None) -> Sequence[float]:
    """Return the start and end weights of a source's linear schedule.

    All sources start at the same weight, and each averages its entry in ``SOURCE_WEIGHTS``.
    """
    start_weight = sum(SOURCE_WEIGHTS) / len(SOURCE_WEIGHTS)
    return start_weight, 2 * SOURCE_WEIGHTS[rank % len(SOURCE_WEIGHTS)] - start_weight


def curriculum_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document adds to the training mix, ordered by first use."""
    doc_sizes = read_table(spark, source, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    plan = mixing.plan_curriculum(
        materialize_as_parquet(doc_sizes),
        even_start,
        MIX_BUDGET,
        MAX_EPOCHS,
        col("size"),
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 0.8 Jaccard threshold on word bigrams."""
    return find_duplicate_groups(
        _read_documents(spark, source), Similarity(shingle_words=2)
    ).drop("rows")


def get_pii_key(spark: SparkSession) -> str:
    """Return the secret in ``PII_KEY_SETTING``, falling back to a non-secret key for trial runs."""
    key = spark.conf.get(PII_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set: anyone can recompute these surrogates", PII_KEY_SETTING
        )
    return key or "public trial key"


def pii_surrogates(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each text with surrogates and report the count and types of mentions."""
    pseudonymized_df = replace_pii(_read_documents(spark, source), get_pii_key(spark))
    return pseudonymized_df.withColumn("pii_kinds", array_join("pii_kinds", ","))


def archive_pages(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return each record's metadata.

    If ``archive`` is omitted, a scratch folder is used that lasts until the application exits.
    """
    archive = archive or create_scratch_folder(spark)
    warc.write_archive(read_table(spark, source, "pages"), archive)
    return warc.read_archive(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


JOBS = {
    job.__name__: job
    for job in (
        token_counts,
        nearest_vectors,
        fingerprints,
        toxicity_scores,
        license_report,
        bpe_round_trip,
        curriculum_mix,
        near_duplicate_groups,
        pii_surrogates,
        archive_pages,
    )
}
