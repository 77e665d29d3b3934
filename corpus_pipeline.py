"""Corpus preprocessing: toxicity filtering, deduplication, PII replacement, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns. See the operators in ``duecast.llm`` for how null,
empty, long and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, shiftleft, struct

from duecast.cli import main
from duecast.llm import bpe, jobs, mixing
from duecast.llm.columns import pack_row, unpack_row
from duecast.llm.near_duplicates import drop_near_duplicates
from duecast.llm.pii import replace_pii
from duecast.llm.toxicity import drop_toxic
from duecast.sources.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for modified documents."""
    packed_df = docs.select(struct("*").withField("text", lit("")).alias("row"), "text")
    replaced_df = replace_pii(packed_df, jobs.get_pii_key(spark))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = expr("IF(n_mentions > 0, length(text), row.n_chars)")
        row = row.withField("n_chars", length)
    return unpack_row(replaced_df.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the curriculum in training order. Documents may be repeated or omitted."""
    sized_df = pack_row(
        docs, doc_id=col("doc_id"), source=col("source"), size=mixing.word_count()
    )
    plan = mixing.plan_curriculum(
        sized_df, jobs.even_start, jobs.MIX_BUDGET, jobs.MAX_EPOCHS, col("size")
    )
    return unpack_row(mixing.build_training_order(plan))


def _row_order_column(docs: DataFrame) -> Column:
    """Return a sort key for the order in which Spark wrote the rows, or null for other sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return lit(None).cast("long")
    part_number = regexp_extract(metadata.file_name, r"^part-(\d+)", 1).try_cast("long")
    return shiftleft(part_number, 32) + metadata.row_index


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and SHA-256 of the decoded text.

    Encoding shuffles the rows; sort by ``stream_order`` to restore the training order.
    """
    ordered_df = docs.select(
        "doc_id", _row_order_column(docs).alias("stream_order"), "text"
    )
    return bpe.encode_and_decode(ordered_df, jobs.load_bpe_tokenizer()).selectExpr(
        "doc_id",
        "stream_order",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
