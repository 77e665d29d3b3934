"""Pseudonymize PII with keyed surrogates, using only built-in Spark functions.

Each distinct entity in the corpus maps to one surrogate of the same type and format, so references
stay consistent within and across documents. Collision checks ensure that distinct entities get
distinct surrogates and that no surrogate equals another entity's real value in the corpus.
Documents without PII are neither modified nor shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    split,
    when,
)

from duecast.llm import pii_patterns as patterns
from duecast.llm.columns import pack_row, unpack_row
from duecast.llm.joins import broadcast_if_fits
from duecast.llm.surrogates import (
    classify_mention,
    generate_surrogate,
    normalize_mention,
    apply_mention_format,
)
from duecast.sources.scratch import materialize_as_parquet

MAX_ATTEMPTS = 64


class SurrogateExhaustedError(RuntimeError):
    """Raised when the corpus leaves too few of a format's possible values free for surrogates."""


def _mention_pattern(text: Column) -> Column:
    """Build a per-text regex matching any PII mention and standalone parts of its full names."""
    full_names = regexp_extract_all(
        text, lit(patterns.with_word_boundaries(patterns.PERSON_PATTERN)), 0
    )
    name_parts = regexp_extract_all(
        array_join(full_names, " "), lit(patterns.NAME_PATTERN), 0
    )
    name_parts = array_except(name_parts, lit(patterns.TITLES))
    alternation = concat_ws("|", lit(patterns.MENTION_PATTERN), name_parts)
    return format_string(patterns.with_word_boundaries("%s"), alternation)


def _explode_mention_parts(split_docs: DataFrame) -> DataFrame:
    """Return one row per mention, or per word of a person's name, with its position and entity."""
    mentions = split_docs.select(
        "row_no", posexplode("mentions").alias("mention_no", "mention")
    )
    is_person = col("mention").rlike(f"^{patterns.PERSON_PATTERN}$")
    words = when(is_person, split("mention", " ")).otherwise(array("mention"))
    parts = mentions.select(
        "row_no", "mention_no", posexplode(words).alias("word_no", "surface")
    )
    parts = parts.withColumn("kind", classify_mention(col("surface")))
    return parts.withColumn("value", normalize_mention(col("kind"), col("surface")))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a ``surrogate`` that is unique within its kind.

    An entity is retried if its candidate collides with a real value, a previously assigned
    surrogate, or the candidate of a smaller value. Given names are not identifying and come from a
    short list, so they are permuted and may coincide with real values.
    """
    pending = materialize_as_parquet(entities.select("kind", "value").distinct())
    reserved = pending.filter("kind != 'given'").selectExpr(
        "kind", "value AS surrogate"
    )
    num_pending, assignments = pending.count(), []
    for attempt in range(MAX_ATTEMPTS):
        surrogate_expr = generate_surrogate(col("kind"), col("value"), key, attempt)
        # A generator stops Spark from inlining the expensive expression into join keys and filters.
        candidates = pending.withColumn(
            "surrogate", explode_outer(array(surrogate_expr))
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        assigned = materialize_as_parquet(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(assigned)
        num_pending -= assigned.count()
        if not num_pending:
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = materialize_as_parquet(
            pending.join(assigned, ["kind", "value"], "left_anti")
        )
    raise SurrogateExhaustedError(
        f"{num_pending} entities have no surrogate after {MAX_ATTEMPTS} draws"
    )


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_mentions`` and sorted ``pii_kinds``.

    Detects email and IP addresses, phone, card, account and social security numbers, access keys,
    and names that follow a title or a known given name. Names keep their gender and script; other
    values keep their format. The result is deterministic for a given ``key`` and corpus. Anyone
    with the key, or the hashes of it shown in query plans, can test guesses of the original values.
    The original values are also written to the shared scratch directory.

    All rows are preserved, including duplicates, and no id column is required. Null, empty and
    PII-free texts are unchanged; long texts are scanned in full. Existing columns with the same
    names as the added ones are overwritten.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = col("text")
    has_mention = coalesce(
        text.rlike(patterns.with_word_boundaries(patterns.MENTION_PATTERN)), lit(False)
    )
    split_docs = materialize_as_parquet(
        pack_row(
            docs.filter(has_mention), text=text, pattern=_mention_pattern(text)
        ).select(
            monotonically_increasing_id().alias("row_no"),
            col("row").withField("text", lit("")).alias("row"),
            regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
            split(text, col("pattern")).alias("gaps"),
        )
    )
    parts = materialize_as_parquet(_explode_mention_parts(split_docs))
    surrogates = assign_surrogates(parts.filter("kind != 'title'"), key)

    formatted = apply_mention_format(col("surface"), col("kind"), col("surrogate"))
    formatted = when(col("kind") == "title", col("surface")).otherwise(formatted)
    piece_expr = (
        "struct(mention_no, word_no, IF(word_no > 0, ' ', '') || written AS text)"
    )
    replacements = (
        parts.join(broadcast_if_fits(surrogates), ["kind", "value"], "left")
        .withColumn("written", formatted)
        .groupBy("row_no")
        .agg(
            expr(f"collect_list({piece_expr}) AS pieces"),
            expr("sort_array(collect_set(nullif(kind, 'title'))) AS pii_kinds"),
        )
    )
    gaps_expr = "transform(gaps, (gap, at) -> struct(at AS mention_no, -1 AS word_no, gap AS text))"
    rewritten_text = expr(
        f"array_join(sort_array(concat(pieces, {gaps_expr})).text, '')"
    )
    pseudonymized_docs = split_docs.join(replacements, "row_no").select(
        col("row").withField("text", rewritten_text).alias("row"),
        size("mentions").cast("long").alias("n_mentions"),
        "pii_kinds",
    )
    clean_docs = pack_row(
        docs.filter(~has_mention), n_mentions=lit(0), pii_kinds=array()
    )
    return unpack_row(pseudonymized_docs.union(clean_docs), "n_mentions", "pii_kinds")
