"""Exact top-k inner-product search with norm-based pruning.

Candidates are range-partitioned into shards by norm. Each query is first scored against the
highest-norm vectors to get a lower bound on its top-k scores, then routed only to shards whose
norms can meet that bound. A task searches one query block against one shard (``norm_buckets``).
Neither side is broadcast, and a task emits at most k hits per query.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id
from pyspark.sql.types import IntegralType

from duecast.llm.norm_buckets import BUCKET_ROWS, Vectors, build_norm_buckets, search
from duecast.sources.scratch import materialize_as_parquet

_HIT_COLUMNS = ["query_id", "vec_id", "score"]
_MAX_TASKS = 50_000


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vectors = df.selectExpr(
        "CAST(vec_id AS LONG) AS id",
        f"CAST(embedding AS ARRAY<{numeric_type}>) AS vector",
    )
    valid_vectors = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    return vectors.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()


def _with_pruning_bounds(
    queries: DataFrame, shards: DataFrame, k: int, dim: int
) -> DataFrame:
    """Add a score ``threshold`` from the highest-norm vectors and the ``last_shard`` to search."""
    shard_stats = (
        shards.groupBy("shard")
        .agg(F.max("norm").alias("norm"))
        .orderBy("shard")
        .toArrow()
    )
    shard_ids = shard_stats["shard"].to_numpy()
    max_norms = shard_stats["norm"].to_numpy()
    first_shard = shards.filter(col("shard") == int(shard_ids[0]))
    top_by_norm = (
        first_shard.orderBy(desc("norm"), "id").limit(max(BUCKET_ROWS, k + 1)).toArrow()
    )
    buckets = build_norm_buckets(Vectors.of(top_by_norm, dim), k)

    def add_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Vectors.of(pa.table(batch), dim)
            thresholds = np.full(len(batch), -np.inf)
            search(vectors, buckets, k, thresholds)
            required_norms = (
                (1 - 1e-6) * thresholds / np.where(vectors.norms > 0, vectors.norms, 1)
            )
            last_shards = shard_ids[
                np.maximum(np.searchsorted(-max_norms, -required_norms, "right") - 1, 0)
            ]
            batch = batch.append_column("threshold", pa.array(thresholds))
            yield batch.append_column("last_shard", pa.array(last_shards))

    return queries.mapInArrow(
        add_bounds, f"{queries.schema.toDDL()}, threshold double, last_shard int"
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a one-based ``rank``, ``vec_id`` and ``score``. The score is an exact long if both sides hold
    integers (their products must fit in a long) and a double otherwise. Each task holds
    ``block_bytes`` of each side.

    Self-matches are excluded, and ties are broken by ascending id. Rows with a null id, a null
    vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, candidates = (
        materialize_as_parquet(_prepare_vectors(df, numeric_type))
        for df in (queries, candidates)
    )
    (num_queries, query_dim), (num_candidates, dim) = _matrix_shape(
        queries
    ), _matrix_shape(candidates)
    if not num_queries or not num_candidates:
        return spark.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {numeric_type}"
        )

    dim = max(dim, query_dim)
    block_rows = max(1, block_bytes // (8 * dim))
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_candidates / BUCKET_ROWS)
    )
    num_shards = max(math.ceil(num_candidates / block_rows), parallelism)
    partitioned = candidates.repartitionByRange(num_shards, desc("norm"), "id")
    shards = materialize_as_parquet(
        partitioned.withColumn("shard", spark_partition_id())
    )
    queries = materialize_as_parquet(_with_pruning_bounds(queries, shards, k, dim))

    num_blocks = math.ceil(num_queries / block_rows)
    (last_shard,) = queries.agg(F.max("last_shard")).first()
    query_tiles = queries.selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {num_blocks})) AS block",
        "explode(sequence(0, last_shard)) AS shard",
    )
    candidate_tiles = shards.filter(col("shard") <= last_shard).selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        vectors = Vectors.of(block, dim)
        if not len(block):
            return pa.table(
                [vectors.ids, vectors.ids, vectors.values[:, 0]], _HIT_COLUMNS
            )
        buckets = build_norm_buckets(Vectors.of(shard, dim), k)
        hits = search(vectors, buckets, k, block["threshold"].to_numpy().copy())
        return pa.table([vectors.ids[hits.rows], hits.ids, hits.scores], _HIT_COLUMNS)

    # Tiles are small but compute-heavy, so Spark must not coalesce these partitions by size.
    num_tasks = min(num_blocks * (last_shard + 1), _MAX_TASKS)
    query_tiles, candidate_tiles = (
        df.repartition(num_tasks, "block", "shard").groupBy("block", "shard")
        for df in (query_tiles, candidate_tiles)
    )
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
