"""Refresh the daily pipeline's catalog tables, running quality checks after each stage."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal
from duecast.layers.bronze import daily_bronze
from duecast.layers.gold import daily_gold
from duecast.layers.silver import daily_silver
from duecast.operators.frames import extend
from duecast.operators.quality import (
    NON_EMPTY_ROW_COUNT_RANGE,
    evaluate_quality_gate,
    quality_log,
)
from duecast.plans.layers import gold_of
from duecast.plans.quality import QUALITY_LOG
from duecast.plans.reporting import report
from duecast.schema import BRONZE, GOLD, RAW, SILVER
from duecast.session import run_concurrently
from duecast.sources.catalog import CatalogSchema
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import create_scratch_folder, materialize_as_parquet
from duecast.sources.store import RUN_AT

# Stage name -> (source table, target table, transformation).
STAGES = {
    "ingest": (RAW, BRONZE, daily_bronze),
    "silver": (BRONZE, SILVER, daily_silver),
    "gold": (SILVER, GOLD, daily_gold),
}


def seed_tables(schema: CatalogSchema, inputs: Inputs) -> None:
    """Load the upload as the raw table and build any missing layers from the source accounts."""
    tables = {RAW: inputs.uploads()}
    for layer, transform in {
        BRONZE: lambda df: df,
        SILVER: daily_silver,
        GOLD: gold_of,
    }.items():
        if not schema.has(layer):
            tables[layer] = transform(inputs.accounts())
    schema.create()
    run_concurrently(
        schema.spark, *(partial(schema.replace, *table) for table in tables.items())
    )


def run_stage(schema: CatalogSchema, stage: str) -> None:
    """Transform the stage's source table and overwrite its target table."""
    source, target, transform = STAGES[stage]
    schema.replace(target, transform(schema.read(source)))


def audit_layers(schema: CatalogSchema, after_stage: str | None = None) -> DataFrame:
    """Run the 37 checks on the stored layers, even if stale, and append to the quality log."""
    checks = materialize_as_parquet(
        quality_log(
            *map(schema.read, (BRONZE, SILVER, GOLD)), NON_EMPTY_ROW_COUNT_RANGE
        )
    )
    (decision,) = report("quality gate", evaluate_quality_gate(checks))
    audit_results = checks.coalesce(1).selectExpr(
        f"string({literal(after_stage)}) AS after_stage",
        "*",
        f"{literal(decision.gate)} AS gate",
    )
    schema.append(QUALITY_LOG, extend(audit_results, **{RUN_AT: "current_timestamp()"}))
    return audit_results


def stored_layer_refresh(
    spark: SparkSession,
    source: str,
    catalog_schema: str | None = None,
    stages: Sequence[str] = tuple(STAGES),
) -> DataFrame:
    """Refresh the bronze, silver and gold catalog tables in stages and return the audit results.

    If ``source`` is ``catalog:<schema>``, the ``stages`` run on that schema's existing tables. A
    folder source is first loaded into ``catalog_schema``, which defaults to a new schema whose
    files are kept for the lifetime of the Spark application. If ``stages`` is empty, a single
    audit runs. A failed quality gate does not stop later stages.
    """
    inputs = Inputs(spark, source)
    schema = inputs.catalog
    if schema is None:
        schema = CatalogSchema(spark, catalog_schema or f"refresh_{uuid.uuid4().hex}")
        schema.create(None if catalog_schema else create_scratch_folder(spark))
        seed_tables(schema, inputs)
    audits = []
    for stage in stages:
        run_stage(schema, stage)
        audits.append(audit_layers(schema, stage))
    return reduce(DataFrame.union, audits or [audit_layers(schema)])


JOBS = (stored_layer_refresh,)
