"""Spark session configuration and concurrent execution helpers."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings that can be changed at runtime.
QUERY_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which codegen for a wide projection
    # exceeds. Above this limit Spark splits the code, making feature computation 4 times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value for duplicate JSON keys in a request; by default they fail parsing.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches sent to Python have several off-heap copies; at 64 MB these exceed the memory
    # available per core. Only very wide rows, such as whole documents, reach this limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("duecast")
    builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return apply_query_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_query_settings(spark: SparkSession) -> SparkSession:
    """Apply ``QUERY_SETTINGS`` to a session without overriding explicitly configured values."""
    for key, value in QUERY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a cloned session with ``settings`` applied, leaving other jobs unaffected."""
    spark = df.sparkSession
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Configs that cannot be set are application-wide, so they already apply to every session.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    Returns results in input order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
