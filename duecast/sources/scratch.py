"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from duecast.session import with_settings
from duecast.sources.folders import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Where the setting is absent, only a local session falls back to a temporary folder: on a
    cluster the executors could not see it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        temp_folder = Folder(spark, tempfile.gettempdir()).new_subfolder("duecast")
        temp_folder.remove_at_exit()
        checkpoint_dir = temp_folder.path
    if urlsplit(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory that is removed on application exit."""
    folder = Folder(spark, ensure_checkpoint_folder(spark)).new_subfolder("duecast")
    folder.remove_at_exit()
    return folder.path


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, *partition_by: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    Unlike a checkpoint, Parquet is compressed and supports column pruning. The upstream shuffle
    files are never needed again, so the write runs in a session with shuffle cleanup enabled.
    Additional ``settings`` are applied to the same session.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    configured_df = with_settings(df, {**_SHUFFLE_CLEANUP_SETTINGS, **(settings or {})})
    configured_df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
