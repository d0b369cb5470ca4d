"""Checkpoints and temporary storage that let intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feverline.errors import SettingError
from feverline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, create a temporary directory in local mode. On a cluster, raise
    `SettingError`, since executors cannot read each other's local temporary directories.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="feverline-")
    _remove_at_exit(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path inside a new directory from `create_temp_dir`."""
    return f"{create_temp_dir(spark, label)}/{label}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/feverline-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    _remove_at_exit(spark, path)
    return path


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def materialise_to_parquet(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    read_schema: StructType | None = None,
) -> DataFrame:
    """Write the DataFrame as Parquet to a temporary directory and read it back.

    This costs more than `checkpoint` but enables column and partition pruning. Spark also knows
    the size of the result, so a join can broadcast a small one without shuffling first.
    """
    spark = df.sparkSession
    path = create_temp_path(spark, "stash")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(read_schema or df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly save the DataFrame to the checkpoint directory and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()
