"""Repartitioning helpers for steps whose performance or results depend on partition layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target rows per task and minimum task count for model training.
ROWS_PER_TASK = 100_000
MIN_TASKS = 8


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-intensive materialised DataFrame to use every core.

    Spark sizes tasks by bytes alone, and a small file is often a single block, which one task reads
    regardless of input splits. Input that already has several tasks per core is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(max(num_cores, num_partitions))
        if num_partitions < 3 * num_cores
        else df
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Deterministically repartition and sort a materialised DataFrame by its unique keys.

    Spark ML estimators seed their random sampling per partition, so reproducing a model from a seed
    requires the same partition layout, regardless of the cluster and input files.
    """
    num_partitions = num_partitions or df.count() // ROWS_PER_TASK + 1
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
