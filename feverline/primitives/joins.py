"""Many-to-one joins that tolerate hot keys and assume nothing about the size of either side."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from feverline.sources import files

# Per-task hash table memory budget, and conservative size estimates per row and per Parquet byte.
_HASH_TABLE_BYTES = 1 << 28
_HASHED_ROW_BYTES = 100
_HASHED_EXPANSION = 8


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Null-safe join `rows` to a lookup table with one row, or a small bounded number, per key.

    No broadcast hint is used: adaptive query execution (AQE) broadcasts a side if it is small, and
    otherwise shuffles and splits skewed partitions across tasks. AQE can split them only if both
    sides come directly from a shuffle and no downstream step relies on the join's partitioning.
    Neither holds for the usual "aggregate by key, join back by key" pattern. Wrapping the join keys
    in a struct, which no other step is partitioned by, satisfies both conditions.
    """
    rows = rows.withColumn("_row_key", struct(*on))
    lookup_df = lookup_df.withColumn("_table_key", struct(*on)).drop(*on)
    condition = expr("_row_key = _table_key")
    if rows.dtypes[-1][1] == lookup_df.dtypes[-1][1]:
        # A sort-merge join is up to twice as fast with a leading numeric key as with a struct.
        condition = expr("xxhash64(_row_key) = xxhash64(_table_key)") & condition
    joined_df = rows.join(
        lookup_df, condition if where is None else condition & where, how
    )
    return joined_df.drop("_row_key", "_table_key")


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialised table's total file size is within the broadcast threshold."""
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    threshold_bytes = int(number) * 1024 ** ("", *"kmgtp").index(unit)
    file_sizes = (files.size(spark, path) for path in df.inputFiles())
    return all(total_bytes <= threshold_bytes for total_bytes in accumulate(file_sizes))


def hint_hash_join_if_fits(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a shuffle hash join for a materialised table with unique keys, so neither side sorts.

    A hash table cannot spill, so the hint is skipped if the estimated size per shuffle partition is
    too large. It is also skipped if the table can be broadcast.
    """
    spark = df.sparkSession
    disk_bytes = sum(files.size(spark, path) for path in df.inputFiles())
    estimated_bytes = row_count * _HASHED_ROW_BYTES + disk_bytes * _HASHED_EXPANSION
    budget_bytes = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _HASH_TABLE_BYTES
    )
    return (
        df
        if estimated_bytes > budget_bytes or can_broadcast(df)
        else df.hint("shuffle_hash")
    )


def with_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, or global aggregates if `by` is empty.

    Equivalent to an unordered window, but avoids shuffling a whole group into a single task.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if by:
        return lookup_join(rows, rows.groupBy(*by).agg(*agg_exprs), by)
    global_aggs = rows.agg(struct(*agg_exprs)).scalar()
    return rows.withColumn("_overall", global_aggs).select(*rows.columns, "_overall.*")
