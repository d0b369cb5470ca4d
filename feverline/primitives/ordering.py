"""Scalable ordered window operations: row numbers, running totals and sliding frames.

A standard window sorts each group in a single task, or the whole table if it is unpartitioned.
These functions range-partition the table into evenly sized slices, splitting groups if necessary,
evaluate the window per slice and account for rows in other slices. Slice boundaries are chosen by
sampling, which affects only load balancing, never the result.

An `order` is a list of columns that each sort ascending with nulls first (see `nulls_last` and
`descending` for other sort orders). It must have no ties within a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from feverline.functions import ColumnOrName, as_column
from feverline.primitives.joins import lookup_join
from feverline.sources.scratch import checkpoint

# Minimum and maximum rows per slice. Within these bounds, the slice count is the larger of the
# shuffle partition count and the core count. Boundaries are sent with every task, hence MAX_CUTS.
SLICE_ROWS_SETTING = "spark.feverline.sliceRows"
DEFAULT_SLICE_ROWS = 5000
MAX_SLICE_ROWS_SETTING = "spark.feverline.maxSliceRows"
DEFAULT_MAX_SLICE_ROWS = 1_000_000
MAX_CUTS = 32_767
_SAMPLES_PER_SLICE = 100


def nulls_last(value: ColumnOrName) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    value = as_column(value)
    return [value.isNull(), value]


def descending(number: ColumnOrName) -> list[Column]:
    """Return sort keys for descending numeric order with nulls last."""
    return nulls_last(-as_column(number))


def top_n(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows with a 1-based `ranking`. Each task keeps only its top N."""
    ranking = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).withColumn("ranking", ranking)


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in column `name`.

    For limits up to 1,000 Spark applies the limit on both sides of the shuffle, so each task
    shuffles only a few rows of a skewed group. `order` may use `desc`.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "ranking",
) -> DataFrame:
    """Add 1-based row numbers within each group, or across the table if `by` is empty."""
    return add_running_totals(rows, order, {name: lit(1)}, by)


def add_running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add inclusive cumulative sums (`running`) and group totals (`overall`) of non-null values."""
    overall = overall or {}
    rows = checkpoint(rows)
    boundaries = _find_slice_boundaries(rows, by, order)
    partition_cols = [*by, "_slice"] if boundaries else list(by)
    sliced_df = boundaries.assign_slices(rows).drop("_key") if boundaries else rows

    slice_window = Window.partitionBy(*partition_cols)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_sums = {
        name: F.sum(column).over(running_window) for name, column in running.items()
    }
    slice_sums |= {
        name: F.sum(column).over(slice_window) for name, column in overall.items()
    }
    if not boundaries:
        return rows.withColumns(slice_sums)

    sum_cols = {**running, **overall}
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in running
        ],
        *[(F.sum(name).over(group_window) - col(name)).alias(name) for name in overall],
    )
    offsets_df = (
        sliced_df.filter(boundaries.is_cut_group)
        .groupBy(*partition_cols)
        .agg(*[F.sum(column).alias(name) for name, column in sum_cols.items()])
        .select(*partition_cols, offsets.alias("_carried"))
    )
    summed_df = sliced_df.repartitionById(boundaries.slices, "_slice").withColumns(
        slice_sums
    )
    # Safe to broadcast: one row per slice of a split group gives at most 2 * MAX_CUTS rows.
    return (
        lookup_join(summed_df, broadcast(offsets_df), partition_cols)
        .withColumns(
            {
                name: col(name) + coalesce(col("_carried")[name], lit(0))
                for name in sum_cols
            }
        )
        .drop("_slice", "_carried")
    )


class SlidingWindow:
    """A window whose frames span at most `before` preceding rows and `after` following rows.

    Rows near a slice boundary are replicated to the adjacent slice and the copies are dropped
    afterwards, so only one shuffle is needed. Boundaries are computed eagerly from the `by` and
    `order` columns alone. The window can be applied to any DataFrame with exactly the same rows in
    those columns, regardless of other joined columns. Pass `row_count`, if known, to skip a count.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        before: int = 0,
        after: int = 0,
        row_count: int | None = None,
    ) -> None:
        self._window = Window.partitionBy(*_group_order(by), "_host").orderBy(*order)
        self._cuts = _find_slice_boundaries(rows, by, order, before, after, row_count)

    def add(
        self, rows: DataFrame, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add the columns that `columns` builds over the ordered window.

        The result is globally sorted by group, with nulls last, and then by `order`, so it can be
        written as a sorted table without a second shuffle.
        """
        if self._cuts:
            partitioned_df = self._cuts.assign_hosts(rows).repartitionById(
                self._cuts.slices, "_host"
            )
        else:
            partitioned_df = rows.withColumns(
                {"_slice": lit(0), "_host": lit(0)}
            ).repartition(1)
        windowed_df = partitioned_df.withColumns(columns(self._window))
        return windowed_df.filter("_host = _slice").drop("_slice", "_host")


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries for a table sorted by `key`. Each list holds one JSON key per boundary.

    Each key in `at` begins a new slice. The ranges [`start`, `at`) and [`at`, `end`) hold the
    overlap rows that the adjacent slice may need.
    """

    key: Column
    key_type: StructType
    is_cut_group: Column
    at: Sequence[str]
    start: Sequence[str]
    end: Sequence[str]

    @property
    def slices(self) -> int:
        return len(self.at) + 1

    def assign_slices(self, rows: DataFrame) -> DataFrame:
        """Add the sort key `_key` and `_slice`, the number of boundaries at or before that key.

        The binary search is unrolled into one projection per bit. A loop in `aggregate` would not
        benefit from codegen and would take longer than the rest of the window computation.
        """
        # Cast to the type of the parsed boundaries once to avoid a cast in every comparison.
        key = self.key.cast(self.key_type.toNullable())
        rows = rows.withColumns({"_key": key, "_slice": lit(0)})
        for bit in reversed(range(len(self.at).bit_length())):
            midpoints = self._constant(self.at[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = get(midpoints, "_slice") <= col("_key")
            rows = rows.withColumn(
                "_slice", 2 * col("_slice") + when(in_upper_half, 1).otherwise(0)
            )
        return rows

    def assign_hosts(self, rows: DataFrame) -> DataFrame:
        """Add `_slice` and replicate each row to every target slice (`_host`) that needs it."""
        key, slice_id = col("_key"), col("_slice")
        first = when(
            key < get(self._constant(self.end), slice_id - 1), slice_id - 1
        ).otherwise(slice_id)
        last = when(
            key >= get(self._constant(self.start), slice_id), slice_id + 1
        ).otherwise(slice_id)
        target_slices = explode(sequence(first, last))
        return self.assign_slices(rows).withColumn("_host", target_slices).drop("_key")

    def _constant(self, keys: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(keys)}]"), ArrayType(self.key_type))


def _group_order(by: Sequence[str]) -> list[Column]:
    return [sort_key for name in by for sort_key in nulls_last(name)]


def _slice_count(spark: SparkSession, row_count: int) -> int:
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    max_rows = int(spark.conf.get(MAX_SLICE_ROWS_SETTING, str(DEFAULT_MAX_SLICE_ROWS)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(
        row_count // min_rows, max(partitions, spark.sparkContext.defaultParallelism)
    )
    return min(max(target_slices, math.ceil(row_count / max_rows)), MAX_CUTS + 1)


def _find_slice_boundaries(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    before: int = 0,
    after: int = 0,
    row_count: int | None = None,
) -> _SliceBoundaries | None:
    """Pick evenly spaced boundaries from a sorted sample, or return None if one slice is enough.

    The sample is a subset of the table, so the key `before` sampled rows before a boundary is at
    least that many table rows before it. This makes it a safe `start`, and likewise for `end`.
    """
    row_count = rows.count() if row_count is None else row_count
    num_slices = _slice_count(rows.sparkSession, row_count)
    if num_slices < 2:
        return None
    rows_per_slice = math.ceil(row_count / num_slices)
    step = max(min(_SAMPLES_PER_SLICE, rows_per_slice), before, after)

    sort_cols = [*_group_order(by), *order]
    key = struct(
        *[as_column(column).alias(f"k{i}") for i, column in enumerate(sort_cols)]
    )
    group_hash_sql = f"xxhash64({', '.join(['0', *(f'`{name}`' for name in by)])})"
    key_window = Window.orderBy("key")
    # The sample has about `step` keys per slice, regardless of table size.
    boundary_rows = (
        rows.select(key.alias("key"), expr(group_hash_sql).alias("group"))
        .sample(min(1.0, step / rows_per_slice), seed=0)
        .withColumns(
            {
                "position": F.row_number().over(key_window),
                "start": lag("key", before).over(key_window),
                "end": lead("key", after).over(key_window),
            }
        )
        .filter(f"position % {step} = 0 AND position < {step * num_slices}")
        .dropna()
        .select("position", "group", *map(to_json, ("key", "start", "end")))
        .collect()
    )
    if not boundary_rows:
        return None
    _, group_hashes, boundary_keys, start_keys, end_keys = zip(*sorted(boundary_rows))
    is_split_group = expr(
        f"{group_hash_sql} IN ({', '.join(map(str, set(group_hashes)))})"
    )
    return _SliceBoundaries(
        key,
        rows.select(key).schema[0].dataType,
        is_split_group,
        boundary_keys,
        start_keys,
        end_keys,
    )
