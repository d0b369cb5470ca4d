"""Exact, interpolated quantiles with bounded memory per task.

The quantile for p lies at position (n - 1) * p of the n sorted non-null values. Spark's
`percentile` keeps a count for every distinct value of a group in one task's memory, so it is used
only when the cardinality is known to be low.

A histogram first finds a narrow range around each quantile. Snapping all other values to a range
boundary reduces the cardinality without changing the quantiles. If it is still too high, the
quantiles are computed from a distributed cumulative sum of the value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    percentile,
    posexplode,
    rint,
    signum,
    struct,
    when,
)

from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import add_running_totals
from feverline.sources.scratch import materialise_to_parquet

# Maximum number of distinct values that one task may count per group.
TASK_VALUES_SETTING = "spark.feverline.valuesPerTask"
DEFAULT_TASK_VALUES = 100_000

# Histogram bins are log-spaced, so no min/max pass is needed and the full range of doubles fits in
# fewer than twelve million bins.
_BINS_PER_LOG = 4096
_LOWEST_LOG = -746


def group_medians(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Return at most one row per group, with each column's median under its original name.

    `copies` names an optional frequency weight column. Groups with only nulls may be omitted.
    """
    df = df.withColumn("_rows", col(copies) if copies else lit(1))
    cardinality = max(df.agg(*map(approx_count_distinct, columns)).first())
    if cardinality > _values_per_task(df):
        df, cardinality = _snap_to_median_ranges(df, by, columns)
    quantiles_df = _compute_quantiles(df, by, columns, [0.5], cardinality)
    return quantiles_df.withColumns({name: col(name)[0] for name in columns})


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median as a dict for `fillna`, omitting all-null columns."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return each column's quantiles over the whole DataFrame, omitting all-null columns."""
    df = df.withColumn("_rows", lit(1))
    ranges = {
        columns[r["_column"]]: r
        for r in _find_quantile_ranges(df, [], columns, probabilities).collect()
    }
    if not ranges:
        return {}
    snapped_df = df.withColumns(
        {name: _snap_to_ranges(name, r["_ranges"]) for name, r in ranges.items()}
    )
    cardinality = max(r["_values"] for r in ranges.values())
    return (
        _compute_quantiles(snapped_df, [], list(ranges), probabilities, cardinality)
        .first()
        .asDict()
    )


def _values_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_VALUES_SETTING, str(DEFAULT_TASK_VALUES)))


def _unpivot(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null `_value`, with its `_column` index and `_rows` weight."""
    values = array(*[col(name).cast("double") for name in columns])
    unpivoted_df = df.select(
        *by, "_rows", posexplode(values).alias("_column", "_value")
    )
    return unpivoted_df.dropna(subset="_value")


def _interpolation_weights(probabilities: Sequence[float]) -> Column:
    """Return the per-quantile weights of a run of `_copies` values ending at rank `_through`.

    A weight is 1 if the run covers the quantile's position, and at most 0 from one position away.
    """
    positions = [f"(_size - 1) * {float(p)!r}D" for p in probabilities]
    distances = [
        f"greatest(_through - _copies - {pos}, {pos} - (_through - 1), 0D)"
        for pos in positions
    ]
    return array(*[1 - expr(distance) for distance in distances])


def _find_quantile_ranges(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return quantile `_ranges` and their maximum cardinality `_values` per group and `_column`."""
    keys, value = [*by, "_column"], col("_value")
    log_bin = rint((log(F.abs(value)) - _LOWEST_LOG) * _BINS_PER_LOG)
    group_window = Window.partitionBy(*keys)
    ranges = [
        struct(
            expr(f"min(_low) FILTER (WHERE _weights[{i}] > 0)").alias("low"),
            expr(f"max(_high) FILTER (WHERE _weights[{i}] > 0)").alias("high"),
        )
        for i in range(len(probabilities))
    ]
    return (
        _unpivot(df, by, columns)
        .groupBy(*keys, (signum(value) * log_bin).try_cast("int"))
        .agg(
            expr("sum(_rows) _copies"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
        .withColumns(
            {
                "_through": F.sum("_copies").over(group_window.orderBy("_low")),
                "_size": F.sum("_copies").over(group_window),
            }
        )
        .withColumn("_weights", _interpolation_weights(probabilities))
        .filter("array_max(_weights) > 0")
        .groupBy(*keys)
        .agg(
            array(*ranges).alias("_ranges"),
            expr("sum(if(_low < _high, _copies, 1)) _values"),
        )
    )


def _snap_to_ranges(name: str, ranges: Sequence) -> Column:
    """Snap values outside the [`low`, `high`] ranges to a range boundary, preserving order."""
    value = col(name).cast("double")
    clamped = [when(value >= r["low"], least(value, lit(r["high"]))) for r in ranges]
    lower_bound = array_min(array(*[lit(r["low"]) for r in ranges]))
    return when(value.isNotNull(), greatest(lower_bound, *clamped))


def _snap_to_median_ranges(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Snap each group to its median ranges; return the result and its maximum cardinality."""
    column_ranges_df = _find_quantile_ranges(df, by, columns, [0.5])
    group_ranges_df = materialise_to_parquet(
        column_ranges_df.groupBy(*by).agg(
            map_from_entries(collect_list(struct("_column", "_ranges"))).alias(
                "_ranges"
            ),
            F.max("_values").alias("_values"),
        )
    )
    snapped_cols = {
        name: _snap_to_ranges(name, [col("_ranges")[i][0]])
        for i, name in enumerate(columns)
    }
    max_cardinality = group_ranges_df.agg(F.max("_values")).first()[0]
    return (
        lookup_join(df, group_ranges_df, by).withColumns(snapped_cols),
        max_cardinality,
    )


def _compute_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    cardinality: int,
) -> DataFrame:
    """Compute an array of quantiles per group and column, choosing the method by `cardinality`."""
    if cardinality > _values_per_task(df):
        return _compute_distributed_quantiles(df, by, columns, probabilities)
    float_probs = [float(p) for p in probabilities]
    quantiles = [
        percentile(name, float_probs, col("_rows")).alias(name) for name in columns
    ]
    return df.groupBy(*by).agg(*quantiles)


def _compute_distributed_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    grouped = _unpivot(df, by, columns).groupBy(*by, "_column", "_value")
    cumulative_df = add_running_totals(
        grouped.agg(F.sum("_rows").alias("_copies")),
        by=[*by, "_column"],
        order=["_value"],
        running={"_through": "_copies"},
        overall={"_size": "_copies"},
    )

    def interpolate(column: int, index: int) -> Column:
        weight = col("_weights")[index]
        return F.sum(
            when((col("_column") == column) & (weight > 0), weight * col("_value"))
        )

    quantiles = [
        array(
            *[interpolate(column, index) for index in range(len(probabilities))]
        ).alias(name)
        for column, name in enumerate(columns)
    ]
    return (
        cumulative_df.withColumn("_weights", _interpolation_weights(probabilities))
        .filter("array_max(_weights) > 0")
        .groupBy(*by)
        .agg(*quantiles)
    )
