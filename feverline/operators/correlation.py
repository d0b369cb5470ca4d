"""Pearson correlations, p-values, and least-squares trend lines.

Nulls are handled by pairwise deletion: a null in an unrelated column never excludes a row.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    reflect,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from feverline.functions import ColumnOrName, as_column
from feverline.functions.numbers import bin_edges, round_half_even
from feverline.operators.cleaning import CLIMATE_COLUMNS
from feverline.schemas import available_columns

RISK_VARIABLES = (*CLIMATE_COLUMNS, "density_per_sqkm")
TREND_VARIABLES = ("temp_celsius", "rainfall_mm")
MATRIX_VARIABLES = (
    "cases",
    "deaths",
    *RISK_VARIABLES,
    "cases_per_100k",
    "cases_4wk_avg",
)
SIGNIFICANCE_LEVEL = 0.05


def compute_pairwise_stats(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics per group and column pair (`x_name`, `y_name`) in a single pass.

    `pairs` counts the rows where both values are non-null. `slope` and `intercept` regress y on x
    and require two distinct x values among those rows; `correlation` also requires two distinct y
    values. `x_low` and `x_high` are the min and max of x, including rows where y is null.
    """
    pair_values = array(
        *[
            expr(f"named_struct('x', double(`{x}`), 'y', double(`{y}`))")
            for x, y in column_pairs
        ]
    )
    x = when(col("values.y").isNotNull(), col("values.x"))
    y = when(col("values.x").isNotNull(), col("values.y"))
    # Detect constant columns with min/max, since floating-point error can make variance nonzero.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = covar_pop(x, y)
    slope = when(x_varies & y_varies, try_divide(covariance, var_pop(x))).when(
        x_varies, 0.0
    )
    r = try_divide(covariance, sqrt(var_pop(x)) * sqrt(var_pop(y)))
    stats = (
        df.select(*by, posexplode(pair_values).alias("pair", "values"))
        .groupBy(*by, "pair")
        .agg(
            count(x).alias("pairs"),
            when(x_varies & y_varies, r / greatest(F.abs(r), lit(1.0))).alias(
                "correlation"
            ),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            F.min("values.x").alias("x_low"),
            F.max("values.x").alias("x_high"),
        )
    )
    if not by:
        pair_indices = df.sparkSession.range(0, len(column_pairs), 1, 1).selectExpr(
            "int(id) AS pair"
        )
        stats = pair_indices.join(stats, "pair", "left").fillna({"pairs": 0})
    x_names, y_names = (lit(list(names)) for names in zip(*column_pairs))
    name_columns = {"x_name": get(x_names, "pair"), "y_name": get(y_names, "pair")}
    return stats.withColumns(name_columns).drop("pair")


def correlate_with_cases(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run `compute_pairwise_stats` for cases against each `variable` present in the DataFrame."""
    column_pairs = [
        (variable, "cases") for variable in available_columns(df, variables)
    ]
    return compute_pairwise_stats(df, column_pairs, by).withColumnRenamed(
        "x_name", "variable"
    )


def pearson_p_value(correlation: ColumnOrName, sample_size: ColumnOrName) -> Column:
    """Return a correlation's two-sided t-test p-value, with `sample_size` - 2 degrees of freedom.

    Uses the regularised incomplete beta function from Apache Commons Math, which ships with Spark.
    A sample size of 2 returns 1, because any two points are collinear.
    """
    r = as_column(correlation)
    sample_size = as_column(sample_size)
    beta_cdf = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        coalesce(r * r, lit(0.0)),
        lit(0.5),
        greatest(sample_size - 2, lit(1)) / 2,
    ).cast("double")
    p_value = (
        when(sample_size == 2, 1.0).when(F.abs(r) == 1, 0.0).otherwise(1 - beta_cdf)
    )
    return when(r.isNotNull(), p_value)


def climate_correlation(
    reports: DataFrame, variables: Sequence[str] = RISK_VARIABLES
) -> DataFrame:
    """Correlate cases with each variable and test for statistical significance."""
    return (
        correlate_with_cases(reports, variables)
        .withColumn("p_value", pearson_p_value("correlation", "pairs"))
        .select(
            "variable",
            "pairs",
            round_half_even("correlation", 4).alias("correlation"),
            round_half_even("p_value", 4).alias("p_value"),
            coalesce(col("p_value") < SIGNIFICANCE_LEVEL, lit(False)).alias(
                "significant"
            ),
        )
    )


def climate_correlation_by_disease(reports: DataFrame) -> DataFrame:
    """Compute correlation and slope of cases on each climate variable, per disease and season."""
    by = ["disease", "season"]
    stats = correlate_with_cases(reports.dropna(subset=by), CLIMATE_COLUMNS, by)
    return stats.select(*by, "variable", "pairs", "correlation", "slope")


def correlation_matrix(
    reports: DataFrame, variables: Sequence[str] = MATRIX_VARIABLES
) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix, one row per cell."""
    column_pairs = list(
        itertools.combinations(available_columns(reports, variables), 2)
    )
    return compute_pairwise_stats(reports, column_pairs).selectExpr(
        "y_name AS row_variable", "x_name AS column_variable", "pairs", "correlation"
    )


def linear_trend(
    reports: DataFrame, variables: Sequence[str] = TREND_VARIABLES
) -> DataFrame:
    """Fit a least-squares regression of cases on each variable."""
    return correlate_with_cases(reports, variables).select(
        "variable", "pairs", "slope", "intercept"
    )


def trend_points(
    reports: DataFrame, variables: Sequence[str] = TREND_VARIABLES, points: int = 100
) -> DataFrame:
    """Evaluate each `linear_trend` fit at evenly spaced points across the observed range."""
    x_min = col("x_low")
    x_max = col("x_high")
    last_index = points - 1
    return (
        correlate_with_cases(reports, variables)
        .filter("slope IS NOT NULL")
        .withColumn("point", explode(sequence(lit(0), lit(last_index))))
        .withColumn("x", x_min + col("point") * (x_max - x_min) / max(last_index, 1))
        .selectExpr("variable", "point", "x", "intercept + slope * x AS fitted_cases")
    )


def scatter_bins(
    reports: DataFrame, variables: Sequence[str] = TREND_VARIABLES, bins: int = 30
) -> DataFrame:
    """Build an equal-width 2D histogram of cases against each variable, with counts in `records`.

    The grid spans all reports where both values are non-null, including outliers. Empty bins are
    omitted.
    """
    variables = available_columns(reports, variables)
    points = reports.unpivot("cases", variables, "variable", "x").dropna()
    min_max_exprs = [
        array(F.min(axis), F.max(axis)).alias(axis) for axis in ("x", "cases")
    ]
    range_rows = points.groupBy("variable").agg(*min_max_exprs).collect()

    bounds = []
    for axis in ("x", "cases"):
        edges = lit([0.0])
        bin_index = col(f"{axis}_bin")
        for row in range_rows:
            variable_edges = lit(bin_edges(*row[axis], bins))
            edges = when(col("variable") == row.variable, variable_edges).otherwise(
                edges
            )
        # Binary search the edges: dividing by the bin width would misassign values on an edge.
        points = points.withColumn(f"{axis}_bin", lit(0))
        for bit in reversed(range(bins.bit_length())):
            candidate = least(bin_index + 2**bit, lit(bins - 1))
            at_or_above = get(edges, candidate) <= col(axis)
            points = points.withColumn(
                f"{axis}_bin", when(at_or_above, candidate).otherwise(bin_index)
            )
        for offset, side in enumerate(("lower", "upper")):
            bounds.append(get(edges, bin_index + offset).alias(f"{axis}_{side}"))
    bin_counts = points.groupBy("variable", "x_bin", "cases_bin").agg(
        count("*").alias("records")
    )
    return bin_counts.select("variable", "x_bin", "cases_bin", *bounds, "records")
