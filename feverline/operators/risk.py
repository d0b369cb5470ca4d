"""Outbreak risk score (`ors`): compare districts by cases, climate and population density."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from feverline.functions import ColumnOrName, as_column
from feverline.functions.aggregates import mean, total
from feverline.functions.numbers import round_half_even
from feverline.operators.correlation import compute_pairwise_stats
from feverline.primitives.joins import lookup_join, with_aggregates
from feverline.primitives.ordering import (
    descending,
    add_row_numbers,
    add_running_totals,
    top_n,
)
from feverline.sources.scratch import checkpoint


class RiskFactor(NamedTuple):
    """A risk factor's source column, raw and scaled district mean columns, and weight."""

    source: str
    mean: str
    scaled: str
    weight: float


FACTORS = (
    RiskFactor("cases", "mean_cases", "avg_cases", 0.40),
    RiskFactor("rainfall_mm", "mean_rainfall_mm", "avg_rainfall", 0.25),
    RiskFactor("temp_celsius", "mean_temp_celsius", "avg_temp", 0.20),
    RiskFactor("density_per_sqkm", "mean_density", "avg_density", 0.15),
)

# Smaller ranges are floating-point noise, which min-max scaling must not amplify.
_MIN_SCALING_RANGE = 1e-9


def risk_level(score: ColumnOrName, include_lowest: bool = False) -> Column:
    """Classify a score as Low (up to 0.33), Medium (up to 0.66) or High.

    A score of exactly 0 maps to null unless `include_lowest` is set.
    """
    score = as_column(score)
    is_low = score >= 0 if include_lowest else score > 0
    return when(score > 0.66, "High").when(score > 0.33, "Medium").when(is_low, "Low")


def alert_band(score: ColumnOrName) -> Column:
    """Classify a score for the alert chart: High above 0.6, Medium above 0.4, otherwise Low."""
    score = as_column(score)
    return when(score > 0.6, "High").when(score > 0.4, "Medium").otherwise("Low")


def aggregate_risk_factors(
    reports: DataFrame,
    group_cols: Sequence[str] = (),
    factors: Sequence[RiskFactor] = FACTORS,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute each district's report count, unscaled factor means and any aggregates in `more`."""
    keys = [*group_cols, "district"]
    means = [mean(factor.source).alias(factor.mean) for factor in factors]
    grouped = reports.dropna(subset=keys).groupBy(*keys)
    return grouped.agg(count("*").alias("reports"), *means, *more)


def score_factors(
    factor_means: DataFrame,
    group_cols: Sequence[str] = (),
    factors: Sequence[RiskFactor] = FACTORS,
) -> DataFrame:
    """Add scaled factors, `ors` and `risk_level` to the output of `aggregate_risk_factors`.

    Factors are min-max scaled to [0, 1] across districts, and a constant factor scales to 0.
    A district with a null factor gets a null score.
    """
    # Checkpoint first: a recomputed floating-point mean could fall just outside its min and max.
    with_bounds = with_aggregates(
        checkpoint(factor_means),
        group_cols,
        _low=struct(*[F.min(factor.mean).alias(factor.mean) for factor in factors]),
        _high=struct(*[F.max(factor.mean).alias(factor.mean) for factor in factors]),
    )

    def min_max_scale(col_name: str) -> Column:
        min_value = col("_low")[col_name]
        max_value = col("_high")[col_name]
        offset = col(col_name) - min_value
        is_constant = max_value - min_value < _MIN_SCALING_RANGE
        return when(is_constant, offset * 0).otherwise(
            try_divide(offset, max_value - min_value)
        )

    weighted_sum = sum(col(factor.scaled) * factor.weight for factor in factors)
    return (
        with_bounds.withColumns(
            {factor.scaled: min_max_scale(factor.mean) for factor in factors}
        )
        .drop("_low", "_high")
        .withColumn("ors", round_half_even(weighted_sum, 4))
        .withColumn("risk_level", risk_level("ors"))
    )


def compute_risk_scores(
    reports: DataFrame,
    group_cols: Sequence[str] = (),
    factors: Sequence[RiskFactor] = FACTORS,
) -> DataFrame:
    """Compute district risk scores from cleaned reports, optionally grouped by `group_cols`."""
    return score_factors(
        aggregate_risk_factors(reports, group_cols, factors), group_cols, factors
    )


def risk_sort_order() -> list[ColumnOrName]:
    """Return the ranking sort keys: score descending with nulls last, then district name."""
    return [*descending("ors"), "district"]


def rank_scores(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a `ranking` column, where 1 is the highest-risk district."""
    return add_row_numbers(scores, risk_sort_order(), by=group_cols)


def top_risk_districts(reports: DataFrame, limit: int = 5) -> DataFrame:
    """Return the districts with the highest risk scores."""
    scores = compute_risk_scores(reports).select("district", "ors", "risk_level")
    return top_n(scores, risk_sort_order(), limit)


def alert_bands(reports: DataFrame) -> DataFrame:
    """Rank all districts by risk and assign their alert bands."""
    with_bands = compute_risk_scores(reports).select(
        "district", "ors", alert_band("ors").alias("alert_band")
    )
    return rank_scores(with_bands).orderBy("ranking")


def yearly_ranking(reports: DataFrame) -> DataFrame:
    """Score and rank districts per year, and add the previous year's score and ranking."""
    scores = compute_risk_scores(reports, ["year"]).select(
        "year", "district", "ors", "risk_level"
    )
    ranked = checkpoint(rank_scores(scores, ["year"]))
    previous_year = ranked.selectExpr(
        "try_add(year, 1) AS year",
        "district",
        "ors AS previous_ors",
        "ranking AS previous_ranking",
    )
    return ranked.join(previous_year, ["year", "district"], "left")


def backtest_scores(reports: DataFrame) -> DataFrame:
    """Evaluate how well each year's scores predict district case totals in the next year.

    `rank_correlation` is the Spearman correlation, and `top_ten_share` is the share of next year's
    cases in the ten highest-risk districts. Years with no next-year data are skipped. Only scored
    districts are included; those with no reports in the next year count as 0 cases.
    """
    keys = ["year"]
    scores = score_factors(
        aggregate_risk_factors(reports, keys, more=[total("cases").alias("cases")]),
        keys,
    )
    ranked = rank_scores(scores.select("year", "district", "ors").dropna(), keys)
    outcomes = scores.selectExpr(
        "try_subtract(year, 1) AS year", "district", "cases AS outcome"
    )
    eligible = lookup_join(
        ranked, outcomes.select("year").distinct(), keys, "left_semi"
    )
    with_outcomes = checkpoint(
        eligible.join(outcomes, ["year", "district"], "left").fillna({"outcome": 0.0})
    )

    with_ranks = with_outcomes
    for col_name in ("ors", "outcome"):
        with_ranks = lookup_join(
            with_ranks, _mean_ranks(with_outcomes, keys, col_name), [*keys, col_name]
        )
    spearman = compute_pairwise_stats(
        with_ranks, [("ors_rank", "outcome_rank")], keys
    ).selectExpr("year", "pairs AS districts", "correlation AS rank_correlation")
    case_totals = with_outcomes.groupBy("year").agg(
        total("outcome").alias("next_year_cases"),
        total(when(col("ranking") <= 10, col("outcome"))).alias("top_ten_cases"),
    )
    share = try_divide("top_ten_cases", "next_year_cases")
    return (
        spearman.join(case_totals, "year")
        .withColumn("top_ten_share", share)
        .orderBy("year")
    )


def _mean_ranks(df: DataFrame, group_cols: Sequence[str], col_name: str) -> DataFrame:
    """Return `<col_name>_rank` for each distinct value per group, averaging the ranks of ties."""
    value_counts = add_running_totals(
        df.groupBy(*group_cols, col_name).count(),
        [col_name],
        {"through": "count"},
        group_cols,
    )
    return value_counts.selectExpr(
        *group_cols, col_name, f"through - (count - 1) / 2 AS {col_name}_rank"
    )
