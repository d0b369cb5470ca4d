"""District risk scores and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs import clean
from feverline.operators import geography, risk
from feverline.plans.dataset import Dataset
from feverline.sources.scratch import create_temp_path


def outbreak_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's scaled factors, risk score and risk level, highest risk first."""
    scores = risk.compute_risk_scores(Dataset(spark, data_dir).enriched())
    scaled_cols = [factor.scaled for factor in risk.FACTORS]
    return scores.select("district", *scaled_cols, "ors", "risk_level").orderBy(
        *risk.risk_sort_order()
    )


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four unscaled risk factors for each district."""
    return risk.aggregate_risk_factors(Dataset(spark, data_dir).enriched())


def top_risk_districts(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top `limit` districts by risk score."""
    return risk.top_risk_districts(Dataset(spark, data_dir).enriched(), limit)


def risk_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank official districts by risk after name correction and assign alert bands."""
    dataset = Dataset(spark, data_dir)
    return risk.alert_bands(dataset.official(dataset.enriched()))


def yearly_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank official districts within each year and include the previous year's rank."""
    dataset = Dataset(spark, data_dir)
    return risk.yearly_ranking(dataset.official(dataset.enriched()))


def risk_ranking_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts end to end from the input CSV lines: ingest, clean, write and score."""
    dataset = Dataset(spark, data_dir)
    output_path = create_temp_path(spark, "clean")
    lines, census = dataset.paths("report_lines", "district_census")
    return clean.rank_districts(
        spark, lines, output_path, census, dataset.state_filter
    ).table


def risk_ranking_every_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts within each state, partitioning the output by state."""
    reports, census = Dataset(spark, data_dir).paths(
        "outbreak_reports", "district_census"
    )
    return clean.rank_every_state(
        spark, reports, create_temp_path(spark, "rankings"), census
    ).table


def high_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official districts, grouping neighbours with unusually high risk into zones."""
    dataset = Dataset(spark, data_dir)
    scores = risk.compute_risk_scores(dataset.official(dataset.enriched()))
    return geography.risk_zones(dataset.official(dataset.typed()), scores)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year's ranking of official districts against the next year's cases."""
    dataset = Dataset(spark, data_dir)
    return risk.backtest_scores(dataset.official(dataset.enriched()))
