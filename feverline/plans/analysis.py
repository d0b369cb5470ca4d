"""Summary, correlation, time series and geographic queries over the cleaned reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs import reporting
from feverline.operators import (
    correlation,
    geography,
    indicators,
    summaries,
    timelines,
    weather,
)
from feverline.operators.cleaning import (
    add_calendar_columns,
    parse_reports,
    parse_with_state_key,
)
from feverline.plans.dataset import Dataset
from feverline.sources.scratch import create_temp_path
from feverline.sources.tables import write_csv


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, deaths and climate by district, sorted by total cases descending."""
    return summaries.district_summary(Dataset(spark, data_dir).filled())


def top_districts_by_cases(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the districts with the most cases (20 by default)."""
    return summaries.top_districts(Dataset(spark, data_dir).counted(), limit)


def disease_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and non-null count of `cases` per disease."""
    return summaries.disease_breakdown(Dataset(spark, data_dir).counted())


def seasonal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case statistics for each of the four seasons."""
    return summaries.seasonal_summary(Dataset(spark, data_dir).counted())


def season_disease_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by season and disease."""
    return summaries.season_disease_totals(Dataset(spark, data_dir).counted())


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all cases by month."""
    return summaries.monthly_totals(Dataset(spark, data_dir).counted())


def series_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals by district and disease."""
    return summaries.series_monthly_totals(Dataset(spark, data_dir).counted())


def case_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case fatality rates by disease and year, with 95% confidence intervals."""
    return indicators.case_fatality(Dataset(spark, data_dir).counted())


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reporting delays and late arrivals by state and year."""
    return indicators.reporting_delays(
        parse_with_state_key(Dataset(spark, data_dir).raw())
    )


def silent_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since each official district's last report and flag unusual gaps."""
    dataset = Dataset(spark, data_dir)
    return indicators.detect_reporting_gaps(dataset.official(dataset.typed()))


def climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate cases with temperature, rainfall, vegetation and population density."""
    return correlation.climate_correlation(Dataset(spark, data_dir).enriched())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the eight numeric measures."""
    return correlation.correlation_matrix(Dataset(spark, data_dir).cleaned())


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of cases on temperature and on rainfall."""
    return correlation.linear_trend(Dataset(spark, data_dir).filled())


def trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 100 points on each of the two trend lines."""
    return correlation.trend_points(Dataset(spark, data_dir).filled())


def climate_case_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports in 2D bins of cases versus temperature and cases versus rainfall."""
    return correlation.scatter_bins(Dataset(spark, data_dir).filled())


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outbreak waves by district and disease, with their duration, size and peak."""
    return timelines.detect_outbreak_waves(Dataset(spark, data_dir).counted())


def district_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts from all states into eight regions by location, with their case counts."""
    return geography.cluster_districts(parse_reports(Dataset(spark, data_dir).raw()))


def climate_correlation_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate cases with temperature, rainfall and vegetation by disease and season."""
    reports = add_calendar_columns(Dataset(spark, data_dir).filled())
    return correlation.climate_correlation_by_disease(reports)


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series per official district, with a four-week moving average."""
    dataset = Dataset(spark, data_dir)
    return timelines.weekly_series(dataset.official(dataset.counted()))


def seasonal_trend_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each official district's monthly cases into trend, seasonality and remainder."""
    dataset = Dataset(spark, data_dir)
    return timelines.decompose_seasons(dataset.official(dataset.counted()))


def district_incidence_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each official district's location and annual incidence per 100,000 population."""
    dataset = Dataset(spark, data_dir)
    reports = dataset.official(dataset.counted())
    return geography.incidence_map(
        reports, dataset.census(), dataset.read("district_spellings")
    )


def align_climate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reports from all states to their district's latest weather reading up to 28 days old."""
    dataset = Dataset(spark, data_dir)
    return weather.align_readings(
        parse_reports(dataset.raw()), dataset.read("climate_readings")
    )


def lagged_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each disease's monthly cases with weather at lags of up to three months."""
    dataset = Dataset(spark, data_dir)
    return weather.lagged_correlation(
        parse_reports(dataset.raw()), dataset.read("climate_readings")
    )


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart publishing job on the curated CSV and return the data for all six charts."""
    curated_path = create_temp_path(spark, "curated")
    write_csv(Dataset(spark, data_dir).curated(), curated_path)
    return reporting.publish_charts(
        spark, curated_path, create_temp_path(spark, "charts")
    ).table
