"""Queries that run the streaming jobs over a data directory and return their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs import streams
from feverline.plans.dataset import Dataset
from feverline.sources.scratch import create_temp_path


def stream_enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streamed reports, typed and enriched with census data, rate and season."""
    reports, census = Dataset(spark, data_dir).paths(
        "outbreak_reports", "district_census"
    )
    return streams.enrich_reports(
        spark, reports, create_temp_path(spark, "stream"), census
    ).table


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly reports, cases and deaths per district and disease, including late data."""
    reports = Dataset(spark, data_dir).path("outbreak_reports")
    return streams.monthly_totals(
        spark, reports, create_temp_path(spark, "stream")
    ).table


def stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report and four-report rolling mean per district and disease."""
    reports = Dataset(spark, data_dir).path("outbreak_reports")
    return streams.rolling_means(
        spark, reports, create_temp_path(spark, "stream")
    ).table


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed reports that far exceed their district's baseline from earlier years."""
    reports = Dataset(spark, data_dir).path("outbreak_reports")
    return streams.surge_alerts(
        spark, reports, reports, create_temp_path(spark, "stream")
    ).table


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district risk scores over all streamed reports, without imputation."""
    dataset = Dataset(spark, data_dir)
    output_path = create_temp_path(spark, "stream")
    reports, census = dataset.paths("outbreak_reports", "district_census")
    return streams.risk_scores(
        spark, reports, output_path, census, dataset.state_filter
    ).table


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses, false alarms and pending forecasts per forecaster and month."""
    log_path = Dataset(spark, data_dir).path("forecast_log")
    return streams.monitor_forecasts(
        spark, log_path, create_temp_path(spark, "stream")
    ).table
