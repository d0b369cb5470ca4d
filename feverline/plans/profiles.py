"""Data profiling queries for the raw reports, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs import reporting
from feverline.operators import profiling
from feverline.plans.dataset import Dataset
from feverline.sources.scratch import create_temp_path


def profile_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that writes all profile tables and return its overview of the raw reports."""
    reports = Dataset(spark, data_dir).path("outbreak_reports")
    return reporting.profile_reports(
        spark, reports, create_temp_path(spark, "profile")
    ).table


def preview_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw reports."""
    return profiling.first_reports(Dataset(spark, data_dir).raw())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the data type and missing values of each report column."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).null_profile()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the five raw measures."""
    return profiling.describe(Dataset(spark, data_dir).raw())


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the raw measures in a single pass."""
    return profiling.approximate_quartiles(Dataset(spark, data_dir).raw())


def state_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, districts and diseases per state spelling, flagging state filter matches."""
    dataset = Dataset(spark, data_dir)
    return profiling.Profile(dataset.raw()).state_overview(dataset.state_filter)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of districts and series per state and year."""
    return profiling.approximate_coverage(Dataset(spark, data_dir).raw())


def disease_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per disease, most frequent first."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).disease_counts()


def top_diseases(spark: SparkSession, data_dir: str, limit: int = 8) -> DataFrame:
    """Return the top `limit` diseases by record count."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).top_diseases(limit)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cases per year across all states."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).yearly_totals()


def top_states_by_cases(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top `limit` states by total cases."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).top_states(limit)


def climate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max temperature and rainfall, from which their units can be inferred."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).climate_ranges()


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of report temperatures in Celsius, using 30 equal-width bins."""
    return profiling.Profile(Dataset(spark, data_dir).raw()).temperature_histogram()


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct districts and diseases in reports that match the state filter."""
    return profiling.distinct_values(Dataset(spark, data_dir).filtered())
