"""Queries for surge detection and future-surge labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feverline.jobs import reporting
from feverline.operators import geography, surges
from feverline.plans.dataset import Dataset
from feverline.sources.scratch import create_temp_path

_REPORT_COLUMNS = ("record_id", "district", "disease", "date")


def detect_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with unusually high case counts for their district, largest first."""
    dataset = Dataset(spark, data_dir)
    output_path = create_temp_path(spark, "surges")
    reports = dataset.path("outbreak_reports")
    return reporting.list_surges(
        spark, reports, output_path, dataset.state_filter
    ).table


def surge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster surges into outbreaks by linking those within 50 km and 14 days of each other."""
    return geography.surge_clusters(
        surges.detect_surges(Dataset(spark, data_dir).counted())
    )


def surge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each dated report by whether its series surges in the next calendar month."""
    detail_cols = (
        "cases",
        "future_date",
        "actual_future_cases",
        "case_mean",
        "case_std",
    )
    labelled_df = surges.label_surges(Dataset(spark, data_dir).counted())
    return labelled_df.select(
        *_REPORT_COLUMNS, *detail_cols, "surge_threshold", "surge"
    )


def surge_labels_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each dated report by whether its series surges two to four weeks later."""
    labelled_df = surges.label_weeks_ahead(Dataset(spark, data_dir).counted())
    return labelled_df.select(
        *_REPORT_COLUMNS, "future_cases", "surge_threshold", "surge"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surge label distribution and balanced class weights for both models."""
    dataset = Dataset(spark, data_dir)
    reports_df = dataset.counted()
    clean_counts = surges.count_labels(reports_df, surges.STANDARD_RULE)
    curated_counts = surges.count_labels(
        dataset.official(reports_df), surges.SENSITIVE_RULE
    )
    label_counts = clean_counts.withColumn("variant", lit("clean")).union(
        curated_counts.withColumn("variant", lit("curated"))
    )
    return surges.class_balance(label_counts, by=["variant"], records="records")
