"""Evaluation queries for forecasts submitted by external forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.ml import evaluation
from feverline.plans.dataset import Dataset

_FORECASTER_KEYS = ("forecaster",)


def _read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("forecast_log")


def predict_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each forecast to a binary alert at the default threshold."""
    return evaluation.predict(_read_forecast_log(spark, data_dir)).drop(
        "issued_at", "outcome"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion matrix and accuracy."""
    return evaluation.confusion_matrix(
        _read_forecast_log(spark, data_dir), _FORECASTER_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's per-class and average precision, recall and F1."""
    return evaluation.classification_report(
        _read_forecast_log(spark, data_dir), _FORECASTER_KEYS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's surge F1 at nine alert thresholds and flag the best one."""
    return evaluation.sweep_thresholds(
        _read_forecast_log(spark, data_dir), _FORECASTER_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's full precision-recall curve."""
    return evaluation.pr_curve(_read_forecast_log(spark, data_dir), _FORECASTER_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's ROC curve, dropping redundant points."""
    return evaluation.roc_curve(_read_forecast_log(spark, data_dir), _FORECASTER_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact ROC AUC."""
    return evaluation.roc_auc(_read_forecast_log(spark, data_dir), _FORECASTER_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per forecaster and disease in a single pass."""
    return evaluation.approximate_roc_auc(
        _read_forecast_log(spark, data_dir), [*_FORECASTER_KEYS, "disease"]
    )
