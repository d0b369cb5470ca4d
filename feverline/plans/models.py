"""Queries for surge model feature preparation, training and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feverline.jobs import training
from feverline.ml import experiments, sampling
from feverline.ml.features import (
    BASIC_FEATURES,
    FeatureTable,
    list_features,
    prepare_features,
)
from feverline.ml.forest import SurgeModel
from feverline.operators.surges import label_surges
from feverline.plans.dataset import Dataset
from feverline.schemas import SERIES_KEYS
from feverline.sources.scratch import checkpoint, create_temp_path
from feverline.sources.tables import write_csv, write_parquet


def _build_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    return prepare_features(label_surges(Dataset(spark, data_dir).filled()))


def surge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's examples: five numeric features, two one-hot indices and the label.

    They are saved with the index-to-name mapping from `surge_feature_names`.
    """
    return training.save_features(
        _build_features(spark, data_dir), create_temp_path(spark, "features")
    ).table


def surge_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's feature names in index order."""
    dated_reports = Dataset(spark, data_dir).typed().dropna(subset=["date"])
    return (
        list_features(dated_reports, BASIC_FEATURES)
        .select("number", "feature")
        .orderBy("number")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples 80/20 into training and test sets, stratified by surge label."""
    with_split = sampling.stratified_split(_build_features(spark, data_dir).examples)
    return with_split.select("record_id", "surge", "split")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each minority-class example."""
    features = _build_features(spark, data_dir)
    return sampling.minority_neighbours(features.rows, features.numeric)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class examples with SMOTE to balance the classes."""
    features = _build_features(spark, data_dir)
    return sampling.smote(features.rows, features.numeric).select(
        "synthetic_id",
        *[
            col(f"{endpoint}.record_id").alias(f"{endpoint}_record_id")
            for endpoint in ("base", "neighbour")
        ],
        "gap",
        *features.numeric,
        *[
            sampling.blended_indicator(col_name).alias(f"{col_name}_indicator")
            for col_name in SERIES_KEYS
        ],
        "surge",
    )


def surge_model_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the standard random forest, and return its predictions."""
    cleaned_path = create_temp_path(spark, "clean")
    output_path = create_temp_path(spark, "model")
    write_parquet(Dataset(spark, data_dir).cleaned(), cleaned_path)
    return training.train_standard_model(spark, cleaned_path, output_path).table.drop(
        "threshold"
    )


def surge_model_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted random forest on curated reports and predict at its best threshold."""
    curated_path = create_temp_path(spark, "curated")
    output_path = create_temp_path(spark, "model")
    write_parquet(Dataset(spark, data_dir).curated(), curated_path)
    return training.train_tuned_model(spark, curated_path, output_path).table


def surge_model_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from gradient-boosted trees, using the standard labels and split."""
    experiment = experiments.boosted_trees(Dataset(spark, data_dir).filled())
    result = training.evaluate("boost", experiment, create_temp_path(spark, "model"))
    return result.table.drop("threshold")


def surge_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest probabilities, holding out the last 12 months with known outcomes."""
    experiment = experiments.backtest(Dataset(spark, data_dir).filled())
    result = training.evaluate("backtest", experiment, create_temp_path(spark, "model"))
    return result.table.select("record_id", "split", "surge", "probability")


def feature_importance(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the standard random forest's most important features (10 by default)."""
    return experiments.oversampled_forest(
        Dataset(spark, data_dir).filled()
    ).top_features(limit)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month for each series, both before and after saving and reloading the model."""
    reports = Dataset(spark, data_dir).filled()
    reports = checkpoint(
        reports.select("record_id", *SERIES_KEYS, "date", *BASIC_FEATURES)
    )
    model = experiments.oversampled_forest(reports).model
    model_path = create_temp_path(spark, "model")
    model.save(spark, model_path)
    original_forecasts = experiments.forecast_next_month(reports, model).selectExpr(
        "record_id", "probability AS probability_before_save"
    )
    reloaded_forecasts = experiments.forecast_next_month(
        reports, SurgeModel.load(spark, model_path)
    )
    probability_cols = ("probability", "probability_before_save")
    return reloaded_forecasts.join(original_forecasts, "record_id").select(
        *SERIES_KEYS, "record_id", "forecast_month", *probability_cols, "prediction"
    )


def forecast_surges_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the early-warning job to predict surge probability 2-4 weeks after each dated report."""
    dataset = Dataset(spark, data_dir)
    cleaned_path = create_temp_path(spark, "clean")
    output_path = create_temp_path(spark, "model")
    write_parquet(dataset.cleaned(), cleaned_path)
    return training.warn_weeks_ahead(
        spark, cleaned_path, dataset.path("climate_readings"), output_path
    ).table


def train_and_chart_partial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heat map and all feature importances from a curated CSV without leaf area index."""
    curated_path = create_temp_path(spark, "curated")
    output_path = create_temp_path(spark, "model")
    write_csv(Dataset(spark, data_dir).curated().drop("leaf_area_index"), curated_path)
    return training.train_and_chart(spark, curated_path, output_path).table
