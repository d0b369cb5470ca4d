"""Jobs that train, evaluate, save and apply surge models.

Each training job writes its predictions and evaluation tables to directories under `output`. Random
forests are fitted on at most `max_training_rows` training rows, but every row is assigned to a
split and scored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, monotonically_increasing_id

from feverline import schemas
from feverline.functions.dates import date_from_parts
from feverline.jobs import JobResult, finish_job
from feverline.ml import DEFAULT_SEED, evaluation, experiments, features
from feverline.ml.experiments import Experiment
from feverline.ml.features import FeatureTable, prepare_features
from feverline.ml.forest import OVERSAMPLED_FOREST, WEIGHTED_FOREST, SurgeModel
from feverline.ml.sampling import MAX_TRAINING_ROWS, TEST_SHARE
from feverline.operators import correlation
from feverline.operators.surges import class_balance, label_surges
from feverline.primitives.concurrency import run_concurrently
from feverline.primitives.ordering import add_row_numbers
from feverline.sources.files import require_no_input_overwrite
from feverline.sources.scratch import materialise_to_parquet
from feverline.sources.tables import (
    read_columnar,
    read_table,
    write_parquet,
    write_tables,
)

_DATE_PARTS = ("year", "mon", "day")


def _read_reports(spark: SparkSession, path: str, measures: Sequence[str]) -> DataFrame:
    """Read the series keys, date, cases and any available `measures` from a saved table.

    Tables written by other tools may lack `date` or `record_id`. A missing date is built from its
    parts, and missing ids are generated as row numbers.
    """
    required_schema = schemas.subset_schema(
        schemas.CURATED_REPORTS, [*schemas.SERIES_KEYS, "cases"]
    )
    optional_schema = schemas.subset_schema(
        schemas.CURATED_REPORTS, ["record_id", "date", *_DATE_PARTS, *measures]
    )
    df = read_columnar(spark, path, required_schema, optional_schema)
    if "date" not in df.columns:
        schemas.require_columns(df, _DATE_PARTS, path)
        df = df.withColumn("date", date_from_parts(*_DATE_PARTS))
    if "record_id" in df.columns:
        return df
    df = df.withColumn("copy", monotonically_increasing_id())
    sort_cols = list(dict.fromkeys([*schemas.SERIES_KEYS, "date", *df.columns]))
    return materialise_to_parquet(
        add_row_numbers(df, sort_cols, name="record_id").drop("copy")
    )


def export_features(spark: SparkSession, clean: str, output: str) -> JobResult:
    """Export labelled examples from the saved clean table for training in another tool."""
    reports_df = _read_reports(spark, clean, features.BASIC_FEATURES)
    return save_features(prepare_features(label_surges(reports_df)), output)


def save_features(table: FeatureTable, output: str) -> JobResult:
    """Write a feature table to `<output>/examples` and its ordered names to `feature_names`."""
    write_parquet(table.names, f"{output}/feature_names")
    examples_df = write_parquet(table.compact_rows, f"{output}/examples")
    return finish_job(
        "features", examples_df, examples=examples_df.count(), features=table.size
    )


def train_standard_model(
    spark: SparkSession,
    clean: str,
    output: str,
    test_share: float = TEST_SHARE,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train the oversampled forest on the saved clean table and save it as `<output>/model`."""
    reports_df = _read_reports(spark, clean, features.STANDARD_FEATURES)
    experiment = _standard_experiment(reports_df, test_share, max_training_rows, seed)
    return _save_and_evaluate("train", experiment, output, top_features=10)


def train_and_chart(
    spark: SparkSession,
    curated: str,
    output: str,
    test_share: float = TEST_SHARE,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train the standard model and save the correlation matrix, using the available measures.

    The correlations and all feature importances are also returned in one long-format table.
    """
    measures = [*features.STANDARD_FEATURES, *correlation.MATRIX_VARIABLES]
    reports_df = _read_reports(spark, curated, measures)
    schemas.require_columns(reports_df, _DATE_PARTS, curated)
    experiment, matrix_df = run_concurrently(
        spark,
        lambda: _standard_experiment(reports_df, test_share, max_training_rows, seed),
        lambda: write_parquet(
            correlation.correlation_matrix(reports_df), f"{output}/correlation"
        ),
    )
    result = _save_and_evaluate("train and chart", experiment, output, top_features=10)
    importances_df = write_parquet(experiment.importances(), f"{output}/importance")
    chart_df = matrix_df.select(
        lit("correlation"), "row_variable", "column_variable", "correlation"
    )
    chart_df = chart_df.union(
        importances_df.selectExpr("'importance'", "feature", "''", "importance")
    )
    return JobResult(chart_df.toDF("part", "label", "detail", "figure"), result.figures)


def _standard_experiment(
    reports_df: DataFrame, test_share: float, max_training_rows: int, seed: int
) -> Experiment:
    config = OVERSAMPLED_FOREST._replace(max_training_rows=max_training_rows)
    numeric_cols = features.STANDARD_FEATURES
    return experiments.oversampled_forest(
        reports_df, config, test_share, seed, numeric_cols
    )


def train_tuned_model(
    spark: SparkSession,
    curated: str,
    output: str,
    test_share: float = TEST_SHARE,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train the class-weighted forest on the saved curated table and tune its alert threshold."""
    reports_df = _read_reports(spark, curated, features.EXTENDED_FEATURES)
    config = WEIGHTED_FOREST._replace(max_training_rows=max_training_rows)
    experiment = experiments.tuned_forest(reports_df, config, test_share, seed)
    curves = {"pr_curve": evaluation.pr_curve, "roc_curve": evaluation.roc_curve}
    return _save_and_evaluate("tune", experiment, output, top_features=15, **curves)


def train_boosted_model(
    spark: SparkSession,
    clean: str,
    output: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Evaluate gradient-boosted trees on the saved clean table with the standard model's split."""
    reports_df = _read_reports(spark, clean, features.BASIC_FEATURES)
    return evaluate(
        "boost", experiments.boosted_trees(reports_df, test_share, seed), output
    )


def backtest_model(
    spark: SparkSession,
    clean: str,
    output: str,
    test_months: int = 12,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train on the earlier months of the saved clean table and test on the latest labelled ones."""
    reports_df = _read_reports(spark, clean, features.BASIC_FEATURES)
    config = WEIGHTED_FOREST._replace(max_training_rows=max_training_rows)
    return evaluate(
        "backtest", experiments.backtest(reports_df, config, test_months, seed), output
    )


def warn_weeks_ahead(
    spark: SparkSession,
    clean: str,
    readings: str,
    output: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Forecast surges two to four weeks ahead for the latest reports.

    The model is trained on the older reports and the weather feed. Forecasts are written to
    `<output>/forecast`, and all scored reports are returned.
    """
    reports_df = _read_reports(spark, clean, features.EXTENDED_FEATURES)
    weather_df = read_table(spark, readings, schemas.CLIMATE_READINGS)
    config = WEIGHTED_FOREST._replace(max_training_rows=max_training_rows)
    experiment = experiments.early_warning(reports_df, weather_df, config, seed)
    result = _save_and_evaluate("warn", experiment, output, top_features=15)
    scored_df = experiment.scored.select(
        "record_id", *schemas.SERIES_KEYS, "date", "split", "surge", "probability"
    )
    write_parquet(
        scored_df.filter("split = 'forecast'").drop("split", "surge"),
        f"{output}/forecast",
    )
    return JobResult(scored_df, result.figures)


def _save_and_evaluate(
    job: str,
    experiment: Experiment,
    output: str,
    top_features: int,
    **extra_tables: Callable[[DataFrame], DataFrame],
) -> JobResult:
    spark = experiment.examples.sparkSession
    result, *_ = run_concurrently(
        spark,
        lambda: evaluate(job, experiment, output, **extra_tables),
        lambda: experiment.model.save(spark, f"{output}/model"),
        lambda: write_parquet(
            experiment.top_features(top_features), f"{output}/top_features"
        ),
    )
    return result


def evaluate(
    job: str,
    experiment: Experiment,
    output: str,
    **extra_tables: Callable[[DataFrame], DataFrame],
) -> JobResult:
    """Save an experiment's predictions, then save and report its test set metrics."""
    predictions_df = experiment.predictions.withColumn(
        "threshold", lit(experiment.threshold)
    )
    columns = ["record_id", "surge", "split", "probability", "threshold", "prediction"]
    scored_df = write_parquet(predictions_df.select(*columns), f"{output}/predictions")

    table_builders = {
        "confusion_matrix": partial(
            evaluation.confusion_matrix, threshold=experiment.threshold
        ),
        "class_scores": partial(
            evaluation.classification_report, threshold=experiment.threshold
        ),
        "roc_auc": evaluation.roc_auc,
        **extra_tables,
    }
    tables = write_tables(
        scored_df.sparkSession, Experiment(scored_df).held_out, table_builders, output
    )
    labelled_df = scored_df.dropna(subset=["surge"])
    exploded_df = labelled_df.withColumn("split", explode(array(lit("all"), "split")))
    balance_df = write_parquet(
        class_balance(exploded_df, by=["split"]), f"{output}/class_balance"
    )
    confusion = tables["confusion_matrix"].first().asDict()
    return finish_job(
        job,
        scored_df,
        class_balance=[row.asDict() for row in sorted(balance_df.collect())],
        threshold=experiment.threshold,
        accuracy=confusion.pop("accuracy"),
        roc_auc=tables["roc_auc"].first().auc,
        class_scores=[row.asDict() for row in tables["class_scores"].collect()],
        confusion_matrix=confusion,
    )


def forecast_surges(
    spark: SparkSession,
    clean: str,
    model: str,
    output: str,
    threshold: float | None = None,
) -> JobResult:
    """Use a saved model to forecast next month for every series in the saved clean table."""
    require_no_input_overwrite(spark, output, clean, model)
    surge_model = SurgeModel.load(spark, model)
    if threshold is not None:
        surge_model = replace(surge_model, threshold=threshold)
    reports_df = _read_reports(spark, clean, surge_model.encoder.numeric)
    schemas.require_columns(reports_df, surge_model.encoder.numeric, clean)
    forecasts_df = experiments.forecast_next_month(reports_df, surge_model)
    saved_df = write_parquet(forecasts_df, output)
    metrics_df = saved_df.selectExpr(
        "count(*) AS series", "count_if(prediction = 1) AS alerts"
    )
    return finish_job("forecast", saved_df, **metrics_df.first().asDict())
