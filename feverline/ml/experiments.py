"""Surge model training experiments. Each turns reports into scored training and test rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    desc,
    lit,
    trunc,
    when,
)

from feverline.functions.dates import month_number
from feverline.ml import DEFAULT_SEED, evaluation, features, forest
from feverline.ml.boosting import score_with_boosted_trees
from feverline.ml.features import FeatureTable, prepare_features
from feverline.ml.forest import ForestShape, SurgeModel
from feverline.ml.sampling import TEST_SHARE, stratified_split
from feverline.operators.surges import (
    HORIZON_DAYS,
    SENSITIVE_RULE,
    label_surges,
    label_weeks_ahead,
)
from feverline.operators.weather import join_readings_as_of
from feverline.primitives.layout import repartition_for_parallelism
from feverline.primitives.ordering import top_n_per_group, top_n
from feverline.schemas import SERIES_KEYS, available_columns
from feverline.sources.scratch import checkpoint

_TEST_DAYS = 365


@dataclass(frozen=True)
class Experiment:
    """Examples with a `split` column, plus the model and feature table for random forests."""

    examples: DataFrame
    model: SurgeModel | None = None
    table: FeatureTable | None = None

    @cached_property
    def scored(self) -> DataFrame:
        """The examples with a `probability` column, scored by the model if it is missing."""
        if "probability" in self.examples.columns:
            return self.examples
        return self.model.score(self.examples)

    @property
    def threshold(self) -> float:
        """The lowest probability that raises an alert."""
        return self.model.threshold if self.model else evaluation.ALERT_THRESHOLD

    @property
    def predictions(self) -> DataFrame:
        """All scored rows with a `prediction` column."""
        return evaluation.predict(self.scored, self.threshold)

    @property
    def held_out(self) -> DataFrame:
        """The test set, in the schema that `evaluation` expects."""
        return self.scored.filter("split = 'test'").selectExpr(
            "probability", "surge AS outcome"
        )

    def importances(self) -> DataFrame:
        """Return the `importance` of each `feature` in the feature table."""
        return self.model.importances(self.table.features)

    def top_features(self, limit: int) -> DataFrame:
        """Return the top `limit` features, ranked by importance."""
        ranked = top_n(self.importances(), [desc("importance"), "feature"], limit)
        return ranked.select("ranking", "feature", "importance")


def oversampled_forest(
    reports: DataFrame,
    forest_params: ForestShape = forest.OVERSAMPLED_FOREST,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    numeric_columns: Sequence[str] = features.BASIC_FEATURES,
) -> Experiment:
    """Train the standard model: a forest on the basic features, oversampled with synthetic surges."""
    table = prepare_features(label_surges(reports), numeric_columns)
    examples = _split_at_random(table, test_fraction, seed)
    model = forest.fit_oversampled(
        _filter_training_rows(examples), table.numeric, forest_params, seed
    )
    return Experiment(examples, model, table)


def tuned_forest(
    reports: DataFrame,
    forest_params: ForestShape = forest.WEIGHTED_FOREST,
    test_fraction: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Experiment:
    """Train a class-weighted forest on the extended features, labelled with `SENSITIVE_RULE`.

    The threshold is tuned for F1 on the test set, so the test F1 is slightly optimistic.
    """
    table = prepare_features(
        label_surges(reports, SENSITIVE_RULE), features.EXTENDED_FEATURES
    )
    examples = _split_at_random(table, test_fraction, seed)
    model = forest.fit_weighted(
        _filter_training_rows(examples), table.numeric, forest_params, seed
    )
    scored = model.score(examples)
    best = (
        evaluation.sweep_thresholds(Experiment(scored).held_out)
        .filter("chosen")
        .first()
    )
    return Experiment(scored, replace(model, threshold=best.threshold), table)


def boosted_trees(
    reports: DataFrame, test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> Experiment:
    """Train gradient-boosted trees with the same labels and split as `oversampled_forest`."""
    table = prepare_features(label_surges(reports))
    examples = _split_at_random(table, test_fraction, seed)
    return Experiment(score_with_boosted_trees(examples, table.numeric, seed=seed))


def backtest(
    reports: DataFrame,
    forest_params: ForestShape = forest.WEIGHTED_FOREST,
    test_months: int = 12,
    seed: int = DEFAULT_SEED,
) -> Experiment:
    """Train a class-weighted forest, holding out the latest months with known outcomes.

    A random split leaks data: reports that share a label end up in both sets, and surge thresholds
    use the full history. Here both the forest and the thresholds use only the training months.
    """
    month = month_number("date")
    valid_reports = reports.dropna(
        subset=available_columns(reports, features.BASIC_FEATURES)
    )
    latest_month = valid_reports.agg(coalesce(F.max(month), lit(0))).first()[0]
    is_training = month < latest_month - test_months
    table = prepare_features(label_surges(reports, baseline=is_training))
    split = when(is_training, "train").otherwise("test")
    examples = checkpoint(
        repartition_for_parallelism(
            table.examples.filter(month < latest_month).withColumn("split", split)
        )
    )
    return Experiment(
        examples,
        forest.fit_weighted(
            _filter_training_rows(examples), table.numeric, forest_params, seed
        ),
        table,
    )


def early_warning(
    reports: DataFrame,
    readings: DataFrame,
    forest_params: ForestShape = forest.WEIGHTED_FOREST,
    seed: int = DEFAULT_SEED,
) -> Experiment:
    """Train a class-weighted forest, with humidity, to predict surges two to four weeks ahead.

    Counting back from the latest report, `split` is 'forecast' for four weeks (outcomes unknown),
    'test' for a year, 'gap' for four weeks and 'train' for the rest. The gap prevents the test
    period from leaking into training labels. Reports with missing features are still scored.
    """
    with_weather = join_readings_as_of(reports, readings).withColumn(
        "humidity", col("reading.humidity")
    )
    labelled = label_weeks_ahead(checkpoint(with_weather.drop("reading")))
    table = prepare_features(labelled, features.WEATHER_FEATURES)
    age_days = datediff(table.labelled.agg(F.max("date")).scalar(), "date")
    split = (
        when(age_days < HORIZON_DAYS, "forecast")
        .when(age_days < HORIZON_DAYS + _TEST_DAYS, "test")
        .when(age_days < 2 * HORIZON_DAYS + _TEST_DAYS, "gap")
        .otherwise("train")
    )
    examples = checkpoint(
        repartition_for_parallelism(table.labelled).withColumn("split", split)
    )
    return Experiment(
        examples,
        forest.fit_weighted(
            _filter_training_rows(examples), table.numeric, forest_params, seed
        ),
        table,
    )


def forecast_next_month(reports: DataFrame, model: SurgeModel) -> DataFrame:
    """Predict each series' surge probability for the month after its latest complete report."""
    required_columns = [*SERIES_KEYS, "date", *model.encoder.numeric]
    valid_reports = reports.dropna(subset=required_columns).select(
        "record_id", *required_columns
    )
    latest = top_n_per_group(
        valid_reports, SERIES_KEYS, [desc("date"), desc("record_id")], 1, "place"
    )
    return evaluation.predict(model.score(latest), model.threshold).select(
        *SERIES_KEYS,
        "record_id",
        add_months(trunc("date", "month"), 1).alias("forecast_month"),
        "probability",
        "prediction",
    )


def _split_at_random(table: FeatureTable, test_fraction: float, seed: int) -> DataFrame:
    return checkpoint(
        repartition_for_parallelism(
            stratified_split(table.examples, test_fraction, seed)
        )
    )


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter("split = 'train'")
