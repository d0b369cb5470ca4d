"""Evaluate the full-size models on held-out rows from a realistic dataset."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest

from feverline.plans.catalog import QUERIES
from feverline.primitives.concurrency import run_concurrently
from feverline.schemas import SERIES_KEYS
from tests.comparing import get_expected_rows

MIN_AUC_BY_MODEL = {
    "surge_model_smote": 0.68,
    "surge_model_tuned": 0.68,
    "surge_model_boosted": 0.68,
    "surge_model_backtest": 0.62,
    "forecast_surges_weeks_ahead": 0.62,
}


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict[str, pd.DataFrame]:
    def run_query(name: str) -> pd.DataFrame:
        result_df = QUERIES[name](spark, medium_dir)
        return result_df.orderBy(*result_df.columns[:2]).toArrow().to_pandas()

    query_names = [
        *MIN_AUC_BY_MODEL,
        "stratified_split",
        "feature_importance",
        "score_with_saved_model",
    ]
    query_names.append("train_and_chart_partial_table")
    return dict(
        zip(
            query_names,
            run_concurrently(
                spark, *[partial(run_query, name) for name in query_names]
            ),
        )
    )


@pytest.mark.parametrize("name", MIN_AUC_BY_MODEL)
def test_held_out_auc(results, name):
    assert results[name].probability.between(0, 1).all()
    test_pdf = results[name].query("split == 'test'")
    negative_scores, positive_scores = (
        test_pdf.probability[test_pdf.surge == label].to_numpy() for label in (0, 1)
    )
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= MIN_AUC_BY_MODEL[name]


@pytest.mark.parametrize("name", ["surge_model_smote", "surge_model_boosted"])
def test_standard_split_and_threshold(results, name):
    scored_pdf = results[name]
    assert scored_pdf[["record_id", "surge", "split"]].equals(
        results["stratified_split"]
    )
    assert (scored_pdf.prediction == (scored_pdf.probability >= 0.2)).all()


def test_tuned_threshold_maximises_f1_on_test_split(results, medium_dir):
    scored_pdf = results["surge_model_tuned"]
    test_pdf = scored_pdf.query("split == 'test'")

    def f1_score(threshold: float) -> float:
        predictions = test_pdf.probability >= threshold
        return (
            2
            * (predictions & (test_pdf.surge == 1)).sum()
            / (predictions.sum() + test_pdf.surge.sum())
        )

    assert set(scored_pdf.threshold) == {
        max((p / 100 for p in range(10, 55, 5)), key=f1_score)
    }
    assert (
        scored_pdf.prediction == (scored_pdf.probability >= scored_pdf.threshold)
    ).all()
    class_counts = {
        (r["variant"], r["surge"]): r["records"]
        for r in get_expected_rows("class_balance", medium_dir)
    }
    assert scored_pdf.surge.sum() == class_counts["curated", 1]


def test_top_10_features_include_cases(results, medium_dir):
    importance_pdf = results["feature_importance"]
    feature_names = {
        row["feature"] for row in get_expected_rows("surge_feature_names", medium_dir)
    }
    assert (
        list(importance_pdf.ranking) == list(range(1, 11))
        and importance_pdf.importance.is_monotonic_decreasing
    )
    assert (
        "cases" in set(importance_pdf.feature)
        and set(importance_pdf.feature) <= feature_names
    )


def test_saved_model_matches_original_predictions_for_every_series(results, medium_dir):
    forecasts_pdf = results["score_with_saved_model"]
    labels_pdf = pd.DataFrame(get_expected_rows("surge_labels", medium_dir)).dropna(
        subset="cases"
    )
    latest_pdf = (
        labels_pdf.sort_values(["date", "record_id"])
        .groupby(["district", "disease"])
        .tail(1)
    )
    assert sorted(forecasts_pdf.record_id) == sorted(latest_pdf.record_id)
    assert forecasts_pdf.probability.nunique() > 1
    assert (
        forecasts_pdf.probability - forecasts_pdf.probability_before_save
    ).abs().max() <= 1e-12


def test_early_warning_assigns_time_based_split_to_every_labelled_report(
    results, medium_dir
):
    scored_pdf = results["forecast_surges_weeks_ahead"]
    labels_pdf = pd.DataFrame(get_expected_rows("surge_labels_weeks_ahead", medium_dir))
    common_columns = ["record_id", "district", "disease", "date", "surge"]
    assert scored_pdf[common_columns].equals(
        labels_pdf.sort_values("record_id", ignore_index=True)[common_columns]
    )
    age_days = (
        pd.to_datetime(scored_pdf.date).max() - pd.to_datetime(scored_pdf.date)
    ).dt.days
    expected_splits = np.select(
        [age_days < 28, age_days < 393, age_days < 421],
        ["forecast", "test", "gap"],
        "train",
    )
    assert (scored_pdf.split == expected_splits).all()


def test_charts_and_training_skip_missing_leaf_area_column(results, medium_dir):
    parts = dict(list(results["train_and_chart_partial_table"].groupby("part")))
    curated_pdf = pd.DataFrame(get_expected_rows("curate_reports", medium_dir))
    assert len(parts["correlation"]) == 21
    assert "leaf_area_index" not in {
        *parts["correlation"].label,
        *parts["correlation"].detail,
    }
    for row in parts["correlation"].itertuples():
        assert row.figure == pytest.approx(
            curated_pdf[row.label].corr(curated_pdf[row.detail])
        )
    dated_pdf = curated_pdf.dropna(subset="date")
    one_hot_features = {
        f"{name}_{category}"
        for name in SERIES_KEYS
        for category in dated_pdf[name].dropna()
    }
    numeric_features = ["temp", "temp_celsius", "rainfall_mm", "mon", "cases"]
    assert sorted(parts["importance"].label) == sorted(
        [*numeric_features, *one_hot_features]
    )
    assert parts["importance"].figure.sum() == pytest.approx(1)
