"""Tests for model evaluation, oversampling and feature encoding."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct
from feverline.ml import evaluation, experiments
from feverline.ml.encoding import Encoder
from feverline.ml.features import BASIC_FEATURES, prepare_features
from feverline.plans import models
from feverline.sources.scratch import checkpoint, create_temp_path
from tests.building import collect_column, make_df
from tests.comparing import get_expected_rows

EXAMPLE_SCHEMA = (
    "record_id bigint, district string, disease string, date date, rainfall_mm double,"
    "cases double, surge int"
)


def make_separable_examples(session, num_rows: int = 600, num_districts: int = 6):
    """Build separable examples, labelled as a surge if and only if cases exceed 80."""
    rng, rows = random.Random(2), []
    for i in range(num_rows):
        cases = rng.uniform(0, 100)
        series_key = f"d{i % num_districts}", rng.choice(["Pox", "Fever", None])
        rows.append(
            (
                i,
                *series_key,
                date(2021, 1 + i % 12, 1),
                rng.random(),
                cases,
                int(cases > 80),
            )
        )
    return make_df(session, EXAMPLE_SCHEMA, rows)


def auc(scored_df) -> float:
    return evaluation.roc_auc(experiments.Experiment(scored_df).held_out).first().auc


@pytest.fixture(scope="module")
def table(spark):
    return prepare_features(make_separable_examples(spark))


@pytest.fixture(scope="module")
def awkward_examples(awkward_dir) -> dict[int, dict]:
    """Return edge-case feature rows by record ID, each with its dense, one-hot encoded `vector`."""
    examples = {}
    for row in get_expected_rows("surge_features", awkward_dir):
        vector = np.zeros(row["feature_count"])
        vector[:5] = [row[name] for name in BASIC_FEATURES]
        vector[
            [
                index
                for index in (row["district_feature"], row["disease_feature"])
                if index
            ]
        ] = 1
        examples[row["record_id"]] = {**row, "vector": vector}
    return examples


def compute_minority_knn_distances(examples: dict[int, dict]) -> dict[int, np.ndarray]:
    """Compute distances to the five nearest neighbours within the minority class by brute force."""
    minority_label, _ = Counter(
        row["surge"] for row in examples.values()
    ).most_common()[-1]
    minority_vectors = {
        i: row["vector"]
        for i, row in examples.items()
        if row["surge"] == minority_label
    }
    matrix = np.array(list(minority_vectors.values()))
    return {
        i: np.sort(np.linalg.norm(matrix - v, axis=1))[1:6]
        for i, v in minority_vectors.items()
    }


class TestEvaluation:
    @pytest.fixture
    def forecasts(self, spark):
        rows = [
            (0.1, 0),
            (0.2, 0),
            (0.4, 0),
            (0.35, 1),
            (0.4, 1),
            (0.8, 1),
            (None, 1),
            (0.9, None),
        ]
        return make_df(spark, "probability double, outcome int", rows)

    def test_roc_auc_gives_half_credit_for_ties(self, forecasts):
        assert evaluation.roc_auc(forecasts).collect() == [(3, 3, 7.5 / 9)]

    def test_probability_at_threshold_is_predicted_positive(self, forecasts):
        assert evaluation.confusion_matrix(forecasts).collect() == [(1, 2, 0, 3, 4 / 6)]

    def test_selects_lowest_threshold_with_best_f1(self, forecasts):
        assert evaluation.sweep_thresholds(forecasts).filter("chosen").collect() == [
            (25, 0.25, 6 / 7, True)
        ]

    def test_falls_back_to_default_threshold_without_true_positives(self, forecasts):
        low_probability_df = forecasts.withColumn(
            "probability", col("probability") / 10
        )
        assert evaluation.sweep_thresholds(low_probability_df).filter(
            "chosen"
        ).collect() == [(50, 0.5, 0, True)]


class TestSampling:

    def test_minority_neighbours_match_brute_force(
        self, spark, awkward_dir, awkward_examples
    ):
        actual = sorted(models.minority_neighbours(spark, awkward_dir).collect())
        expected = compute_minority_knn_distances(awkward_examples)
        assert [row[:2] for row in actual] == [
            (i, k) for i in sorted(expected) for k in range(1, 6)
        ]
        for record_id, rank, neighbour_id, distance in actual:
            delta = (
                awkward_examples[record_id]["vector"]
                - awkward_examples[neighbour_id]["vector"]
            )
            assert expected[record_id][rank - 1] == pytest.approx(distance)
            assert np.linalg.norm(delta) == pytest.approx(distance)

    def test_smote_interpolates_between_nearest_neighbours_deterministically(
        self, spark, crowded, awkward_dir, awkward_examples
    ):
        rows = sorted(models.smote_oversample(spark, awkward_dir).collect())
        assert rows == sorted(models.smote_oversample(crowded, awkward_dir).collect())
        knn_distances = compute_minority_knn_distances(awkward_examples)
        expected_count = len(awkward_examples) - 2 * len(knn_distances)
        assert expected_count > 50 and [row.synthetic_id for row in rows] == list(
            range(1, expected_count + 1)
        )
        assert np.mean([row.gap for row in rows]) == pytest.approx(0.5, abs=0.1)
        for row in rows:
            base = awkward_examples[row.base_record_id]
            neighbour = awkward_examples[row.neighbour_record_id]
            assert (
                base is not neighbour
                and base["surge"] == neighbour["surge"] == row.surge
            )
            delta = neighbour["vector"] - base["vector"]
            assert np.linalg.norm(delta) <= knn_distances[row.base_record_id][-1] * (
                1 + 1e-12
            )
            interpolated = base["vector"] + row.gap * delta
            assert [row[name] for name in BASIC_FEATURES] == pytest.approx(
                interpolated[:5]
            )
            for column in ("district", "disease"):
                feature_index = base[f"{column}_feature"]
                assert row[f"{column}_indicator"] == (
                    interpolated[feature_index] if feature_index else None
                )


class TestEncoding:
    def test_one_hot_encodes_known_categories_and_ignores_unseen(self, spark, table):
        assert collect_column(table.features, "feature", "number") == [
            *("rainfall_mm", "cases"),
            *(f"district_d{i}" for i in range(6)),
            *("disease_Fever", "disease_Pox"),
        ]
        rows = [
            (1, "d1", "Pox", None, 0.1 + 0.2, 7, 0),
            (2, "new", None, None, None, 1e-300, 0),
        ]
        encoder = Encoder.of(table.features, table.numeric)
        vectors = collect_column(
            encoder.encode(make_df(spark, EXAMPLE_SCHEMA, rows)), "features"
        )
        assert vectors[0].toArray().tolist() == [0.1 + 0.2, 7, 0, 1, 0, 0, 0, 0, 0, 1]
        assert vectors[1].toArray().tolist() == [-1e30, 1e-300, *[0] * 8]

    @pytest.mark.parametrize(
        ("base", "neighbour", "indicators"),
        [
            ((3, 9), (2, 9), [0.25, 0.75, 0, 0, 0, 0, 0, 1]),
            ((4, 8), (7, 9), [0, 0, 0.75, 0, 0, 0.25, 0.75, 0.25]),
            ((None, None), (5, None), [0, 0, 0, 0.25, 0, 0, 0, 0]),
        ],
    )
    def test_interpolates_one_hot_indicators(
        self, spark, table, base, neighbour, indicators
    ):
        struct_type = "struct<district_feature: bigint, disease_feature: bigint>"
        endpoints = {"base": base, "neighbour": neighbour}
        df = make_df(
            spark, "rainfall_mm double, cases double, gap double", [(1, 2, 0.25)]
        )
        df = df.withColumns(
            {
                name: struct(*map(lit, endpoints[name])).cast(struct_type)
                for name in endpoints
            }
        )
        vector = Encoder.of(table.features, table.numeric).blend(df).first().features
        assert vector.toArray().tolist() == [1, 2, *indicators]
