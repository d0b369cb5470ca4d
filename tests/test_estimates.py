"""Tests for the error bounds of approximate queries and the convergence of district clustering."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from feverline.ml import evaluation
from feverline.operators import geography, profiling
from feverline.operators.cleaning import parse_reports
from feverline.plans import analysis, forecasts, profiles
from tests.building import make_raw_df
from tests.comparing import get_expected_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_rows(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return {key: group for key, group in groups.items() if None not in key}


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    reports = get_expected_rows("steps/parsed_reports", data_dir)
    estimates = profiles.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(estimates) == 15
    for measure, percentile, count, estimate in estimates:
        values = [row[measure] for row in reports if row[measure] is not None]
        assert count == len(values) and (estimate is None) == (not values)
        assert (
            sum(v < estimate for v in values) <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(v <= estimate for v in values) >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    groups = group_rows(
        get_expected_rows("steps/parsed_reports", data_dir), "state_ut", "year"
    )
    estimates = profiles.approx_coverage_counts(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for state, year, num_records, num_districts, num_series in estimates:
        rows = groups[state, year]
        exact_counts = len(group_rows(rows, "district")), len(
            group_rows(rows, "district", "disease")
        )
        assert num_records == len(rows) and (
            num_districts,
            num_series,
        ) == pytest.approx(exact_counts, rel=0.05)


def test_approx_coverage_handles_high_district_cardinality(spark):
    raw_df = spark.range(600_000).selectExpr(
        "'Tamilia' AS state_ut",
        "2020 AS year",
        "string(id div 3) AS district",
        "string(id % 2) AS disease",
    )
    assert profiling.approximate_coverage(raw_df).first()[3:] == pytest.approx(
        (200_000, 400_000), rel=0.03
    )


def test_approx_auc_is_within_absolute_error_bound(spark, data_dir):
    groups = group_rows(
        get_expected_rows("steps/judged_forecasts", data_dir), "forecaster", "disease"
    )
    estimates = forecasts.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for forecaster, disease, positives, negatives, auc in estimates:
        negative_scores, positive_scores = (
            np.array(
                [
                    r["probability"]
                    for r in groups[forecaster, disease]
                    if r["outcome"] == outcome
                ]
            )
            for outcome in (0, 1)
        )
        assert (positives, negatives) == (len(positive_scores), len(negative_scores))
        if positives and negatives:
            exact_auc = (
                np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
            ) / 2
            assert auc == pytest.approx(exact_auc, abs=0.005)
        else:
            assert auc is None


def test_approx_auc_handles_large_group_with_narrow_score_range(spark):
    forecasts_df = spark.range(0, 100_000, 1, 16).selectExpr(
        "'one' AS forecaster",
        "int(id % 7 = 0) AS outcome",
        "0.3 + 1e-10 * (sin(id) + int(id % 7 = 0)) AS probability",
    )
    estimate = evaluation.approximate_roc_auc(forecasts_df, ["forecaster"]).first().auc
    assert estimate == pytest.approx(
        evaluation.roc_auc(forecasts_df).first().auc, abs=0.0035
    )


def assert_converged(districts, num_clusters: int) -> None:
    clusters = group_rows([row.asDict() for row in districts], "cluster")
    assert len(clusters) == min(
        num_clusters, len({(row.latitude, row.longitude) for row in districts})
    )
    centroids = {(row.centre_latitude, row.centre_longitude) for row in districts}
    for (name,), rows in clusters.items():
        assert name == min(row["district_key"] for row in rows)
        points = [(row["latitude"], row["longitude"]) for row in rows]
        centroid = rows[0]["centre_latitude"], rows[0]["centre_longitude"]
        assert centroid == pytest.approx(tuple(np.mean(points, axis=0)))
        for point in points:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, c) for c in centroids) + 0.01
            )


def test_clustering_converges_and_is_deterministic(spark, crowded, data_dir):
    districts = sorted(analysis.district_geo_clusters(spark, data_dir).collect())
    assert_converged(districts, 8)
    rerun_districts = sorted(
        analysis.district_geo_clusters(crowded, data_dir).collect()
    )
    assert [row.cluster for row in rerun_districts] == [
        row.cluster for row in districts
    ]

    reports = get_expected_rows("steps/parsed_reports", data_dir)
    reports_by_district = group_rows(
        [r for r in reports if None not in (r["latitude"], r["longitude"])],
        "district_key",
    )
    assert len(districts) == len(reports_by_district)
    for district in districts:
        rows = reports_by_district[(district.district_key,)]
        assert district.latitude == pytest.approx(
            np.median([row["latitude"] for row in rows])
        )
        assert district.total_cases == sum(row["cases"] or 0 for row in rows)


@pytest.mark.parametrize("locations", [1, 3, 9])
def test_no_cluster_is_empty_when_most_districts_share_a_location(spark, locations):
    overrides = [
        {"district": f"d{i}", "latitude": min(i, locations - 1) * 1e-4}
        for i in range(200)
    ]
    assert_converged(
        geography.cluster_districts(
            parse_reports(make_raw_df(spark, *overrides))
        ).collect(),
        8,
    )
