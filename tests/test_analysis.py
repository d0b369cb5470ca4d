"""Boundary tests for the risk, correlation, surge, timeline and weather operators."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from feverline.operators import correlation, profiling, risk, surges, timelines, weather
from feverline.operators.cleaning import parse_reports
from tests.building import collect_column, make_df, make_raw_df


def series(spark, cases_by_day, district="Alder"):
    """Build one report series from (day offset, cases) pairs, where day 0 is Monday 2021-01-04."""
    rows = [
        (i, district, "Pox", date(2021, 1, 4) + timedelta(day), cases)
        for i, (day, cases) in enumerate(cases_by_day, 1)
    ]
    return make_df(
        spark,
        "record_id bigint, district string, disease string, date date, cases double",
        rows,
    )


def test_risk_levels_and_alert_bands_have_inclusive_upper_bounds(spark):
    scores_df = make_df(
        spark, "ors double", zip([None, 0, 0.33, 0.3301, 0.4, 0.6, 0.61, 0.66, 1])
    )
    bands_df = scores_df.orderBy("ors").select(
        risk.risk_level("ors"),
        risk.risk_level("ors", include_lowest=True),
        risk.alert_band("ors"),
    )
    levels, levels_with_lowest, alerts = zip(*bands_df.collect())
    assert levels == (None, None, "Low", *["Medium"] * 5, "High")
    assert levels_with_lowest[:3] == (None, "Low", "Low")
    assert alerts == (*["Low"] * 5, "Medium", *["High"] * 3)


def test_constant_factor_scales_to_zero_and_null_factor_gives_null_score(spark):
    factors = [
        risk.RiskFactor("x", "mean_x", "scaled_x", 0.5),
        risk.RiskFactor("y", "mean_y", "scaled_y", 0.5),
    ]
    rows = [("a", 1, 0.3), ("b", 3, 0.1 + 0.2), ("c", None, 0.3), (None, 100, 100)]
    scores_df = risk.compute_risk_scores(
        make_df(spark, "district string, x double, y double", rows), factors=factors
    )
    assert collect_column(scores_df, "ors", "district") == [0, 0.5, None]


@pytest.mark.parametrize(
    ("xs", "cases", "expected"),
    [
        ([1, 2, 3, 4, 5, None], [2, 1, 4, 3, 5, 9], (5, 0.8, 0.1041, False)),
        ([1, 2, 3], [6, 4, 2], (3, -1.0, 0.0, True)),
        ([1, 2], [3, 5], (2, 1.0, 1.0, False)),
        ([0.1, 0.1, 0.1, 7], [1, 2, 3, None], (3, None, None, False)),
    ],
)
def test_correlation_coefficient_and_significance(spark, xs, cases, expected):
    reports_df = make_df(spark, "rainfall_mm double, cases double", zip(xs, cases))
    assert correlation.climate_correlation(reports_df).collect() == [
        ("rainfall_mm", *expected)
    ]


def test_p_values_match_closed_forms_for_small_and_large_samples(spark):
    rows = [(3, 0.5), (4, 0.5), (10**12, 1.96e-6)]
    p_values_df = make_df(spark, "n bigint, r double", rows).withColumn(
        "p", correlation.pearson_p_value("r", "n")
    )
    assert collect_column(p_values_df, "p", "n") == pytest.approx(
        [2 / 3, 0.5, math.erfc(1.96 / 2**0.5)], abs=5e-5
    )


def test_trend_range_includes_rows_with_null_cases(spark):
    rows = zip([1, 2, 3, 4, 5, 100], [2, 1, 4, 3, 5, None])
    points_df = correlation.trend_points(
        make_df(spark, "temp_celsius double, cases double", rows)
    )
    assert collect_column(points_df, "fitted_cases", "point") == pytest.approx(
        [0.6 + 0.8 * x for x in range(1, 101)]
    )


def test_detect_surges_returns_only_outliers(spark):
    reports_df = (
        series(spark, [*[(0, 1)] * 9, (0, 100)])
        .union(series(spark, [(0, 500)], "Alone"))
        .union(series(spark, [(0, 0.7)] * 9, "Constant"))
    )
    assert surges.detect_surges(reports_df).select("district", "cases").collect() == [
        ("Alder", 100)
    ]


def test_total_equal_to_threshold_is_not_a_surge(spark):
    labelled_df = surges.label_surges(
        series(spark, [(0, 5), (31, 1), (32, 3)]).repartition(3)
    )
    row = labelled_df.filter("record_id = 1").first()
    assert (row.actual_future_cases, row.surge_threshold, row.surge) == (4, 4, 0)


def test_lookahead_window_is_inclusive_and_incomplete_windows_are_unlabelled(spark):
    labelled_df = surges.label_weeks_ahead(
        series(spark, [(0, 1), (13, 2), (14, 40), (28, 80), (29, 16)])
    )
    assert collect_column(labelled_df, "future_cases") == [120, 96, 96, 0, 0]
    assert collect_column(labelled_df, "surge") == [1, None, None, None, None]


def test_latest_baseline_applies_to_later_years(spark):
    schema = "record_id bigint, district string, disease string, cases double, received_at timestamp_ntz"

    def make_reports_df(*cases_by_year):
        rows = [
            (i, "Alder", None, n, datetime(year, 6, 1))
            for i, (year, n) in enumerate(cases_by_year)
        ]
        return make_df(spark, schema, rows)

    baselines_df = surges.yearly_baselines(
        make_reports_df((2018, 10), (2020, 12), (2020, 14))
    )
    incoming_df = make_reports_df((2019, 99), (2020, 99), (2021, 16), (2030, 17))
    assert surges.filter_above_baseline(incoming_df, baselines_df).collect() == [
        (3, "Alder", None, 17, 3, 16)
    ]


def test_gap_over_four_weeks_starts_new_wave(spark):
    waves_df = timelines.detect_outbreak_waves(
        series(spark, [(0, 7), (0, 2), (28, 7), (57, None)])
    )
    metrics_df = waves_df.orderBy("start_date").select(
        "reports", "total_cases", "peak_cases", "peak_date"
    )
    assert metrics_df.collect() == [(3, 16, 7, date(2021, 1, 4)), (1, 0, None, None)]


def test_weeks_without_reports_are_zero_filled(spark):
    weekly_df = timelines.weekly_series(series(spark, [(0, 4), (6, 8), (34, 20)]))
    assert collect_column(weekly_df, "reports", "week_start") == [2, 0, 0, 0, 1]
    assert collect_column(weekly_df, "four_week_avg", "week_start") == [12, 6, 4, 3, 5]


def test_as_of_join_matches_readings_from_same_day_to_four_weeks_old(spark):
    days = [date(2021, 1, 1) + timedelta(offset) for offset in range(-1, 31)]
    raw_df = make_raw_df(
        spark, *[{"year": d.year, "mon": d.month, "day": d.day} for d in days]
    )
    readings_df = make_df(
        spark,
        "reading_id bigint, district string, observed_at timestamp_ntz, temp double, preci double,"
        "humidity double",
        [
            (i, "CHENNAI", datetime(2021, 1, 1, hour), 300, 1, 50)
            for i, hour in [(9, 5), (1, 23), (2, 23)]
        ],
    )
    aligned_df = weather.align_readings(parse_reports(raw_df), readings_df)
    assert collect_column(aligned_df, "reading_id") == [None, *[2] * 29, None, None]
    assert collect_column(aligned_df, "age_days") == [None, *range(29), None, None]


def test_constant_temperature_histogram_spans_one_degree(spark):
    bins = (
        profiling.Profile(make_raw_df(spark, {}, {}))
        .temperature_histogram(bins=2)
        .collect()
    )
    assert bins == [(0, 26.5, 27.0, 0), (1, 27.0, 27.5, 2)]
