"""Small test cases with hand-calculated expected results. All reports are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest

from feverline.ml import evaluation
from feverline.operators import (
    correlation,
    geography,
    indicators,
    risk,
    timelines,
    weather,
)
from feverline.plans.catalog import QUERIES
from feverline.primitives.proximity import neighbourhood_totals
from feverline.schemas import CLIMATE_READINGS
from tests.building import make_df, reports, write_dataset

FORECASTS_SCHEMA = "probability double, outcome int"

# Cleaning keeps the first five rows and imputes the invalid case count with 20 (median of 10 and 30),
# null rainfall with 2.5 and null deaths with 0. Curation corrects Salm to Salem and drops Nowhere.
REPORTS = reports(
    {"cases": "10", "preci": 1.0, "deaths": 2.0},
    {"cases": "30", "preci": 3.0, "mon": 2, "temp": 303.15},
    {"cases": "many", "preci": None, "mon": 7, "deaths": None},
    {
        "cases": "4",
        "preci": 2.0,
        "district": "Salm",
        "disease": "Pox",
        "mon": 2,
        "day": 30,
    },
    {
        "cases": None,
        "preci": 4.0,
        "district": "Nowhere",
        "disease": "Pox",
        "year": 2022,
    },
    {
        "cases": "100",
        "preci": 9.0,
        "district": "Panaji",
        "state_ut": "Goa",
        "year": 2022,
    },
)

# Query name -> the columns to check, followed by all expected rows in ascending order.
EXPECTED = {
    "district_summary": (
        "ranking district total_cases mean_cases max_cases total_deaths avg_temp_c avg_rainfall",
        (1, "Chennai", 60, 20, 30, 2, 28, 2.17),
        (2, "Salm", 4, 4, 4, 0, 27, 2),
        (3, "Nowhere", 0, None, None, 0, 27, 4),
    ),
    "top_districts_by_cases": (
        "ranking district",
        (1, "Chennai"),
        (2, "Salm"),
        (3, "Nowhere"),
    ),
    "disease_breakdown": (
        "disease total_cases mean_cases case_records",
        ("Dengue", 60, 20, 3),
        ("Pox", 4, 4, 1),
    ),
    "seasonal_summary": (
        "season_no season mean_cases total_cases case_records",
        (1, "Winter", 14.67, 44, 3),
        (3, "Monsoon", 20, 20, 1),
    ),
    "season_disease_totals": (
        "season disease total_cases",
        *[("Monsoon", "Dengue", 20), ("Winter", "Dengue", 40), ("Winter", "Pox", 4)],
    ),
    "monthly_totals": (
        "string(month_start) total_cases",
        *[
            ("2021-01-01", 10),
            ("2021-02-01", 34),
            ("2021-07-01", 20),
            ("2022-01-01", 0),
        ],
    ),
    "series_monthly_totals": (
        "district mon total_cases",
        *[
            ("Chennai", 1, 10),
            ("Chennai", 2, 30),
            ("Chennai", 7, 20),
            ("Nowhere", 1, 0),
        ],
    ),
    "profile_raw_reports": ("*", (6, 2, 4, 2, 2021, 2022, 144, 2, 4)),
    "state_overview": (
        "state_ut kept records districts diseases",
        ("Goa", False, 1, 1, 1),
        ("Tamil Nadu", True, 5, 3, 2),
    ),
    "describe_numeric": (
        "measure value_count mean q1 median q3",
        ("cases", 4, 36, 8.5, 20, 47.5),
        ("deaths", 5, 0.4, 0, 0, 0),
        ("lai", 6, 1, 1, 1, 1),
        ("preci", 5, 3.8, 2, 3, 4),
        ("temp", 6, 300.65, 300.15, 300.15, 300.15),
    ),
    "disease_counts": ("ranking disease records", (1, "Dengue", 4), (2, "Pox", 2)),
    "yearly_totals": ("*", (2021, 44), (2022, 100)),
    "top_states_by_cases": (
        "ranking state_ut total_cases",
        (1, "Goa", 100),
        (2, "Tamil Nadu", 44),
    ),
    "climate_ranges": ("*", (300.15, 303.15, 27, 30, 1, 9)),
    "distinct_values": (
        "ranking entry",
        *[(1, "Chennai"), (1, "Dengue"), (2, "Nowhere"), (2, "Pox"), (3, "Salm")],
    ),
    "preview_raw_reports": ("ranking record_id", *[(i, i) for i in range(1, 7)]),
    "preview_clean_reports": (
        "ranking record_id",
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 5),
        (5, 4),
    ),
    "cleaning_audit": (
        "stage_no stage records districts missing_cells unmatched_records",
        (1, "raw", 6, 4, 3, 3),
        (2, "filtered", 5, 3, 3, 2),
        (3, "typed", 5, 3, 4, 2),
        (4, "filled", 5, 3, 1, 2),
        (5, "curated", 4, 2, 0, 1),
    ),
    "unmatched_districts": ("*", ("nowhere", 1, 1, 0), ("salm", 1, 1, 4)),
    "curated_districts": ("*", ("Chennai", 1, 3, 0), ("Salem", 1, 1, 1)),
    "district_incidence_map": (
        "district year total_cases total_deaths cases_per_100k latitude",
        ("Chennai", 2021, 60, 2, 6000, 13),
        ("Salem", 2021, 4, 0, 400, 13),
    ),
    "yearly_risk_ranking": (
        "ranking district ors previous_ors",
        (1, "Chennai", 0.85, None),
        (2, "Salem", 0, None),
    ),
    "class_balance": (
        "*",
        *[("clean", 0, 3, 75, 2 / 3), ("clean", 1, 1, 25, 2)],
        *[("curated", 0, 2, 200 / 3, 0.75), ("curated", 1, 1, 100 / 3, 1.5)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    official_districts = "Chennai", "Salem"
    census = [
        {"district": name, "population": 1000, "area_sq_km": 10}
        for name in official_districts
    ]
    tables = {
        "outbreak_reports": REPORTS,
        "district_census": census,
        "allowed_districts": census,
        "district_spellings": [{"spelling": "Salm", "district": "Salem"}],
    }
    return write_dataset(tmp_path_factory.mktemp("worked"), tables)


def assert_rows_approx_equal(df, *expected: tuple) -> None:
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    columns, *expected_rows = EXPECTED[name]
    assert_rows_approx_equal(
        QUERIES[name](spark, folder).selectExpr(*columns.split()), *expected_rows
    )


def test_missing_value_counts(spark, folder):
    counts_df = QUERIES["missing_values_before_after"](spark, folder).filter(
        "missing_before > 0"
    )
    assert_rows_approx_equal(
        counts_df,
        ("cases", 5, 1, 1, 1, 1),
        ("date", 5, 1, 0, 0, 1),
        ("deaths", 5, 1, 0, 1, 0),
        ("rainfall_mm", 5, 1, 0, 1, 0),
    )


def test_climate_correlation_is_grouped_by_disease_and_season(spark, folder):
    correlations_df = QUERIES["climate_correlation_by_disease"](spark, folder).dropna()
    assert_rows_approx_equal(
        correlations_df,
        ("Dengue", "Winter", "rainfall_mm", 2, 1, 10),
        ("Dengue", "Winter", "temp_celsius", 2, 1, 20 / 3),
    )


def test_correlation_matrix_drops_nulls_pairwise(spark):
    schema = "cases double, deaths double, rainfall_mm double"
    df = make_df(spark, schema, [(1, 1, 9), (2, 3, None), (3, 2, 5)])
    assert_rows_approx_equal(
        correlation.correlation_matrix(df),
        ("deaths", "cases", 3, 0.5),
        ("rainfall_mm", "cases", 2, -1),
        ("rainfall_mm", "deaths", 2, -1),
    )


def test_lagged_correlation_detects_one_month_rainfall_lag(spark):
    monthly_rainfall = (1, 1), (2, 3), (3, 2)
    climate_rows = [
        (mon, " ERODE", datetime(2021, mon, 1), None, mm, None)
        for mon, mm in monthly_rainfall
    ]
    case_rows = [
        ("Erode", "Pox", date(2021, mon + 1, 9), 10 * mm)
        for mon, mm in monthly_rainfall
    ]
    correlations_df = weather.lagged_correlation(
        make_df(
            spark, "district string, disease string, date date, cases double", case_rows
        ),
        make_df(
            spark, ", ".join(map(" ".join, CLIMATE_READINGS.items())), climate_rows
        ),
    )
    assert_rows_approx_equal(
        correlations_df.filter("variable = 'preci'").select(
            "lag_months", "pairs", "correlation"
        ),
        *[(0, 2, -1), (1, 3, 1), (2, 2, -1), (3, 1, None)],
    )


def test_scatter_bins_include_lower_edge_and_widen_constant_axis(spark):
    df = make_df(
        spark, "cases double, rainfall_mm double", [(7, 0), (7, 2), (7, 4), (None, 99)]
    )
    assert_rows_approx_equal(
        correlation.scatter_bins(df, bins=2),
        ("rainfall_mm", 0, 1, 0, 2, 7, 7.5, 1),
        ("rainfall_mm", 1, 1, 2, 4, 7, 7.5, 2),
    )


def test_case_fatality_upper_bound_is_positive_with_zero_deaths(spark):
    counts = [
        ("Flux", 12, 0),
        ("Flux", 3, 9),
        ("Flux", 0, 0),
        ("Pox", 8, 2),
        ("Pox", 4, 4),
    ]
    schema = "disease string, cases double, deaths double, year int, date date"
    df = make_df(spark, schema, [(*row, 2021, date(2021, 1, 1)) for row in counts])
    assert_rows_approx_equal(
        indicators.case_fatality(df, z=2),
        ("Flux", 2021, 12, 0, 0, 0, 0.25),
        ("Pox", 2021, 12, 6, 0.5, 0.25, 0.75),
    )


def test_report_is_late_when_delay_exceeds_28_days(spark):
    rows = [
        ("goa", 2021, date(2021, 1, 1), datetime(2021, 1, day, 23))
        for day in (2, 29, 30)
    ]
    schema = "state_key string, year int, date date, received_at timestamp_ntz"
    df = make_df(spark, schema, rows)
    assert_rows_approx_equal(
        indicators.reporting_delays(df), ("goa", 2021, 3, 28, 28.8, 1 / 3)
    )


def test_overdue_flag_depends_on_district_reporting_frequency(spark):
    report_days = {"daily": (10, 11, 11), "once": (21,), "slow": (1, 11)}
    rows = [
        (name, date(2021, 1, day)) for name in report_days for day in report_days[name]
    ]
    assert_rows_approx_equal(
        indicators.detect_reporting_gaps(
            make_df(spark, "district string, date date", rows)
        ).drop("last_date"),
        ("daily", 1, 10, math.exp(-10), True),
        ("once", None, 0, None, False),
        ("slow", 10, 10, math.exp(-1), False),
    )


class TestEvaluation:
    ROWS = ((0.9, 1), (0.8, 1), (0.7, 1), (0.5, 0), (0.5, 1), (0.1, 0), (0.05, 1))

    def test_roc_curve_drops_intermediate_point_between_equal_steps(self, spark):
        assert_rows_approx_equal(
            evaluation.roc_curve(make_df(spark, FORECASTS_SCHEMA, self.ROWS)),
            *[(0, None, 0, 0), (1, 0.9, 0, 0.2), (2, 0.7, 0, 0.6)],
            *[(3, 0.5, 0.5, 0.8), (4, 0.1, 1, 0.8), (5, 0.05, 1, 1)],
        )

    def test_precision_recall_curve(self, spark):
        assert_rows_approx_equal(
            evaluation.pr_curve(make_df(spark, FORECASTS_SCHEMA, self.ROWS)),
            *[(0, None, 1, 0), (1, 0.9, 1, 0.2), (2, 0.8, 1, 0.4), (3, 0.7, 1, 0.6)],
            *[(4, 0.5, 4 / 5, 0.8), (5, 0.1, 4 / 6, 0.8), (6, 0.05, 5 / 7, 1)],
        )

    def test_curves_without_positive_labels(self, spark):
        negatives_df = make_df(spark, FORECASTS_SCHEMA, [(0.3, 0)])
        assert_rows_approx_equal(
            evaluation.roc_curve(negatives_df), (0, None, 0, None), (1, 0.3, 1, None)
        )
        assert_rows_approx_equal(
            evaluation.pr_curve(negatives_df), (0, None, 1, 0), (1, 0.3, 0, 1)
        )

    def test_classification_report(self, spark):
        assert_rows_approx_equal(
            evaluation.classification_report(
                make_df(spark, FORECASTS_SCHEMA, [*self.ROWS, (0.2, 0)])
            ),
            ("Normal", 1 / 2, 1 / 3, 2 / 5, 3),
            ("Surge", 2 / 3, 4 / 5, 8 / 11, 5),
            ("macro avg", 7 / 12, 17 / 30, 31 / 55, 8),
            ("weighted avg", 29 / 48, 5 / 8, 133 / 220, 8),
        )


def test_decomposition_treats_annual_peak_as_seasonal_given_24_months(spark):
    peak_rows = [
        (name, date(year, 1, 9), 12)
        for name in ("long", "short")
        for year in (2020, 2021)
    ]
    end_rows = [("long", date(2021, 12, 1), None), ("short", date(2021, 11, 1), 0)]
    df = make_df(
        spark, "district string, date date, cases double", peak_rows + end_rows
    )
    rows = [row[2:] for row in sorted(timelines.decompose_seasons(df).collect())]
    assert rows[:2] == [(12, None, 11, None), (0, None, -1, None)]
    assert rows[6:18] == [*[(0, 1, -1, 0)] * 6, (12, 1, 11, 0), *[(0, 1, -1, 0)] * 5]
    assert len(rows) == 24 + 23 and {row[2:] for row in rows[24:]} == {(None, None)}


def test_backtest_assigns_average_rank_to_ties(spark):
    case_rows = [
        ("a", 2020, 1),
        ("b", 2020, 2),
        ("c", 2020, 3),
        ("c", 2021, 8),
        ("new", 2021, 5),
    ]
    schema = "district string, year int," + ",".join(
        f"{f.source} double" for f in risk.FACTORS
    )
    df = make_df(spark, schema, [(*row, 1, 1, 1) for row in case_rows])
    assert_rows_approx_equal(
        risk.backtest_scores(df), (2020, 3, math.sqrt(3) / 2, 8, 8, 1)
    )


def test_neighbouring_high_risk_districts_form_zone(spark):
    districts = [
        ("b", 0, 179.9, 1),
        ("a", 0, -179.9, 1),
        *[(f"far{i}", i, 0, 0) for i in range(3)],
    ]
    df = make_df(
        spark,
        "district string, latitude double, longitude double, ors double",
        districts,
    )
    assert_rows_approx_equal(
        geography.risk_zones(df, df).drop("latitude", "longitude", "ors"),
        *[(name, 2, 2, "a") for name in "ab"],
        *[(f"far{i}", 1, -math.sqrt(2 / 3), None) for i in range(3)],
    )


def test_neighbourhood_totals_match_brute_force(crowded):
    def is_within_radius(point: tuple, other: tuple) -> bool:
        lat1, lon1, lat2, lon2 = map(math.radians, (*point[1:], *other[1:]))
        sin_half_dlat = math.sin((lat1 - lat2) / 2)
        sin_half_dlon = math.sin((lon1 - lon2) / 2)
        haversine = (
            sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
        )
        return 2 * 6371 * math.asin(math.sqrt(haversine)) <= 50

    rng = random.Random(0)
    sites = [(rng.gauss(11, 0.4), rng.gauss(78, 0.4)) for _ in range(300)]
    points = [(i, *site) for i, site in enumerate(sites + sites[:1] * 100)]
    df = make_df(crowded, "id double, latitude double, longitude double", points)
    neighbours = {
        point[0]: [other[0] for other in points if is_within_radius(point, other)]
        for point in points
    }
    assert_rows_approx_equal(
        neighbourhood_totals(df, "id", 50, sites_per_cell=8).select(
            "id", "neighbours", "total"
        ),
        *[
            (i, len(neighbour_ids), sum(neighbour_ids))
            for i, neighbour_ids in neighbours.items()
        ],
    )
