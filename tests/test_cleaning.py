"""Tests for cleaning, name standardisation and corrections using small, hand-computed examples."""

from __future__ import annotations

from datetime import datetime

import pytest

from feverline import schemas
from feverline.errors import SchemaError
from feverline.operators import (
    census,
    cleaning,
    corrections,
    districts,
    quality,
    risk,
    surges,
)
from feverline.sources import lookups
from feverline.sources.scratch import checkpoint
from tests.building import (
    make_arrow_table,
    collect_column,
    make_df,
    make_raw_df,
    reports,
)

# The reports are synthetic but use real district names so they match the built-in lookup tables.
FIELDS = "state_ut district disease cases deaths day mon year preci lai temp".split()
WORKED_EXAMPLE = [
    ("Tamil Nadu", "Chennai", "Dengue", "10", None, 31, 1, 2021, 1, 1, 300.15),
    ("TAMIL NADU", "Chennai", "Dengue", "unknown", 1, 10, 2, 2021, 2, 2, 301.15),
    ("Tamil Nadu", "Chennai", "Dengue", "30", 0, 10, 2, 2021, None, 3, 302.15),
    ("Tamil Nadu", "Chennai", "Dengue", "20", 0, 15, 12, 2021, 4, None, 303.15),
    ("Tamil Nadu", "Chennai", "Dengue", "100", 2, 5, 1, 2022, 5, 5, None),
    ("Tamil Nadu", "Sivaganga", "Cholera", "8", 0, 30, 2, 2021, 0.5, 1, 298.15),
    ("Tamil Nadu", "Pudukottai", "Malaria", "21", 0, 1, 7, 2021, 3, 2, 300.15),
    ("Kerala", "Kollam", "Dengue", "999", 9, 1, 7, 2021, 99, 9, 310.15),
    (None, "Salem", "Dengue", "5", 0, 1, 7, 2021, 1, 1, 300.15),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, *[dict(zip(FIELDS, row)) for row in WORKED_EXAMPLE])


@pytest.fixture(scope="module")
def clean(spark, raw):
    return checkpoint(cleaning.clean_reports(raw, lookups.read_census(spark)))


@pytest.fixture(scope="module")
def built_in(spark):
    readers = (
        lookups.read_census,
        lookups.read_spellings,
        lookups.read_allowed_districts,
    )
    return [read(spark) for read in readers]


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "record_id": [1, 2, 3, 4, 5, 6, 7],
        "cases": [10, 25, 30, 20, 100, 8, 21],
        "deaths": [0, 1, 0, 0, 2, 0, 0],
        "rainfall_mm": [1, 2, 2.5, 4, 5, 0.5, 3],
        "leaf_area_index": [1, 2, 3, 2, 5, 1, 2],
        "temp_celsius": [27, 28, 29, 30, 27.5, 25, 27],
        "population": [*[7088000] * 5, 1339101, 2251744],
        "density_per_sqkm": [*[16638.5] * 5, 319.67, 453.49],
        "cases_per_100k": [0.1411, 0.3527, 0.4233, 0.2822, 1.4108, 0.5974, 0.9326],
        "quarter": [1, 1, 1, 4, 1, 1, 3],
        "cases_4wk_avg": [10, 17.5, 21.67, 21.25, 43.75, 8, 21],
    }.items(),
)
def test_cleaned_columns_match_worked_example(clean, name, expected):
    assert collect_column(clean, name) == expected


def test_surge_labels_match_worked_example(clean):
    labelled_df = checkpoint(surges.label_surges(clean))
    assert collect_column(labelled_df, "record_id") == [1, 2, 3, 4, 5, 7]
    assert collect_column(labelled_df, "actual_future_cases") == [55, 0, 0, 100, 0, 0]
    assert collect_column(labelled_df, "surge_threshold")[0] == pytest.approx(
        54.993, abs=1e-3
    )
    assert collect_column(labelled_df, "surge") == [1, 0, 0, 1, 0, 0]
    assert str(collect_column(labelled_df, "future_date")[0]) == "2021-02-28"


def test_risk_ranking_matches_worked_example(clean):
    assert risk.top_risk_districts(clean).collect() == [
        ("Chennai", 0.99, "High", 1),
        ("Pudukottai", 0.5518, "Medium", 2),
        ("Sivaganga", 0.0, None, 3),
    ]


def test_district_names_are_standardised_after_census_join(raw, built_in):
    row = cleaning.curate(raw, *built_in).filter("record_id = 7").first()
    assert (row.district, row.population, row.area_sq_km) == (
        "Pudukkottai",
        2251744,
        None,
    )


def test_state_filter_uses_case_insensitive_regex(raw):
    assert collect_column(cleaning.filter_state(raw, "^ker|goa"), "record_id") == [8]


def test_parse_reports_error_lists_missing_columns(raw):
    with pytest.raises(SchemaError, match="cases, temp"):
        cleaning.parse_reports(raw.drop("temp", "cases"))


def test_parse_reports_accepts_capitalised_names_and_keeps_extra_columns(raw):
    renamed_df = raw.withColumnsRenamed(
        {"cases": "Cases", "lai": "LAI", "disease": "Disease"}
    )
    parsed_df = cleaning.parse_reports(renamed_df)
    assert {"cases", "leaf_area_index", "disease", "received_at"} <= set(
        parsed_df.columns
    )


def test_cases_are_not_imputed_without_series_key_or_numeric_values(spark):
    overrides = [
        {"district": None},
        {"district": None, "cases": None},
        {"disease": "New", "cases": "?"},
    ]
    imputed_df = cleaning.impute_counts(
        cleaning.parse_reports(make_raw_df(spark, *overrides))
    )
    assert collect_column(imputed_df, "cases") == [10, None, None]
    assert collect_column(cleaning.add_rolling_mean(imputed_df), "cases_4wk_avg") == [
        None,
        None,
        None,
    ]


def test_medians_and_rolling_means_are_computed_per_state(spark, built_in):
    goa_report = {"state_ut": " GOA", "cases": "50", "preci": None}
    raw_df = make_raw_df(
        spark,
        {},
        {"cases": None, "preci": None},
        goa_report,
        {**goa_report, "state_ut": "goa"},
    )
    cleaned_df = cleaning.clean_by_state(raw_df, built_in[0]).orderBy("record_id")
    assert cleaned_df.select(
        "state_key", "cases", "rainfall_mm", "cases_4wk_avg"
    ).collect() == [
        *[("tamil nadu", 10, 1, 10)] * 2,
        *[("goa", 50, None, 50)] * 2,
    ]


def test_census_lookup_has_one_valid_row_per_join_key(spark):
    rows = [("ALDER", 0, 5), ("Alder ", 10, 4), ("alder", 99, 1), ("Birch", 7, 0)]
    census_df = make_df(
        spark, "district string, population bigint, area_sq_km bigint", rows
    )
    assert census.census_density(census_df).collect() == [
        ("alder", "Alder ", 10, 4, 2.5)
    ]


def test_each_quality_issue_is_reported_once(spark, built_in):
    invalid_report = {
        "district": "Nowhere",
        "cases": "few",
        "day": 32,
        "lai": float("nan"),
        "disease": None,
    }
    raw_df = make_raw_df(
        spark, {}, {}, invalid_report, {**invalid_report, "lai": None}, {"cases": None}
    )
    common_issues = [
        "bad_cases",
        "bad_date",
        "district_not_allowed",
        "missing_climate",
        "missing_key",
        "no_census",
    ]
    assert sorted(quality.find_quality_issues(raw_df, *built_in).collect()) == [
        (2, "repeated"),
        *[(3, issue) for issue in common_issues],
        *[(4, issue) for issue in [*common_issues, "repeated"]],
        (5, "missing_cases"),
    ]


def test_suggests_closest_name_within_edit_distance_one(spark):
    expected = {
        " ALDER": ("Alder", 0, 1),
        "Older": ("Alder", 1, 2),
        "Aalder": ("Alder", 1, 1),
        "Wilow": ("Willow", 1, 1),
        "Adler": (None, None, 0),
        "": ("Y", 1, 1),
    }
    raw_df = make_raw_df(
        spark, *[{"district": name} for name in [*expected, "Alder", "Eldr", None]]
    )
    spellings_df = make_df(
        spark, "spelling string, district string", [("Eldr", "Elder")]
    )
    allowed_df = make_df(
        spark, "district string", zip(["Alder", "Alder", "Elder", "Willow", "Y"])
    )
    suggestions = districts.suggest_spellings(
        raw_df, spellings_df, allowed_df
    ).collect()
    assert {row.spelling: row[2:] for row in suggestions} == expected


def test_stale_upsert_in_later_batch_does_not_restore_deleted_report(spark):
    def make_batch(*changes):
        rows = [
            {**reports({})[0], "record_id": record_id, "correction_id": correction_id}
            | {"corrected_at": datetime(2024, 1, day), "change_type": change_type}
            for record_id, correction_id, day, change_type in changes
        ]
        return spark.createDataFrame(make_arrow_table(rows, schemas.CORRECTIONS))

    versions_df = corrections.to_base_versions(make_raw_df(spark, {}, {}, {}))
    deletes_df = make_batch(
        (1, 10, 5, "delete"), (2, 11, 5, "delete"), (9, 12, 5, "delete")
    )
    upserts_df = make_batch(
        (1, 13, 4, "upsert"), (2, 14, 5, "upsert"), (4, 15, 1, "upsert")
    )
    for batch_df in (deletes_df, upserts_df, deletes_df):
        latest_df = corrections.get_latest_versions(versions_df, batch_df)
        versions_df = checkpoint(
            latest_df.unionByName(versions_df.join(latest_df, "record_id", "anti"))
        )
    active_df = corrections.get_active_reports(versions_df).select(
        "record_id", "correction_id"
    )
    assert sorted(active_df.collect()) == [(2, 14), (3, None), (4, 15)]
