"""Edge case tests for column expressions."""

from __future__ import annotations

import math
import random
import statistics
import sys
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col

from feverline.functions import aggregates, dates, numbers, text, units
from tests.building import collect_column, make_df


def evaluate(spark, function, types: str, inputs) -> list:
    """Evaluate a column function on each input, given as a single value or a tuple of arguments."""
    column_types = types.split()
    column_names = [f"arg{i}" for i in range(len(column_types))]
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(inputs)]
    df = make_df(
        spark,
        ",".join(["i int", *map(" ".join, zip(column_names, column_types))]),
        rows,
    )
    return collect_column(
        df.withColumn("result", function(*column_names)), "result", "i"
    )


def assert_outputs(spark, function, types: str, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, function, types, expected))) == expected


def test_parse_number_accepts_decimals(spark):
    cases = {
        " 12 ": 12,
        "\t012": 12,
        "-3": -3,
        "7.0": 7,
        "7.": 7,
        ".5": 0.5,
        "+1e3": 1000,
    }
    assert_outputs(spark, numbers.parse_number, "string", cases | {"9" * 20: 1e20})


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid = [
        "12d",
        "7f",
        "1,200",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "0x1F",
        "",
        ".",
        "1\n",
        None,
    ]
    assert_outputs(
        spark,
        numbers.parse_number,
        "string",
        dict.fromkeys([*invalid, "\N{FULLWIDTH DIGIT TWO}"]),
    )


def test_whole_number_rejects_fractions_and_int32_overflow(spark):
    cases = {
        "7.0": 7,
        "1e3": 1000,
        "7.5": None,
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    assert_outputs(
        spark,
        lambda column: numbers.whole_number(numbers.parse_number(column)),
        "string",
        cases,
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, "double", values) == [
        1.5,
        -1e308,
        *[None] * 4,
    ]


def test_round_half_even_matches_numpy_on_ties(spark):
    values = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    rounded = evaluate(spark, lambda x: numbers.round_half_even(x, 2), "double", values)
    assert rounded == np.round(values, 2).tolist()


def test_seeded_samples_are_uniform_and_independent(spark):
    samples_df = spark.range(20_000).select(
        numbers.seeded_uniform(42, "one", "id"),
        numbers.seeded_uniform(42, "other", "id"),
    )
    sample_a, sample_b = np.array(samples_df.collect()).T
    assert 0 <= sample_a.min() and sample_a.max() < 1
    assert np.histogram(sample_a, bins=10, range=(0, 1))[0] == pytest.approx(
        [2000] * 10, rel=0.08
    )
    assert abs(np.corrcoef(sample_a, sample_b)[0, 1]) < 0.03


def test_name_key_trims_and_lowercases_but_keeps_accents(spark):
    cases = {
        "\tCHENNAI": "chennai",
        "\xa0The Élan \n": "the élan",
        " ": "",
        "": "",
        None: None,
    }
    assert_outputs(spark, text.name_key, "string", cases)


def test_white_space_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()} - set(
        separators
    )
    assert set(text.WHITE_SPACE) == whitespace


def test_null_tokens_must_match_exactly(spark):
    assert_outputs(
        spark,
        text.null_if_token,
        "string",
        {"NA": None, "": None, "na": "na", " NA": " NA"},
    )


def test_quoting_follows_rfc_4180(spark):
    valid = [
        "",
        "a,b",
        '"a,b",c',
        '"say ""hi""",',
        '"' + 'x""' * 50_000 + '"',
        "," * 50_000,
    ]
    invalid = ['"open', 'a"b', '"a"b', ' "a"', '"a""', '"' + 'x""' * 50_000]
    assert_outputs(
        spark,
        text.is_well_quoted,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab", \\é'), min_size=1, max_size=6), min_size=10, max_size=30
    )
)
def test_csv_fields_round_trips_quoted_values(spark, records):
    def encode_field(field: str) -> str:
        needs_quotes = '"' in field or "," in field or len(field) % 2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines = [",".join(map(encode_field, record)) for record in records]
    assert evaluate(spark, text.csv_fields, "string", lines) == records


def test_date_from_parts_accepts_only_valid_dates_in_range(spark):
    valid = [(2020, 2, 29), (1678, 1, 1), (2261, 12, 31)]
    invalid = [
        (2021, 2, 29),
        (2021, 4, 31),
        (2021, 1, 0),
        (2021, 13, 1),
        (1677, 12, 31),
    ]
    invalid += [(2262, 1, 1), (2021, None, 1), (None, 1, 1), (2021, 1, -(2**31))]
    expected = {parts: date(*parts) for parts in valid} | dict.fromkeys(invalid)
    assert_outputs(spark, dates.date_from_parts, "int int int", expected)


def test_months_map_to_seasons_and_quarters(spark):
    seasons = (
        ["Winter"] * 2
        + ["Summer"] * 3
        + ["Monsoon"] * 4
        + ["Post-Monsoon"] * 2
        + ["Winter"]
    )
    assert evaluate(spark, dates.season_of_month, "int", range(14)) == [
        None,
        *seasons,
        None,
    ]
    months = [*range(-5, 15), -(2**31), 2**31 - 1]
    assert_outputs(
        spark,
        dates.quarter_of_month,
        "int",
        {month: (month - 1) // 3 + 1 for month in months},
    )


def test_rate_is_null_for_zero_population(spark):
    assert_outputs(
        spark,
        units.per_100k,
        "double double",
        {(5.0, 200_000.0): 2.5, (5.0, 0.0): None},
    )


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    constant_df = make_df(spark, "x double", [(0.1,)] * 7).repartition(3)
    moments = aggregates.compute_moments("x")
    agg_exprs = (
        aggregates.mean("x"),
        aggregates.mean_from_moments(moments),
        aggregates.stddev_from_moments(moments),
    )
    assert tuple(constant_df.agg(*agg_exprs).first()) == (0.1, 0.1, 0.0)


@pytest.mark.parametrize("offset", [0.0, 1e10])
def test_merged_moments_match_exact_arithmetic(spark, offset):
    rng = random.Random(1)
    rows = [(0, None), *[(part, offset + rng.randint(0, 50)) for part in (1, 2, 3) * 5]]
    grouped = make_df(spark, "part int, x double", rows).groupBy("part")
    cumulative_moments = aggregates.merge_moments("summary", Window.orderBy("part"))
    merged_df = grouped.agg(
        aggregates.compute_moments("x").alias("summary")
    ).withColumn("summary", cumulative_moments)
    stddevs = collect_column(
        merged_df.withColumn("s", aggregates.stddev_from_moments("summary")),
        "s",
        "part",
    )
    expected = [
        statistics.stdev(x for p, x in rows[1:] if p <= last_part)
        for last_part in (1, 2, 3)
    ]
    assert stddevs[0] is None and stddevs[1:] == pytest.approx(expected, rel=1e-6)


def test_total_of_all_null_column_is_zero(spark):
    assert (
        make_df(spark, "x double", [(None,)]).agg(aggregates.total(col("x"))).first()[0]
        == 0
    )
