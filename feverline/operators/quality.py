"""Data quality checks and audits of imputed, dropped and duplicate data, per report and stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from feverline.functions.dates import date_from_parts
from feverline.functions.numbers import count_null_columns, parse_number
from feverline.operators import cleaning
from feverline.operators.census import mark_in_census
from feverline.operators.districts import (
    filter_official_districts,
    find_unmatched_spellings,
)
from feverline.primitives.joins import lookup_join
from feverline.schemas import REPORT_FIELDS, SERIES_KEYS
from feverline.sources.scratch import checkpoint

_TYPED_COLUMNS = (
    *(cleaning.COLUMN_RENAMES.get(name, name) for name in REPORT_FIELDS),
    "temp_celsius",
    "date",
)


def find_quality_issues(
    raw: DataFrame, census: DataFrame, spellings: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Return one row per report and `problem`. Reports that pass every check are omitted."""
    reports = cleaning.nullify_non_finite(raw)
    return (
        _find_value_issues(reports)
        .union(_find_district_issues(reports, census, spellings, allowlist))
        .union(find_duplicate_reports(reports).select("record_id", lit("repeated")))
    )


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that duplicate an earlier one in every field, treating nulls as equal.

    Partial aggregation collapses duplicates before the shuffle, and the join key is `record_id`,
    so heavily duplicated reports do not cause skew.
    """
    first_occurrences = reports.groupBy(*REPORT_FIELDS).agg(
        F.min("record_id").alias("record_id")
    )
    return reports.join(first_occurrences.select("record_id"), "record_id", "left_anti")


def _find_value_issues(reports: DataFrame) -> DataFrame:
    checks = {
        "missing_key": count_null_columns(["state_ut", "district", "disease"]) > 0,
        "missing_cases": col("cases").isNull(),
        "bad_cases": col("cases").isNotNull() & parse_number("cases").isNull(),
        "bad_date": date_from_parts("year", "mon", "day").isNull(),
        "missing_climate": count_null_columns(["preci", "lai", "temp"]) > 0,
    }
    issues = array(*[when(condition, issue) for issue, condition in checks.items()])
    return reports.select("record_id", explode(issues).alias("problem")).dropna()


def _find_district_issues(
    reports: DataFrame, census: DataFrame, spellings: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Validate each distinct district name once, then join the issues back to the reports."""
    districts = checkpoint(reports.select("district").dropna().distinct())
    not_in_census = mark_in_census(districts, census).filter("NOT in_census")
    not_in_allowlist = find_unmatched_spellings(districts, spellings, allowlist)
    issues = not_in_census.select("district", lit("no_census").alias("problem")).union(
        not_in_allowlist.select("spelling", lit("district_not_allowed"))
    )
    return lookup_join(reports, issues, ["district"], "inner").select(
        "record_id", "problem"
    )


def audit_cleaning(
    raw: DataFrame,
    census: DataFrame,
    spellings: DataFrame,
    allowlist: DataFrame,
    state_filter: str = cleaning.DEFAULT_STATE_FILTER,
) -> DataFrame:
    """Count rows, districts, null measures and census lookup misses at all five cleaning stages.

    Unparseable `cases` values count as missing only after type conversion. Census misses are based
    on the uncorrected district name, since that is the name used for the census lookup.
    """
    flagged = raw.withColumn("kept", cleaning.state_matches(state_filter))
    series = checkpoint(
        mark_in_census(_count_nulls_per_series(flagged, "kept"), census)
    )
    typed_nulls = sum(
        col("gaps")[name] for name in ("cases", "deaths", *cleaning.CLIMATE_COLUMNS)
    )
    num_all_null_columns = sum(
        _is_all_missing(name).cast("int") for name in cleaning.CLIMATE_COLUMNS
    )
    remaining_climate_nulls = (
        col("records") * series.filter("kept").agg(num_all_null_columns).scalar()
    )
    nulls_by_stage = {
        "raw": typed_nulls - col("unreadable"),
        "filtered": typed_nulls - col("unreadable"),
        "typed": typed_nulls,
        "filled": col("unfilled_cases") + remaining_climate_nulls,
    }
    stage_counts = (
        series.withColumns(nulls_by_stage)
        .unpivot(series.columns, list(nulls_by_stage), "stage", "missing_cells")
        .filter("kept OR stage = 'raw'")
    )
    curated = filter_official_districts(
        stage_counts.filter("stage = 'filled'"), spellings, allowlist
    )
    totals = (
        stage_counts.unionByName(curated.withColumn("stage", lit("curated")))
        .groupBy("stage")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("district").alias("districts"),
            F.sum("missing_cells").alias("missing_cells"),
            F.sum(when(~col("in_census"), col("records"))).alias("unmatched_records"),
        )
    )
    stages = raw.sparkSession.sql(
        "VALUES ('raw', 1), ('filtered', 2), ('typed', 3), ('filled', 4), ('curated', 5)"
    ).toDF("stage", "stage_no")
    return stages.join(totals, "stage", "left").fillna(0).orderBy("stage_no")


def audit_missing_values(raw: DataFrame) -> DataFrame:
    """Count source nulls, unparseable values, imputed values and remaining nulls per typed column.

    This takes a single pass and does not run the imputation: in a median-imputed column, a null
    remains only where there are no values to compute a median from.
    """

    def audit_column(name: str) -> Column:
        null_count = F.sum(col("gaps")[name])
        unparseable_count = F.sum("unreadable") if name == "cases" else lit(0)
        remaining_nulls = {"cases": F.sum("unfilled_cases"), "deaths": lit(0)}.get(
            name, null_count
        )
        if name in cleaning.CLIMATE_COLUMNS:
            remaining_nulls = when(_is_all_missing(name), null_count).otherwise(0)
        return struct(
            lit(name).alias("column_name"),
            F.sum("records").alias("records"),
            (null_count - unparseable_count).alias("missing_before"),
            unparseable_count.alias("unreadable"),
            (null_count - remaining_nulls).alias("filled"),
            remaining_nulls.alias("missing_after"),
        )

    return (
        _count_nulls_per_series(raw)
        .agg(inline(array(*map(audit_column, _TYPED_COLUMNS))))
        .fillna(0)
    )


def _count_nulls_per_series(raw: DataFrame, *by: str) -> DataFrame:
    """Count `records`, nulls per typed column (`gaps`), and unparseable and non-imputable cases."""
    typed_reports = cleaning.parse_reports(raw.withColumn("case_text", col("cases")))
    null_counts = {name: F.count("*") - F.count(name) for name in _TYPED_COLUMNS}
    has_median = (count_null_columns(SERIES_KEYS) == 0) & (F.count("cases") > 0)
    return typed_reports.groupBy(*by, *SERIES_KEYS).agg(
        F.count("*").alias("records"),
        struct(*[count.alias(name) for name, count in null_counts.items()]).alias(
            "gaps"
        ),
        (F.count("case_text") - F.count("cases")).alias("unreadable"),
        when(has_median, 0).otherwise(null_counts["cases"]).alias("unfilled_cases"),
    )


def _is_all_missing(name: str) -> Column:
    return F.sum(col("gaps")[name]) == F.sum("records")
