"""Reporting jobs that publish the raw data profile, chart data and surge lists."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from feverline import schemas
from feverline.jobs import JobResult, finish_job
from feverline.jobs.ingest import load_reports
from feverline.operators import cleaning, correlation, risk, summaries, surges
from feverline.operators.profiling import Profile, describe
from feverline.sources.files import require_no_input_overwrite
from feverline.sources.scratch import checkpoint
from feverline.sources.tables import read_columnar, write_parquet, write_tables

_PROFILE_TABLES = {
    "overview": Profile.overview,
    "columns": Profile.null_profile,
    "numeric_summary": lambda profile: describe(profile.raw),
    "climate_ranges": Profile.climate_ranges,
    "disease_counts": Profile.disease_counts,
    "yearly_totals": Profile.yearly_totals,
    "temperature_histogram": Profile.temperature_histogram,
    "top_states": Profile.top_states,
}

# SQL expressions that unpivot each chart table to long format: (label, map of detail to value).
_FIGURES = {
    "monthly": ("date_format(month_start, 'yyyy-MM')", "map('', total_cases)"),
    "district": ("district", "map('', total_cases)"),
    "trend": ("variable", "map('slope', slope, 'intercept', intercept)"),
    "correlation": ("row_variable", "map(column_variable, correlation)"),
    "season": ("season", "map(disease, total_cases)"),
    "risk": ("district", "map('', ors)"),
}


def profile_reports(spark: SparkSession, reports: str, output: str) -> JobResult:
    """Profile raw reports before cleaning, write the profile tables and return the overview."""
    profile = Profile(load_reports(spark, reports), shared=True)
    overview = write_tables(spark, profile, _PROFILE_TABLES, output)["overview"]
    return finish_job("profile", overview, **overview.first().asDict())


def publish_charts(spark: SparkSession, curated: str, output: str) -> JobResult:
    """Write one table per chart from the curated table and return the chart values in long format.

    Missing measure columns are skipped, along with any chart that requires them.
    """
    required_schema = schemas.subset_schema(
        schemas.CURATED_REPORTS, [*schemas.SERIES_KEYS, "year", "mon", "cases"]
    )
    measure_schema = schemas.subset_schema(
        schemas.CURATED_REPORTS, correlation.MATRIX_VARIABLES
    )
    reports = read_columnar(spark, curated, required_schema, measure_schema)
    chart_tables = write_tables(
        spark, reports, _get_available_charts(set(reports.columns)), output
    )
    unpivoted_dfs = [
        chart_tables[chart].selectExpr(
            f"'{chart}' AS chart",
            f"{label_expr} AS label",
            f"explode({values_expr}) AS (detail, figure)",
        )
        for chart, (label_expr, values_expr) in _FIGURES.items()
        if chart in chart_tables
    ]
    return finish_job(
        "charts", reduce(DataFrame.union, unpivoted_dfs), tables=list(chart_tables)
    )


def _get_available_charts(
    columns: set[str],
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the chart builders supported by the given columns, keyed by chart name."""
    charts = {
        "monthly": summaries.monthly_totals,
        "district": summaries.top_districts,
        "season": summaries.season_disease_totals,
    }
    if columns & set(correlation.TREND_VARIABLES):
        charts["trend"] = correlation.linear_trend
        charts["trend_points"] = correlation.trend_points
        charts["scatter"] = correlation.scatter_bins
    if len(columns & set(correlation.MATRIX_VARIABLES)) > 1:
        charts["correlation"] = correlation.correlation_matrix
    if columns >= {factor.source for factor in risk.FACTORS}:
        charts["risk"] = risk.alert_bands
    return charts


def list_surges(
    spark: SparkSession,
    reports: str,
    output: str,
    state_filter: str = cleaning.DEFAULT_STATE_FILTER,
    deviations: float = surges.OUTLIER_DEVIATIONS,
) -> JobResult:
    """Write reports that exceed their district's surge threshold, sorted by cases descending."""
    require_no_input_overwrite(spark, output, reports)
    parsed = cleaning.parse_reports(
        cleaning.filter_state(load_reports(spark, reports), state_filter)
    )
    surges_df = surges.detect_surges(cleaning.impute_counts(parsed), deviations)
    surges_df = checkpoint(
        surges_df.select(
            "record_id", *schemas.SERIES_KEYS, "date", "cases", "threshold"
        )
    )
    sorted_df = surges_df.orderBy(desc("cases"), "record_id")
    return finish_job(
        "surges", sorted_df, surges=write_parquet(sorted_df, output).count()
    )
