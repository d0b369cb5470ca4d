"""Totals and means of cleaned reports by district, disease, season and month.

Reports with a null grouping key are excluded, and a total with no non-null values is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from feverline.functions.aggregates import mean, total
from feverline.functions.dates import month_start, season_number, season_of_month
from feverline.functions.numbers import round_half_even
from feverline.primitives.ordering import descending, add_row_numbers, top_n
from feverline.schemas import SERIES_KEYS


def district_summary(reports: DataFrame) -> DataFrame:
    """Aggregate cases, deaths and climate by district, sorted by total cases descending."""
    summary = _group_by_non_null(reports, "district").agg(
        *_round_metrics(
            total_cases=total("cases"),
            mean_cases=mean("cases"),
            max_cases=F.max("cases"),
            total_deaths=total("deaths"),
            avg_temp_c=mean("temp_celsius"),
            avg_rainfall=mean("rainfall_mm"),
        )
    )
    return add_row_numbers(summary, [*descending("total_cases"), "district"]).orderBy(
        "ranking"
    )


def top_districts(reports: DataFrame, limit: int = 20) -> DataFrame:
    """Return the districts with the most cases."""
    totals = _group_by_non_null(reports, "district").agg(
        total("cases").alias("total_cases")
    )
    return top_n(totals, [desc("total_cases"), "district"], limit)


def disease_breakdown(reports: DataFrame) -> DataFrame:
    """Compute the sum, mean and non-null count of `cases` per disease."""
    return _group_by_non_null(reports, "disease").agg(
        *_round_metrics(total_cases=total("cases"), mean_cases=mean("cases")),
        count("cases").alias("case_records"),
    )


def seasonal_summary(reports: DataFrame) -> DataFrame:
    """The mean, total and number of each season's case counts, from Winter to Post-Monsoon."""
    summary = _group_by_non_null(_with_season_from_month(reports), "season").agg(
        season_number("season").alias("season_no"),
        *_round_metrics(mean_cases=mean("cases"), total_cases=total("cases")),
        count("cases").alias("case_records"),
    )
    return summary.orderBy("season_no")


def season_disease_totals(reports: DataFrame) -> DataFrame:
    """Sum cases by season and disease."""
    totals = _group_by_non_null(
        _with_season_from_month(reports), "season", "disease"
    ).agg(
        season_number("season").alias("season_no"), total("cases").alias("total_cases")
    )
    return totals.orderBy("season_no", "disease")


def monthly_totals(reports: DataFrame) -> DataFrame:
    """Sum cases for each month with reports. The day is ignored, so 30 February is included."""
    with_month = reports.withColumn("month_start", month_start("year", "mon"))
    totals = _group_by_non_null(with_month, "month_start").agg(
        total("cases").alias("total_cases")
    )
    return totals.orderBy("month_start")


def series_monthly_totals(reports: DataFrame) -> DataFrame:
    """Count reports and sum cases by series and month, excluding reports without a valid date."""
    return _group_by_non_null(
        reports.dropna(subset=["date"]), *SERIES_KEYS, "year", "mon"
    ).agg(count("*").alias("reports"), total("cases").alias("total_cases"))


def _with_season_from_month(reports: DataFrame) -> DataFrame:
    """Derive `season` from the month, since the curated table sets it even for invalid months."""
    return reports.withColumn("season", season_of_month("mon"))


def _group_by_non_null(reports: DataFrame, *columns: str) -> GroupedData:
    return reports.dropna(subset=columns).groupBy(*columns)


def _round_metrics(**metrics: Column) -> list[Column]:
    return [round_half_even(metric, 2).alias(name) for name, metric in metrics.items()]
