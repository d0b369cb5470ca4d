"""Gap-filled time series, seasonal decomposition and outbreak wave detection.

Reports are pre-aggregated by month, week or day, so the date range bounds window partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    month,
    months_between,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from feverline.functions.aggregates import total
from feverline.schemas import SERIES_KEYS


def weekly_series(reports: DataFrame) -> DataFrame:
    """Count reports and sum cases by district and week (Monday to Sunday).

    Missing weeks between a district's first and last report are filled with 0 and included in
    `four_week_avg`.
    """
    week_window = Window.partitionBy("district").orderBy("week_start")
    has_reports = col("reported")
    fill_end = coalesce(date_sub(lead("week_start").over(week_window), 7), "week_start")
    return (
        reports.dropna(subset=["district", "date"])
        .groupBy("district", trunc("date", "week").alias("week_start"))
        .agg(count("*").alias("reports"), total("cases").alias("total_cases"))
        .withColumn("quiet_days", datediff(fill_end, "week_start"))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days", lit(7))))
        .withColumn("reported", col("offset") == 0)
        .select(
            "district",
            date_add("week_start", "offset").alias("week_start"),
            when(has_reports, col("reports")).otherwise(0).alias("reports"),
            when(has_reports, col("total_cases")).otherwise(0.0).alias("total_cases"),
        )
        .withColumn(
            "four_week_avg", avg("total_cases").over(week_window.rowsBetween(-3, 0))
        )
    )


def decompose_seasons(reports: DataFrame) -> DataFrame:
    """Decompose each district's gap-filled monthly cases into `trend`, `seasonal` and `remainder`.

    Uses classical additive decomposition. The trend is a centred 12-month moving average, so it is
    null for the first and last six months. The seasonal effect is the mean detrended value per
    calendar month, centred so that the twelve effects sum to 0. It requires two years of history.
    """
    district_window = Window.partitionBy("district")
    month_window = district_window.orderBy("month_start")
    months_to_next = months_between(
        lead("month_start").over(month_window), "month_start"
    ).cast("int")
    endpoint_sum = lag("total_cases", 6).over(month_window) + lead(
        "total_cases", 6
    ).over(month_window)
    trend = (
        F.sum("total_cases").over(month_window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    detrended = col("total_cases") - col("trend")
    seasonal_effect = avg(detrended).over(
        Window.partitionBy("district", month("month_start"))
    )
    first_year_effect = when(col("position") <= 12, col("effect"))
    centred_effect = col("effect") - avg(first_year_effect).over(district_window)
    return (
        reports.dropna(subset=["district", "date"])
        .groupBy("district", trunc("date", "month").alias("month_start"))
        .agg(total("cases").alias("total_cases"))
        .withColumn("quiet_months", coalesce(months_to_next - 1, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "quiet_months")))
        .select(
            "district",
            add_months("month_start", "offset").alias("month_start"),
            when(col("offset") == 0, col("total_cases"))
            .otherwise(0.0)
            .alias("total_cases"),
        )
        .withColumns({"trend": trend, "position": row_number().over(month_window)})
        .withColumn("effect", seasonal_effect)
        .withColumn(
            "seasonal",
            when(count(first_year_effect).over(district_window) == 12, centred_effect),
        )
        .withColumn("remainder", detrended - col("seasonal"))
        .drop("position", "effect")
    )


def detect_outbreak_waves(reports: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Sessionize each series into waves, splitting at report gaps longer than `max_gap_days`.

    A wave's peak is the single report with the most cases, with ties broken by earliest date.
    """
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    is_new_wave = datediff("date", lag("date").over(date_window)) > max_gap_days
    peak = F.min(when(col("peak").isNotNull(), struct(-col("peak"), "date")))
    return (
        reports.dropna(subset=[*SERIES_KEYS, "date"])
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            count("*").alias("reports"),
            F.sum("cases").alias("cases"),
            F.max("cases").alias("peak"),
        )
        .withColumn("starts_wave", is_new_wave)
        .withColumn("wave", count_if("starts_wave").over(date_window))
        .groupBy(*SERIES_KEYS, "wave")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("reports").alias("reports"),
            total("cases").alias("total_cases"),
            F.max("peak").alias("peak_cases"),
            peak["date"].alias("peak_date"),
        )
        .drop("wave")
    )
