"""Detect reports far above their district's baseline, and label future surges.

Statistics are pre-aggregated by day, month or year, so window partition size is bounded by the date
range rather than the number of reports in a series. The results are joined back to the reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lead,
    month,
    unix_date,
    when,
)

from feverline.functions import ColumnOrName
from feverline.functions.aggregates import (
    stddev_from_moments,
    mean_from_moments,
    compute_moments,
    merge_moments,
)
from feverline.functions.dates import month_number
from feverline.primitives.joins import lookup_join, with_aggregates
from feverline.schemas import SERIES_KEYS
from feverline.sources.scratch import checkpoint

OUTLIER_DEVIATIONS = 2.0
HORIZON_DAYS = 28


class SurgeRule(NamedTuple):
    """Threshold rule: a month is a surge if its total exceeds mean + `deviations` * stddev.

    The mean and standard deviation are computed over the series' individual reports. A series with
    fewer than `min_values` case counts has no threshold and is never labelled as a surge.
    """

    deviations: float
    min_values: int


STANDARD_RULE = SurgeRule(deviations=0.5, min_values=1)
SENSITIVE_RULE = SurgeRule(deviations=0.3, min_values=2)


def _outlier_threshold(moments: ColumnOrName, num_stddevs: float) -> Column:
    return mean_from_moments(moments) + num_stddevs * stddev_from_moments(moments)


def detect_surges(
    reports: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return reports above their district's case `threshold`, pooling all diseases and dates."""
    thresholds = (
        reports.dropna(subset=["district"])
        .groupBy("district")
        .agg(compute_moments("cases").alias("summary"))
        .select(
            "district", _outlier_threshold("summary", num_stddevs).alias("threshold")
        )
    )
    return lookup_join(
        reports, thresholds, ["district"], "inner", col("cases") > col("threshold")
    )


def yearly_baselines(
    history: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each district's outlier threshold from all reports received up to each year end.

    A row applies to reports received after its `last_year`, up to and including `valid_through`.
    """
    year_window = Window.partitionBy("district").orderBy("last_year")
    return (
        history.dropna(subset=["district", "cases"])
        .groupBy("district", F.year("received_at").alias("last_year"))
        .agg(compute_moments("cases").alias("summary"))
        .withColumn("summary", merge_moments("summary", year_window))
        .select(
            "district",
            "last_year",
            lead("last_year").over(year_window).alias("valid_through"),
            col("summary.n").alias("baseline_reports"),
            _outlier_threshold("summary", num_stddevs).alias("threshold"),
        )
    )


def filter_above_baseline(reports: DataFrame, baselines: DataFrame) -> DataFrame:
    """Filter batch or streaming reports to those above their `yearly_baselines` threshold."""
    year = F.year("received_at")
    in_valid_range = (year > col("last_year")) & (
        year <= coalesce("valid_through", year)
    )
    exceeds_threshold = col("cases") > col("threshold")
    return lookup_join(
        reports, baselines, ["district"], "inner", in_valid_range & exceeds_threshold
    ).select("record_id", *SERIES_KEYS, "cases", "baseline_reports", "threshold")


def label_surges(
    reports: DataFrame, rule: SurgeRule = STANDARD_RULE, baseline: Column | None = None
) -> DataFrame:
    """Label each dated report with `surge`: 1 if its series surges in the next calendar month.

    The next month's total is compared with statistics of individual reports. A month without
    reports totals 0, including after the end of the data. `baseline` filters the reports used for
    the statistics, so that a backtest can avoid leaking future data.
    """
    with_period = _with_period(reports, month_number("date"))
    labelled = _join_period_labels(
        with_period,
        _compute_period_labels(_period_totals(with_period, baseline), (1, 1), rule),
    )
    future_date = add_months("date", 1)
    return labelled.withColumnRenamed(
        "future_cases", "actual_future_cases"
    ).withColumns(
        {
            "future_date": future_date,
            "future_year": F.year(future_date),
            "future_mon": month(future_date),
        }
    )


def count_labels(reports: DataFrame, rule: SurgeRule = STANDARD_RULE) -> DataFrame:
    """Count the records `label_surges` assigns to each `surge` class, using only monthly totals."""
    period_labels = _compute_period_labels(
        _period_totals(_with_period(reports, month_number("date"))), (1, 1), rule
    )
    return period_labels.groupBy("surge").agg(F.sum("records").alias("records"))


def label_weeks_ahead(
    reports: DataFrame,
    rule: SurgeRule = STANDARD_RULE,
    first_day: int = 14,
    last_day: int = HORIZON_DAYS,
) -> DataFrame:
    """Label each dated report by its series' cases from `first_day` to `last_day` days later.

    `surge` is null if that window extends past the latest report, as the outcome is not yet known.
    """
    with_period = _with_period(reports, unix_date("date"))
    totals = checkpoint(_period_totals(with_period))
    is_observed = col("_period") + last_day <= totals.agg(F.max("_period")).scalar()
    period_labels = _compute_period_labels(totals, (first_day, last_day), rule)
    return _join_period_labels(
        with_period, period_labels.withColumn("surge", when(is_observed, col("surge")))
    )


def _has_series_key() -> Column:
    return col("district").isNotNull() & col("disease").isNotNull()


def _with_period(reports: DataFrame, period: Column) -> DataFrame:
    return reports.dropna(subset=["date"]).withColumn("_period", period)


def _period_totals(reports: DataFrame, baseline: Column | None = None) -> DataFrame:
    """Compute the record count, case total and moments per series and period.

    Cases are treated as null for reports with an incomplete series key.
    """
    cases = when(_has_series_key(), col("cases"))
    return reports.groupBy(*SERIES_KEYS, "_period").agg(
        count("*").alias("records"),
        F.sum(cases).alias("cases"),
        compute_moments(cases if baseline is None else when(baseline, cases)).alias(
            "summary"
        ),
    )


def _compute_period_labels(
    totals: DataFrame, periods_ahead: tuple[int, int], rule: SurgeRule
) -> DataFrame:
    """Add series statistics, the case total over `periods_ahead`, and the `surge` label."""
    period_window = Window.partitionBy(*SERIES_KEYS).orderBy("_period")
    series_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = col("case_mean") + rule.deviations * col("case_std")
    surge_label = when(col("future_cases") > col("surge_threshold"), 1).otherwise(0)
    return (
        totals.withColumns(
            {
                "future_cases": F.sum("cases").over(
                    period_window.rangeBetween(*periods_ahead)
                ),
                "summary": merge_moments("summary", series_window),
            }
        )
        .fillna({"future_cases": 0.0})
        .withColumns(
            {
                "case_mean": mean_from_moments("summary"),
                "case_std": coalesce(
                    stddev_from_moments("summary"), when(_has_series_key(), 0.0)
                ),
            }
        )
        .withColumn(
            "surge_threshold", when(col("summary.n") >= rule.min_values, threshold)
        )
        .withColumn("surge", surge_label)
        .drop("cases", "summary")
    )


def _join_period_labels(reports: DataFrame, period_labels: DataFrame) -> DataFrame:
    return lookup_join(
        reports, period_labels.drop("records"), [*SERIES_KEYS, "_period"]
    ).drop("_period")


def class_balance(
    labelled: DataFrame, by: Sequence[str] = (), records: str | None = None
) -> DataFrame:
    """Compute the record count, percentage and balanced class weight for each `surge` class.

    Each row counts as one record unless `records` names a column of pre-aggregated counts.
    """
    count_expr = F.sum(records) if records else count("*")
    counts = checkpoint(labelled.groupBy(*by, "surge").agg(count_expr.alias("records")))
    return with_aggregates(counts, by, everything=F.sum("records")).selectExpr(
        *by,
        "surge",
        "records",
        "100 * records / everything AS percent",
        "everything / (2 * records) AS class_weight",
    )
