"""Surveillance indicators: case fatality rates, reporting delays, and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    median,
    percentile,
    sqrt,
    to_date,
    try_divide,
)

from feverline.operators.surges import HORIZON_DAYS
from feverline.primitives.joins import with_aggregates
from feverline.sources.scratch import checkpoint


def case_fatality(reports: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the case fatality rate per disease and year, with a Wilson score interval.

    Only reports with a valid date, cases > 0 and 0 <= deaths <= cases are included. `z` is the
    critical value. The Wilson interval stays reliable for rare diseases with few cases or no deaths.
    """
    cases = col("total_cases")
    rate = col("fatality_rate")
    centre = (col("total_deaths") + z**2 / 2) / (cases + z**2)
    margin = z * sqrt(cases * rate * (1 - rate) + z**2 / 4) / (cases + z**2)
    return (
        reports.dropna(subset=["disease", "date"])
        .filter("cases > 0 AND deaths BETWEEN 0 AND cases")
        .groupBy("disease", "year")
        .agg(F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths"))
        .withColumn("fatality_rate", col("total_deaths") / cases)
        .withColumn("lower_bound", greatest(centre - margin, lit(0.0)))
        .withColumn("upper_bound", least(centre + margin, lit(1.0)))
    )


def reporting_delays(reports: DataFrame, late_days: int = HORIZON_DAYS) -> DataFrame:
    """Summarise the days from outbreak to report receipt, per `state_key` and outbreak year.

    Reports delayed by more than `late_days` are too late for early warning. Delays are whole days,
    so their cardinality is low enough for exact percentiles.
    """
    delay = datediff(to_date("received_at"), "date")
    return (
        reports.dropna(subset=["date", "received_at"])
        .groupBy("state_key", "year")
        .agg(
            count("*").alias("reports"),
            median(delay).alias("median_days"),
            percentile(delay, 0.9).alias("ninth_decile_days"),
            avg((delay > late_days).cast("int")).alias("late_share"),
        )
    )


def detect_reporting_gaps(reports: DataFrame, p_threshold: float = 0.01) -> DataFrame:
    """Flag districts whose last report is unusually old relative to the latest report overall.

    In every other table, a district that has stopped reporting appears outbreak-free. `chance` is
    the probability of a gap at least this long under a Poisson process at the district's own
    reporting rate. A district with only one report date has no rate and is never `overdue`.
    """
    report_dates = (
        reports.dropna(subset=["district", "date"])
        .select("district", "date")
        .distinct()
    )
    mean_gap_days = try_divide(datediff(F.max("date"), F.min("date")), count("*") - 1)
    districts = report_dates.groupBy("district").agg(
        F.max("date").alias("last_date"), mean_gap_days.alias("usual_gap_days")
    )
    return (
        with_aggregates(checkpoint(districts), [], latest=F.max("last_date"))
        .withColumn("silent_days", datediff("latest", "last_date"))
        .withColumn("chance", exp(-col("silent_days") / col("usual_gap_days")))
        .withColumn("overdue", coalesce(col("chance") < p_threshold, lit(False)))
        .drop("latest")
    )
