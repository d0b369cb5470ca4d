"""Join reports to the weather feed, which uses different timestamps and district spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
)

from feverline.functions.aggregates import mean
from feverline.functions.dates import month_number
from feverline.functions.numbers import finite
from feverline.functions.units import kelvin_to_celsius
from feverline.operators.census import with_district_key
from feverline.operators.correlation import correlate_with_cases
from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import top_n_per_group

WEATHER_VARIABLES = ("temp", "preci", "humidity")


def _clean_readings(readings: DataFrame) -> DataFrame:
    return with_district_key(
        readings.dropna(subset=["district", "observed_at"])
    ).select(
        "district_key",
        "reading_id",
        "observed_at",
        *[finite(v).alias(v) for v in WEATHER_VARIABLES],
    )


def align_readings(
    reports: DataFrame, readings: DataFrame, max_age_days: int = 28
) -> DataFrame:
    """Return each report's ID with the fields of the reading matched by `join_readings_as_of`."""
    return join_readings_as_of(reports, readings, max_age_days).select(
        "record_id", "reading.*"
    )


def join_readings_as_of(
    reports: DataFrame, readings: DataFrame, max_age_days: int = 28
) -> DataFrame:
    """As-of join each report to its district's latest `reading`, 0 to `max_age_days` days old.

    Each day's last reading is valid until it is superseded or expires. These validity intervals do
    not overlap, and each spans at most two periods of `max_age_days` + 1 days. Joining on district
    and period limits each report to a few candidate intervals, at most one of which contains its date.
    """
    period_days = max_age_days + 1
    dated_readings = _clean_readings(readings).withColumn(
        "from_day", unix_date(to_date("observed_at"))
    )
    newest_first = [desc("observed_at"), desc("reading_id")]
    period_window = Window.partitionBy("district_key", "period").orderBy("from_day")
    from_day = col("from_day")
    periods = sequence(
        floor(from_day / period_days), floor((from_day + max_age_days) / period_days)
    )
    to_day = least(lead(from_day).over(period_window) - 1, from_day + max_age_days)
    intervals = (
        top_n_per_group(
            dated_readings, ["district_key", "from_day"], newest_first, 1, "place"
        )
        .withColumn("period", explode(periods))
        .withColumn("to_day", to_day)
    )
    report_day = unix_date("date")
    keyed_reports = with_district_key(reports).select(
        struct(*reports.columns).alias("report"),
        "district_key",
        report_day.alias("day"),
        floor(report_day / period_days).alias("period"),
    )
    in_interval = col("day").between(from_day, col("to_day"))
    reading = struct(
        "reading_id",
        (col("day") - from_day).alias("age_days"),
        kelvin_to_celsius("temp").alias("temp_celsius"),
        col("preci").alias("rainfall_mm"),
        "humidity",
    )
    joined = lookup_join(
        keyed_reports, intervals, ["district_key", "period"], where=in_interval
    )
    return joined.select("report.*", reading.alias("reading"))


def lagged_correlation(
    reports: DataFrame, readings: DataFrame, max_lag_months: int = 3
) -> DataFrame:
    """Correlate monthly district cases with weather per disease, at lags 0 to `max_lag_months`."""
    monthly_weather = (
        _clean_readings(readings)
        .distinct()
        .groupBy("district_key", month_number("observed_at").alias("month"))
        .agg(*[mean(variable).alias(variable) for variable in WEATHER_VARIABLES])
    )
    lagged_cases = (
        with_district_key(
            reports.dropna(subset=["district", "disease", "date", "cases"])
        )
        .groupBy("district_key", "disease", month_number("date").alias("month"))
        .agg(F.sum("cases").alias("cases"))
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag_months))))
        .withColumn("month", col("month") - col("lag_months"))
    )
    joined = lookup_join(lagged_cases, monthly_weather, ["district_key", "month"])
    return correlate_with_cases(
        joined, WEATHER_VARIABLES, by=["disease", "lag_months"]
    ).select("disease", "variable", "lag_months", "pairs", "correlation")
