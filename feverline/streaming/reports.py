"""Streaming jobs over raw reports. Report medians are unavailable here, so none are imputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    size,
    sort_array,
    struct,
    trunc,
)

from feverline.functions.aggregates import total
from feverline.functions.numbers import round_half_even
from feverline.functions.units import kelvin_to_celsius
from feverline.operators import cleaning, risk, surges
from feverline.operators.census import CensusLookup
from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import top_n_per_group
from feverline.schemas import SERIES_KEYS
from feverline.sources.scratch import checkpoint, materialise_to_parquet
from feverline.sources.stored import MergeOnReadTable, StoredTable
from feverline.streaming.sinks import RunningStream, Sink

ENRICHED_COLUMNS = (
    "record_id",
    "state",
    "district",
    "disease",
    "cases",
    "deaths",
    "date",
    "temp_celsius",
    "rainfall_mm",
    "population",
    "density_per_sqkm",
    "cases_per_100k",
    "season",
)

_ROLLING_SCHEMA = """
    district string, disease string, latest_record_id bigint, latest_date date, latest_cases double,
    window_reports int, cases_4wk_avg double,
    recent array<struct<date: date, record_id: bigint, cases: double>>
"""
_SCORE_SCHEMA = "district string, reports bigint, ors double, risk_level string"


def enrich_reports(reports: DataFrame, census: DataFrame, sink: Sink) -> RunningStream:
    """Parse reports, add census data, case rate and season, and append them to the sink."""
    parsed = cleaning.parse_reports(reports).fillna({"deaths": 0.0})
    enriched = cleaning.add_calendar_columns(CensusLookup(census).enrich(parsed))
    return sink.append(enriched.select(*ENRICHED_COLUMNS))


def surge_alerts(reports: DataFrame, history: DataFrame, sink: Sink) -> RunningStream:
    """Append an alert for each report far above its district's baseline from previous years."""
    baselines = materialise_to_parquet(
        surges.yearly_baselines(cleaning.parse_measures(history))
    )
    return sink.append(
        surges.filter_above_baseline(cleaning.parse_measures(reports), baselines)
    )


def monthly_totals(reports: DataFrame, sink: Sink) -> RunningStream:
    """Maintain report, case and death totals per series and outbreak month."""
    totals = (
        cleaning.parse_reports(reports)
        .dropna(subset=[*SERIES_KEYS, "date"])
        .groupBy(*SERIES_KEYS, trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("reports"),
            total("cases").alias("total_cases"),
            total("deaths").alias("total_deaths"),
        )
    )
    return sink.upsert_months(totals, SERIES_KEYS)


def rolling_means(reports: DataFrame, sink: Sink) -> RunningStream:
    """Maintain one row per series with its latest report and the mean cases of its latest four.

    Each row stores those four reports. Merging them with a new batch yields the latest four
    overall, even if the batch is replayed, so the table is the only state required. Each batch
    writes patches for the series it contains and leaves the others unchanged.
    """
    spark = reports.sparkSession
    table = MergeOnReadTable(spark, sink.output, _ROLLING_SCHEMA, SERIES_KEYS)
    valid_df = (
        cleaning.parse_reports(reports)
        .select(*SERIES_KEYS, "date", "record_id", "cases")
        .dropna()
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(
            _update_rolling_state(table.read(), checkpoint(_latest_reports(batch_df)))
        )

    query = sink.for_each_batch(valid_df, "append", upsert_batch)
    return RunningStream(query, lambda: read_rolling_means(spark, sink.output))


def read_rolling_means(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current row for each series from the table maintained by `rolling_means`."""
    return (
        MergeOnReadTable(spark, output_dir, _ROLLING_SCHEMA, SERIES_KEYS)
        .read()
        .drop("recent")
    )


def _latest_reports(reports: DataFrame) -> DataFrame:
    newest_first = [desc("date"), desc("record_id")]
    latest = top_n_per_group(
        reports, SERIES_KEYS, newest_first, cleaning.ROLLING_WINDOW_ROWS, "place"
    )
    return latest.drop("place")


def _update_rolling_state(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return updated state rows for the series present in the batch."""
    affected = lookup_join(
        state_df, batch_df.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi"
    )
    previous_reports = affected.select(*SERIES_KEYS, inline("recent"))
    recent = sort_array(collect_set(struct("date", "record_id", "cases")), asc=False)
    mean_cases = expr(
        "aggregate(recent.cases, 0D, (sum, cases) -> sum + cases) / size(recent)"
    )
    return (
        previous_reports.unionByName(batch_df)
        .groupBy(*SERIES_KEYS)
        .agg(F.slice(recent, 1, cleaning.ROLLING_WINDOW_ROWS).alias("recent"))
        .select(
            *SERIES_KEYS,
            *[
                col("recent")[0][c].alias(f"latest_{c}")
                for c in ("record_id", "date", "cases")
            ],
            size("recent").alias("window_reports"),
            round_half_even(mean_cases, 2).alias("cases_4wk_avg"),
            "recent",
        )
    )


def risk_scores(
    reports: DataFrame,
    census: DataFrame,
    sink: Sink,
    state_filter: str = cleaning.DEFAULT_STATE_FILTER,
) -> RunningStream:
    """Maintain the risk score of every district.

    The factor means are the streaming state, and census data is joined after aggregation rather
    than per report. A new minimum or maximum rescales all districts, so each batch overwrites all
    scores.
    """
    parsed = cleaning.parse_reports(cleaning.filter_state(reports, state_filter))
    unrounded = parsed.withColumn("temp_celsius", kelvin_to_celsius("temp"))
    report_factors = [
        factor for factor in risk.FACTORS if factor.source in unrounded.columns
    ]
    means = risk.aggregate_risk_factors(unrounded, factors=report_factors)
    census_lookup = CensusLookup(census)
    table = StoredTable(reports.sparkSession, sink.output, _SCORE_SCHEMA)

    def write_scores(district_means: DataFrame) -> None:
        factors = census_lookup.add_figures(district_means).withColumnRenamed(
            "density_per_sqkm", "mean_density"
        )
        scores = risk.score_factors(factors)
        table.replace(scores.select("district", "reports", "ors", "risk_level"))

    return RunningStream(
        sink.for_each_batch(means, "complete", write_scores), table.read
    )
