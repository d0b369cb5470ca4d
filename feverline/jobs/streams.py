"""Path-based entry points for the streaming jobs.

Each job monitors a directory of Parquet files. With a trigger `interval` such as "5 minutes" it
runs until stopped; without one it processes the files that have arrived since its last run and
exits. A backlog is processed in micro-batches of up to `files_per_batch` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.jobs import JobResult, finish_job
from feverline.operators.cleaning import DEFAULT_STATE_FILTER
from feverline.sources.lookups import read_census
from feverline.sources.tables import read_table
from feverline.streaming import forecasts, reports
from feverline.streaming.sinks import RunningStream, Sink
from feverline.streaming.sources import read_stream

FILES_PER_BATCH = 1000


def enrich_reports(
    spark: SparkSession,
    inbox: str,
    output: str,
    census: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Cast incoming reports, add census data, rate and season, and append them to a table."""
    reports_df = _read_report_stream(spark, inbox, files_per_batch)
    sink = Sink(output, interval)
    return _await_stream(
        reports.enrich_reports(reports_df, read_census(spark, census), sink)
    )


def monthly_totals(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Maintain monthly case and death totals per district and disease."""
    reports_df = _read_report_stream(spark, inbox, files_per_batch)
    sink = Sink(output, interval)
    return _await_stream(reports.monthly_totals(reports_df, sink))


def rolling_means(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Maintain the rolling mean of the latest four reports per district and disease."""
    reports_df = _read_report_stream(spark, inbox, files_per_batch)
    sink = Sink(output, interval)
    return _await_stream(reports.rolling_means(reports_df, sink))


def surge_alerts(
    spark: SparkSession,
    inbox: str,
    history: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Alert on incoming reports that far exceed their district's baseline from earlier years."""
    history_df = read_table(spark, history, schemas.INCOMING_REPORTS)
    reports_df = _read_report_stream(spark, inbox, files_per_batch)
    sink = Sink(output, interval)
    return _await_stream(reports.surge_alerts(reports_df, history_df, sink))


def risk_scores(
    spark: SparkSession,
    inbox: str,
    output: str,
    census: str | None = None,
    state_filter: str = DEFAULT_STATE_FILTER,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Update the district risk scores as reports arrive."""
    reports_df = _read_report_stream(spark, inbox, files_per_batch)
    sink = Sink(output, interval)
    return _await_stream(
        reports.risk_scores(reports_df, read_census(spark, census), sink, state_filter)
    )


def monitor_forecasts(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Maintain monthly counts of hits, misses and false alarms per forecaster."""
    forecasts_df = read_stream(spark, inbox, schemas.FORECASTS, files_per_batch)
    return _await_stream(
        forecasts.monitor_forecasts(forecasts_df, Sink(output, interval))
    )


def _read_report_stream(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    return read_stream(spark, inbox, schemas.INCOMING_REPORTS, files_per_batch)


def _await_stream(stream: RunningStream) -> JobResult:
    result_df = stream.result()
    progress = stream.query.lastProgress
    return finish_job(
        "stream", result_df, last_batch=progress.batchId if progress else None
    )
