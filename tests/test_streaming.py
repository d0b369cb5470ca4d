"""Streaming output matches the batch result after incremental input, restarts and batch replay."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feverline import schemas
from feverline.errors import MissingInputError
from feverline.jobs import streams
from feverline.streaming import reports
from feverline.streaming.sinks import Sink
from feverline.streaming.sources import read_stream
from tests import building
from tests.comparing import assert_matches_sql

# Query name -> (job, streaming source table, static tables keyed by job parameter).
STREAMS = {
    "stream_enrich_reports": (
        streams.enrich_reports,
        "outbreak_reports",
        {"census": "district_census"},
    ),
    "stream_monthly_totals": (streams.monthly_totals, "outbreak_reports", {}),
    "stream_rolling_mean": (streams.rolling_means, "outbreak_reports", {}),
    "stream_surge_alerts": (
        streams.surge_alerts,
        "outbreak_reports",
        {"history": "outbreak_reports"},
    ),
    "stream_risk_scores": (
        streams.risk_scores,
        "outbreak_reports",
        {"census": "district_census"},
    ),
    "stream_forecast_monitor": (streams.monitor_forecasts, "forecast_log", {}),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    job, source_table, static_tables = STREAMS[name]
    rows = pq.read_table(f"{awkward_dir}/{source_table}.parquet")
    static_paths = {
        param: f"{awkward_dir}/{table}.parquet"
        for param, table in static_tables.items()
    }
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def write_input_and_run(part: int):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), input_dir / f"{part}.parquet"
        )
        return job(
            spark, inbox=str(input_dir), output=str(output_dir), **static_paths
        ).table

    write_input_and_run(0)
    write_input_and_run(1)
    delete_checkpoint_commit(output_dir, batch=1)
    assert_matches_sql(write_input_and_run(2), name, awkward_dir)


def delete_checkpoint_commit(output_dir: Path, batch: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the sink write and commit."""
    for name in (f"{batch}", f".{batch}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()


def test_running_stream_accepts_report_arriving_years_late(spark, tmp_path):
    def ingest_file(name: str, *overrides) -> None:
        building.write_table(
            tmp_path / name, building.reports(*overrides), schemas.INCOMING_REPORTS
        )
        (tmp_path / "inbox" / name).hardlink_to(tmp_path / name)
        stream.query.processAllAvailable()

    (tmp_path / "inbox").mkdir()
    source_df = read_stream(
        spark, str(tmp_path / "inbox"), schemas.INCOMING_REPORTS, files_per_batch=1
    )
    stream = reports.monthly_totals(
        source_df, Sink(str(tmp_path / "totals"), "100 milliseconds")
    )
    try:
        ingest_file("a.parquet", {"year": 2015}, {"year": 2024})
        ingest_file("b.parquet", {"year": 2015, "cases": "5"})
    finally:
        stream.query.stop()
    assert building.collect_column(stream.read(), "total_cases", "month_start") == [
        15,
        10,
    ]


@pytest.mark.parametrize("job", [streams.monthly_totals, streams.rolling_means])
def test_small_batch_has_low_write_amplification(spark, tmp_path, job):
    def write_input_and_run(first_id: int, *overrides) -> tuple[int, set[Path]]:
        rows = building.reports(*overrides, first_id=first_id)
        building.write_table(
            tmp_path / f"inbox/{first_id}.parquet", rows, schemas.INCOMING_REPORTS
        )
        result_df = job(spark, str(tmp_path / "inbox"), str(tmp_path / "out")).table
        return result_df.count(), set((tmp_path / "out").rglob("part-*.parquet"))

    _, files_before = write_input_and_run(
        1, *[{"district": f"d{i}", "mon": 1 + i % 12} for i in range(240)]
    )
    row_count, files_after = write_input_and_run(
        1000, {"district": "d0"}, {"district": "new"}
    )
    assert row_count == 241 and len(files_before & files_after) > 0.9 * len(
        files_before
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 21
    )


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    for i in range(3):
        rows = building.reports({}, first_id=i)
        building.write_table(
            tmp_path / f"inbox/{i}.parquet", rows, schemas.INCOMING_REPORTS
        )
    paths = str(tmp_path / "inbox"), str(tmp_path / "out")
    totals_df, metrics = streams.monthly_totals(spark, *paths, files_per_batch=2)
    assert (metrics["last_batch"], totals_df.first().reports) == (1, 3)


def test_stream_raises_on_missing_input_dir(spark, tmp_path):
    with pytest.raises(MissingInputError):
        streams.monthly_totals(
            spark, str(tmp_path / "absent"), str(tmp_path / "totals")
        )
