"""Jobs that ingest source CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.errors import SchemaError
from feverline.jobs import JobResult, finish_job
from feverline.operators import ingestion
from feverline.primitives.concurrency import run_concurrently
from feverline.primitives.layout import repartition_for_parallelism
from feverline.sources import files
from feverline.sources.deliveries import read_lines
from feverline.sources.scratch import materialise_to_parquet, create_temp_dir
from feverline.sources.tables import write_parquet


def quarantine_lines(spark: SparkSession, deliveries: str, output: str) -> JobResult:
    """Write only the rejected lines, with rejection reasons, for data providers to fix."""
    files.require_disjoint_paths(spark, output, deliveries)
    return _quarantine_rejected_lines(_read_validated_lines(spark, deliveries), output)


def ingest_files(spark: SparkSession, deliveries: str, output: str) -> JobResult:
    """Ingest source files into `<output>/reports`, writing rejected lines to `<output>/quarantine`.

    Both tables are fully rebuilt from the source files, so reruns never load a line twice.
    """
    for table in ("reports", "quarantine"):
        files.require_disjoint_paths(spark, f"{output}/{table}", deliveries)
    validated_lines = _read_validated_lines(spark, deliveries)
    quarantine_result, reports = run_concurrently(
        spark,
        lambda: _quarantine_rejected_lines(validated_lines, f"{output}/quarantine"),
        lambda: write_parquet(
            ingestion.get_accepted_reports(validated_lines), f"{output}/reports"
        ),
    )
    ingest_result = finish_job("ingest", reports, loaded_rows=reports.count())
    return JobResult(reports, quarantine_result.figures | ingest_result.figures)


def _read_validated_lines(spark: SparkSession, deliveries: str) -> DataFrame:
    lines = read_lines(spark, deliveries)
    return ingestion.validate_lines(
        repartition_for_parallelism(lines),
        materialise_to_parquet(ingestion.parse_file_headers(lines)),
    )


def _quarantine_rejected_lines(validated_lines: DataFrame, path: str) -> JobResult:
    rejected = write_parquet(ingestion.rejected_lines(validated_lines), path)
    reason_counts = dict(sorted(rejected.groupBy("reason").count().collect()))
    return finish_job("quarantine", rejected, rejected_lines=reason_counts)


def load_reports(spark: SparkSession, path: str) -> DataFrame:
    """Load raw reports from a Parquet report table, or by ingesting the source files at `path`.

    Ingested reports use `line_id` as `record_id`. Raises `SchemaError` if a required report column
    is missing from the table, or if every source line is rejected because its header lacks one.
    """
    reports = spark.read.parquet(path) if files.is_parquet(spark, path) else None
    if reports is None or "line_text" in reports.columns:
        reports, metrics = ingest_files(spark, path, create_temp_dir(spark, "ingest"))
        if not metrics["loaded_rows"] and set(metrics["rejected_lines"]) == {
            "bad_header"
        }:
            columns = ", ".join(schemas.REPORT_FIELDS)
            raise SchemaError(
                f"no file at {path} has a header with the columns {columns}"
            )
    if "record_id" not in reports.columns:
        reports = reports.withColumnRenamed("line_id", "record_id")
    return schemas.conform_to_schema(reports, schemas.RAW_REPORTS, path)
