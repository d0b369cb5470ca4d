"""Queries for report ingestion, cleaning, validation and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.jobs import clean, corrections, ingest
from feverline.operators import census, cleaning, districts, quality
from feverline.plans.dataset import Dataset
from feverline.sources.scratch import create_temp_path
from feverline.sources.tables import read_csv, write_csv


def ingest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV lines into one typed table of raw reports, using each file's header."""
    lines = Dataset(spark, data_dir).path("report_lines")
    return ingest.ingest_files(spark, lines, create_temp_path(spark, "ingest")).table


def rejected_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input lines that cannot be loaded, each with its rejection reason."""
    lines = Dataset(spark, data_dir).path("report_lines")
    return ingest.quarantine_lines(
        spark, lines, create_temp_path(spark, "quarantine")
    ).table


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its output table."""
    dataset = Dataset(spark, data_dir)
    output_path = create_temp_path(spark, "clean")
    reports, lookup = dataset.paths("outbreak_reports", "district_census")
    return clean.clean_reports(
        spark, reports, output_path, lookup, dataset.state_filter
    ).table


def curate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table: clean rows for official districts, with corrected names."""
    dataset = Dataset(spark, data_dir)
    output_path = create_temp_path(spark, "curated")
    reports, *lookups = dataset.paths(
        "outbreak_reports", "district_census", "district_spellings", "allowed_districts"
    )
    return clean.curate_reports(
        spark, reports, output_path, *lookups, dataset.state_filter
    ).table


def curated_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the curated districts, with counts of reports retained through name correction."""
    dataset = Dataset(spark, data_dir)
    return districts.summarise_matched_districts(dataset.typed(), *dataset.names())


def clean_every_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all states using per-state medians, partitioning the output by state and year."""
    reports, lookup = Dataset(spark, data_dir).paths(
        "outbreak_reports", "district_census"
    )
    return clean.clean_every_state(
        spark, reports, create_temp_path(spark, "states"), lookup
    ).table


def reload_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the clean table through CSV, parsing common null tokens as null."""
    output_path = create_temp_path(spark, "clean")
    write_csv(Dataset(spark, data_dir).cleaned(), output_path)
    return read_csv(spark, output_path, schemas.CLEAN_REPORTS, null_tokens=True)


def preview_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the clean table in output order."""
    return cleaning.preview(Dataset(spark, data_dir).enriched())


def upsert_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections (updates, inserts and deletes) to the raw reports."""
    inputs = Dataset(spark, data_dir).paths("outbreak_reports", "report_corrections")
    return corrections.upsert_corrections(
        spark, *inputs, create_temp_path(spark, "reports")
    ).table


def refresh_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the clean table that the corrections insert, update or delete."""
    dataset = Dataset(spark, data_dir)
    output_path = create_temp_path(spark, "refresh")
    *inputs, lookup = dataset.paths(
        "outbreak_reports", "report_corrections", "district_census"
    )
    job = corrections.refresh_clean_reports(
        spark, *inputs, output_path, lookup, dataset.state_filter
    )
    return job.table


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's quality issues that cleaning would silently fill, drop or double-count."""
    dataset = Dataset(spark, data_dir)
    return quality.find_quality_issues(
        dataset.raw(), dataset.census(), *dataset.names()
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, districts, missing values and failed census lookups at each cleaning stage."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_cleaning(
        dataset.raw(), dataset.census(), *dataset.names(), dataset.state_filter
    )


def missing_values_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before and after imputation."""
    return quality.audit_missing_values(Dataset(spark, data_dir).filtered())


def census_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census lookup with a join key and population density for each district."""
    return census.census_density(Dataset(spark, data_dir).census())


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List districts not in the census, with reports and cases affected by median imputation."""
    dataset = Dataset(spark, data_dir)
    return census.unmatched_districts(dataset.counted(), dataset.census())


def suggest_district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for unknown names at edit distance 1 from an official name."""
    dataset = Dataset(spark, data_dir)
    return districts.suggest_spellings(dataset.raw(), *dataset.names())
