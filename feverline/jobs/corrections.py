"""Jobs that incrementally apply corrections to the stored raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from feverline import schemas
from feverline.jobs import JobResult, finish_job
from feverline.jobs.ingest import load_reports
from feverline.operators import corrections as versions
from feverline.operators.cleaning import (
    CLIMATE_COLUMNS,
    DEFAULT_STATE_FILTER,
    filter_state,
    parse_reports,
)
from feverline.primitives.concurrency import run_concurrently
from feverline.primitives.joins import lookup_join
from feverline.primitives.quantiles import column_medians
from feverline.sources import files
from feverline.sources.lookups import read_census
from feverline.sources.scratch import materialise_to_parquet
from feverline.sources.stored import MergeOnReadTable, StoredTable
from feverline.sources.tables import read_table, write_parquet

# The clean schema plus climate imputation flags and a hash of the census table and state filter.
_STORED_CLEAN_SCHEMA = {
    **schemas.CLEAN_REPORTS,
    "filled": f"struct<{', '.join(f'{name}: boolean' for name in CLIMATE_COLUMNS)}>",
    "basis": "bigint",
}


def read_corrected_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the active raw reports from the table maintained by `upsert_corrections`."""
    return versions.get_active_reports(_report_table(spark, output).read())


def upsert_corrections(
    spark: SparkSession, reports: str, corrections: str, output: str
) -> JobResult:
    """Upsert a batch of corrections into the report table at `output`, initialised from `reports`.

    The table is merge-on-read: the latest corrections are stored without rewriting the base data.
    """
    batch = read_table(spark, corrections, schemas.CORRECTIONS)
    merged = _merge_corrections(batch, reports, output)
    return finish_job(
        "correct", merged, corrections=batch.count(), stored_reports=merged.count()
    )


def refresh_clean_reports(
    spark: SparkSession,
    reports: str,
    corrections: str,
    output: str,
    census: str | None = None,
    state_filter: str = DEFAULT_STATE_FILTER,
) -> JobResult:
    """Apply corrections, update the clean table in `<output>/clean` and return its changed rows.

    Only series containing the old or new version of a corrected report are recomputed. A change to
    the census or state filter triggers a full refresh. Other rows are copied unsorted, with their
    imputed climate values updated to the new medians. Changes are appended to the change log in
    `<output>/changes` before the table is replaced. If interrupted, rerun the same batch: logging
    is at-least-once, so changes may be duplicated but are never lost.
    """
    census_df = read_census(spark, census)
    batch = read_table(spark, corrections, schemas.CORRECTIONS)
    table = StoredTable(spark, f"{output}/clean", schemas.to_ddl(_STORED_CLEAN_SCHEMA))
    census_digest = F.sum(xxhash64(*census_df.columns).cast("decimal(38, 0)"))
    config_hash = census_df.agg(xxhash64(census_digest, lit(state_filter))).first()[0]

    def parse_with_medians(raw: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        parsed = parse_reports(filter_state(raw, state_filter))
        return parsed, column_medians(parsed, CLIMATE_COLUMNS)

    def clean_rows(df: DataFrame, medians: dict[str, float]) -> DataFrame:
        return versions.clean_series(df, census_df, medians).withColumn(
            "basis", lit(config_hash)
        )

    def read_or_create_table() -> DataFrame:
        if not table.exists():
            table.replace(clean_rows(*parse_with_medians(load_reports(spark, reports))))
        return table.read()

    old_df, (new_df, medians) = run_concurrently(
        spark,
        read_or_create_table,
        lambda: parse_with_medians(
            _merge_corrections(batch, reports, f"{output}/reports")
        ),
    )
    unaffected_df = old_df.limit(0)
    if old_df.select("basis").head(1) == [(config_hash,)]:
        affected_keys = materialise_to_parquet(
            versions.find_affected_series(batch, old_df, new_df)
        )
        unaffected_df = lookup_join(
            old_df, affected_keys, schemas.SERIES_KEYS, "left_anti"
        )
        old_df = lookup_join(old_df, affected_keys, schemas.SERIES_KEYS, "left_semi")
        new_df = materialise_to_parquet(
            lookup_join(new_df, affected_keys, schemas.SERIES_KEYS, "left_semi")
        )
    new_df = materialise_to_parquet(clean_rows(new_df, medians))

    refresh_id = len(files.list_directory(spark, f"{output}/changes")) + 1
    changes = write_parquet(
        versions.compute_changes(old_df, new_df),
        f"{output}/changes/refresh={refresh_id}",
    )
    table.replace(versions.reimpute_climate(unaffected_df, medians).unionByName(new_df))
    change_counts = dict(sorted(changes.groupBy("change").count().collect()))
    return finish_job(
        "refresh", changes, cleaned_rows=new_df.count(), changed_rows=change_counts
    )


def _report_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, output, schemas.to_ddl(schemas.CORRECTIONS), ["record_id"]
    )


def _merge_corrections(batch: DataFrame, reports: str, output: str) -> DataFrame:
    spark = batch.sparkSession
    table = _report_table(spark, output)
    if not table.exists():
        table.upsert(versions.to_base_versions(load_reports(spark, reports)))
    table.upsert(versions.get_latest_versions(table.read(), batch))
    return read_corrected_reports(spark, output)
