"""Jobs that clean raw reports and rank districts by outbreak risk.

`reports` is any path accepted by `ingest.load_reports`. Omitted lookup paths default to the
built-in Tamil Nadu lookup tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, left, lit, md5, regexp_replace

from feverline import schemas
from feverline.functions.numbers import count_null_columns
from feverline.functions.text import name_key
from feverline.jobs import JobResult, finish_job
from feverline.jobs.ingest import load_reports
from feverline.operators import cleaning, risk
from feverline.operators.census import mark_in_census
from feverline.operators.cleaning import DEFAULT_STATE_FILTER
from feverline.operators.districts import filter_official_districts
from feverline.primitives.concurrency import run_concurrently
from feverline.sources.files import require_no_input_overwrite
from feverline.sources.lookups import (
    read_allowed_districts,
    read_census,
    read_spellings,
)
from feverline.sources.scratch import checkpoint
from feverline.sources.tables import read_csv, write_csv, write_parquet

_RANKING_COLUMNS = ("district", "reports", "ors", "risk_level")


def clean_reports(
    spark: SparkSession,
    reports: str,
    output: str,
    census: str | None = None,
    state_filter: str = DEFAULT_STATE_FILTER,
) -> JobResult:
    """Clean reports for the matching states and write them as CSV, sorted by series and date."""
    return _clean_and_save(spark, reports, output, census, state_filter)[0]


def _clean_and_save(
    spark: SparkSession,
    reports: str,
    output: str,
    census: str | None,
    state_filter: str,
) -> tuple[JobResult, DataFrame]:
    """Run the cleaning job and also return its unsorted rows, which are cheaper to read than CSV."""
    require_no_input_overwrite(spark, output, reports, census)
    raw = load_reports(spark, reports)
    flagged = cleaning.parse_reports(
        raw.withColumn("kept", cleaning.state_matches(state_filter))
    )
    case_frequencies = cleaning.CaseFrequencies(flagged, kept=col("kept"))
    parsed = flagged.filter("kept").drop("kept", "temp")
    parsed = parsed.withColumn("gaps_before", count_null_columns(parsed.columns))
    enriched, window = cleaning.prepare_rolling_inputs(
        parsed, read_census(spark, census), tally=case_frequencies
    )
    observation = Observation()
    cleaned = cleaning.add_calendar_columns(
        cleaning.add_rolling_mean(enriched, window)
    ).observe(
        observation,
        count("*").alias("rows"),
        F.sum("gaps_before").alias("before"),
        F.sum(count_null_columns(schemas.CLEAN_REPORTS.keys() & parsed.columns)).alias(
            "after"
        ),
    )
    write_csv(cleaned.select(*schemas.CLEAN_REPORTS), output)
    result = finish_job(
        "clean",
        read_csv(spark, output, schemas.CLEAN_REPORTS),
        loaded_rows=case_frequencies.reports(only_kept=False),
        filtered_rows=observation.get["rows"],
        missing_cells_before=observation.get["before"] or 0,
        saved_rows=observation.get["rows"],
        missing_cells_after=observation.get["after"] or 0,
    )
    return result, enriched


def curate_reports(
    spark: SparkSession,
    reports: str,
    output: str,
    census: str | None = None,
    spellings: str | None = None,
    allowed: str | None = None,
    state_filter: str = DEFAULT_STATE_FILTER,
) -> JobResult:
    """Clean reports, standardise district names, filter to official districts and write as CSV.

    The list of retained districts is written to `<output>_districts`.
    """
    districts_path = f"{output.rstrip('/')}_districts"
    for path in (output, districts_path):
        require_no_input_overwrite(spark, path, reports, census, spellings, allowed)
    raw = load_reports(spark, reports)
    census_df = read_census(spark, census)
    lookups = read_spellings(spark, spellings), read_allowed_districts(spark, allowed)
    filtered = cleaning.filter_state(raw, state_filter)
    _, metrics = run_concurrently(
        spark,
        lambda: write_csv(
            cleaning.curate(raw, census_df, *lookups, state_filter), output
        ),
        lambda: _save_district_list(filtered, census_df, *lookups, districts_path),
    )
    return finish_job(
        "curate", read_csv(spark, output, schemas.CURATED_REPORTS), **metrics
    )


def _save_district_list(
    reports: DataFrame,
    census: DataFrame,
    spellings: DataFrame,
    allowed: DataFrame,
    path: str,
) -> dict[str, int]:
    """Write report counts per official district and return name standardisation metrics."""
    district_counts = checkpoint(
        mark_in_census(reports.groupBy("district").count(), census)
    )
    metrics_before = district_counts.selectExpr(
        "sum(count) AS rows_before_repair",
        "sum(count) FILTER (WHERE NOT in_census) AS rows_without_census",
    )
    grouped = filter_official_districts(district_counts, spellings, allowed).groupBy(
        "district"
    )
    official_counts = checkpoint(grouped.agg(F.sum("count").alias("reports")))
    write_csv(official_counts.orderBy("district"), path)
    metrics_after = official_counts.selectExpr(
        "sum(reports) AS rows_after_repair", "count(*) AS districts_kept"
    )
    return (
        metrics_before.fillna(0).first().asDict()
        | metrics_after.fillna(0).first().asDict()
    )


def clean_every_state(
    spark: SparkSession,
    reports: str,
    output: str,
    census: str | None = None,
    only_state: str | None = None,
) -> JobResult:
    """Clean reports using per-state statistics and write Parquet partitioned by state and year.

    With `only_state`, that state's entire partition is overwritten, removing years no longer in the
    input. Other partitions are unchanged. The result contains only the rows written by this run.
    """
    require_no_input_overwrite(spark, output, reports, census)
    raw = load_reports(spark, reports)
    partition_columns = ["state_folder", "year"]
    if only_state is not None:
        state_key = name_key(lit(only_state))
        raw = raw.filter(name_key("state_ut") == state_key)
        partition_value = (
            spark.range(0, 1, 1, 1).select(_state_folder_name(state_key)).first()[0]
        )
        output = f"{output}/state_folder={partition_value}"
        partition_columns = ["year"]
    cleaned = cleaning.clean_by_state(raw, read_census(spark, census))
    if "state_folder" in partition_columns:
        cleaned = cleaned.withColumn(
            "state_folder", _state_folder_name(col("state_key"))
        )
    stored = write_parquet(cleaned, output, partition_columns).select(
        *schemas.STATE_REPORTS
    )
    return finish_job("clean every state", stored, saved_rows=stored.count())


def _state_folder_name(state_key: Column) -> Column:
    """Build a readable, path-safe, unique partition value for any key, even an empty or long one."""
    slug = left(regexp_replace(state_key, "[^a-z0-9]+", "_"), lit(40))
    return concat_ws("-", slug, left(md5(state_key), lit(12)))


def rank_districts(
    spark: SparkSession,
    reports: str,
    output: str,
    census: str | None = None,
    state_filter: str = DEFAULT_STATE_FILTER,
) -> JobResult:
    """Clean and write the reports, then return their districts ranked by outbreak risk."""
    clean_result, enriched = _clean_and_save(
        spark, reports, output, census, state_filter
    )
    scores = risk.compute_risk_scores(enriched).select(*_RANKING_COLUMNS)
    return JobResult(risk.rank_scores(scores).orderBy("ranking"), clean_result.figures)


def rank_every_state(
    spark: SparkSession,
    reports: str,
    output: str,
    census: str | None = None,
    state_filter: str | None = None,
    limit: int | None = None,
) -> JobResult:
    """Rank districts within each state and write the rankings partitioned by state.

    Imputation and risk factor scaling are done per state, so each state's ranking is independent.
    All states and districts are included by default.
    """
    require_no_input_overwrite(spark, output, reports, census)
    raw = load_reports(spark, reports)
    group_keys = ["state_key"]
    parsed = cleaning.parse_with_state_key(
        cleaning.filter_state(raw, state_filter or "")
    )
    enriched = cleaning.impute_and_enrich(
        parsed, read_census(spark, census), group_keys
    )
    ranked = risk.rank_scores(
        risk.compute_risk_scores(enriched, group_keys).select(
            *group_keys, *_RANKING_COLUMNS
        ),
        group_keys,
    )
    if limit is not None:
        ranked = ranked.filter(col("ranking") <= limit)
    output_df = ranked.withColumn("state_folder", _state_folder_name(col("state_key")))
    sorted_df = output_df.sortWithinPartitions("state_folder", "ranking")
    stored = write_parquet(sorted_df, output, ["state_folder"]).drop("state_folder")
    return finish_job("rank every state", stored, listed_districts=stored.count())
