"""Composable transformations from raw reports to the clean and curated tables.

`clean_reports` and `curate` run all steps. A caller that needs only some columns can chain just the
steps that produce them, and gets the same values.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from feverline import schemas
from feverline.functions.dates import date_from_parts, quarter_of_month, season_of_month
from feverline.functions.numbers import finite, parse_number, round_half_even
from feverline.functions.text import name_key
from feverline.functions.units import kelvin_to_celsius
from feverline.operators.census import CensusLookup
from feverline.operators.districts import filter_official_districts
from feverline.primitives.concurrency import run_concurrently
from feverline.primitives.joins import can_broadcast, lookup_join
from feverline.primitives.ordering import SlidingWindow, nulls_last, top_n
from feverline.primitives.quantiles import column_medians, group_medians
from feverline.schemas import SERIES_KEYS
from feverline.sources.scratch import checkpoint, materialise_to_parquet

DEFAULT_STATE_FILTER = "Tamil"
CLIMATE_COLUMNS = ("temp_celsius", "rainfall_mm", "leaf_area_index")
ROLLING_WINDOW_ROWS = 4

# Maps raw column names to their names in the clean table.
COLUMN_RENAMES = {
    "week_of_outbreak": "week_label",
    "state_ut": "state",
    "preci": "rainfall_mm",
    "lai": "leaf_area_index",
}

PREVIEW_COLUMNS = (
    "record_id",
    "district",
    "disease",
    "year",
    "mon",
    "cases",
    "temp_celsius",
    "rainfall_mm",
    "density_per_sqkm",
    "cases_per_100k",
)


def state_matches(pattern: str = DEFAULT_STATE_FILTER) -> Column:
    """Return a predicate that searches `state_ut` for the regular expression, ignoring case."""
    return col("state_ut").rlike(f"(?iu){pattern}")


def filter_state(raw: DataFrame, pattern: str = DEFAULT_STATE_FILTER) -> DataFrame:
    """Return the raw reports whose state matches `pattern`. Null states never match."""
    return raw.filter(state_matches(pattern))


def nullify_non_finite(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in the raw double columns."""
    double_columns = [
        name for name, dtype in schemas.REPORT_FIELDS.items() if dtype == "double"
    ]
    return raw.withColumns({name: finite(name) for name in double_columns})


def parse_measures(raw: DataFrame) -> DataFrame:
    """Parse raw measures, including `cases`, to finite doubles or null, keeping names and units."""
    return nullify_non_finite(raw).withColumn("cases", parse_number("cases"))


def parse_reports(raw: DataFrame) -> DataFrame:
    """Parse and rename raw columns, and add `temp_celsius` and `date`. Extra columns are kept."""
    schemas.require_columns(raw, schemas.RAW_REPORTS, "the raw report table")
    derived_columns = {
        "temp_celsius": round_half_even(kelvin_to_celsius("temp"), 2),
        "date": date_from_parts("year", "mon", "day"),
    }
    # Rename every field, even to itself, to normalise the case of headers such as `Disease`.
    renames = {name: COLUMN_RENAMES.get(name, name) for name in schemas.REPORT_FIELDS}
    return parse_measures(raw).withColumnsRenamed(renames).withColumns(derived_columns)


class CaseFrequencies:
    """Report counts by series and `cases` value, checkpointed in a single pass on first use.

    Reports that fail the `kept` predicate are counted in the same pass, but otherwise ignored.
    """

    def __init__(
        self,
        typed: DataFrame,
        group_keys: Sequence[str] = (),
        kept: Column | None = None,
    ) -> None:
        self.series = [*group_keys, *SERIES_KEYS]
        kept = lit(True) if kept is None else kept
        keys = [
            when(col("kept"), col(name)).alias(name) for name in (*self.series, "cases")
        ]
        self._counts = typed.withColumn("kept", kept).groupBy("kept", *keys).count()
        self._stored, self._lock = None, threading.Lock()

    def reports(self, only_kept: bool = True) -> int:
        """Return the number of reports, by default only those that satisfy `kept`."""
        counts = self._rows().filter("kept") if only_kept else self._rows()
        return counts.agg(F.sum("count")).first()[0] or 0

    def medians(self) -> DataFrame:
        """Return the median `cases` for each series."""
        series_counts = self._rows().dropna(subset=self.series)
        return group_medians(series_counts, self.series, ["cases"], copies="count")

    def _rows(self) -> DataFrame:
        with self._lock:
            if self._stored is None:
                self._stored = checkpoint(self._counts)
        return self._stored


def impute_counts(
    typed: DataFrame,
    group_keys: Sequence[str] = (),
    tally: CaseFrequencies | None = None,
) -> DataFrame:
    """Impute missing cases with the series median, and missing deaths with 0.

    Cases stay null if a series key is null or the series has no case counts. The medians are
    materialised to avoid recomputing them when the result is reused. If they are too large to
    broadcast, only the few reports with null cases are shuffled, at the cost of a second scan.
    """
    tally = tally or CaseFrequencies(typed, group_keys)
    medians = materialise_to_parquet(tally.medians()).withColumnRenamed(
        "cases", "_median"
    )

    def impute_cases(reports: DataFrame, median_lookup: DataFrame) -> DataFrame:
        joined = lookup_join(reports, median_lookup, tally.series)
        return joined.withColumn("cases", coalesce("cases", "_median")).drop("_median")

    typed = typed.fillna({"deaths": 0.0})
    if can_broadcast(medians):
        return impute_cases(typed, broadcast(medians))
    return typed.filter("cases IS NOT NULL").unionByName(
        impute_cases(typed.filter("cases IS NULL"), medians)
    )


def impute_missing(
    typed: DataFrame,
    group_keys: Sequence[str] = (),
    tally: CaseFrequencies | None = None,
) -> DataFrame:
    """Apply `impute_counts` and impute each climate column with its global or per-group median."""

    def compute_climate_medians() -> DataFrame | dict[str, float]:
        if group_keys:
            return materialise_to_parquet(
                group_medians(typed, group_keys, CLIMATE_COLUMNS)
            )
        return column_medians(typed, CLIMATE_COLUMNS)

    imputed, medians = run_concurrently(
        typed.sparkSession,
        lambda: impute_counts(typed, group_keys, tally),
        compute_climate_medians,
    )
    if not group_keys:
        return imputed.fillna(medians)
    return (
        lookup_join(
            imputed,
            medians.select(*group_keys, struct(*CLIMATE_COLUMNS).alias("_medians")),
            group_keys,
        )
        .withColumns(
            {name: coalesce(name, f"_medians.{name}") for name in CLIMATE_COLUMNS}
        )
        .drop("_medians")
    )


def impute_and_enrich(
    typed: DataFrame,
    census: DataFrame,
    group_keys: Sequence[str] = (),
    tally: CaseFrequencies | None = None,
) -> DataFrame:
    """Apply `impute_missing`, then add the census columns and `cases_per_100k`."""
    imputed, census_lookup = run_concurrently(
        typed.sparkSession,
        lambda: impute_missing(typed, group_keys, tally),
        lambda: CensusLookup(census),
    )
    return census_lookup.enrich(imputed)


def add_calendar_columns(reports: DataFrame) -> DataFrame:
    """Add `season` and `quarter`. Both depend only on the month, so invalid days have no effect."""
    calendar_columns = {
        "season": season_of_month("mon"),
        "quarter": quarter_of_month("mon"),
    }
    return reports.withColumns(calendar_columns)


def output_sort_order() -> list[Column]:
    """Return the output sort order: series keys, date parts, then arrival order, all nulls last."""
    return [
        asc_nulls_last(name)
        for name in (*SERIES_KEYS, "year", "mon", "day", "record_id")
    ]


def build_series_window(
    reports: DataFrame, group_keys: Sequence[str] = (), row_count: int | None = None
) -> SlidingWindow:
    """Build the rolling mean window, partitioned by series and sorted as in `output_sort_order`."""
    sort_keys = [
        *nulls_last("year"),
        *nulls_last("mon"),
        *nulls_last("day"),
        "record_id",
    ]
    partition_keys = [*group_keys, *SERIES_KEYS]
    preceding_rows = ROLLING_WINDOW_ROWS - 1
    return SlidingWindow(
        reports, partition_keys, sort_keys, preceding_rows, row_count=row_count
    )


def add_rolling_mean(
    reports: DataFrame, window: SlidingWindow | None = None
) -> DataFrame:
    """Add `cases_4wk_avg`: mean cases over the current and three preceding reports in the series.

    Despite the name, the frame spans rows, not weeks; see `timelines.weekly_series` for a calendar
    average. `window` may come from `build_series_window` on the same reports at an earlier, cheaper
    stage.
    """
    has_series_keys = col("district").isNotNull() & col("disease").isNotNull()

    def compute_rolling_mean(window_spec: WindowSpec) -> dict[str, Column]:
        mean_cases = avg("cases").over(
            window_spec.rowsBetween(1 - ROLLING_WINDOW_ROWS, 0)
        )
        return {"cases_4wk_avg": when(has_series_keys, round_half_even(mean_cases, 2))}

    return (window or build_series_window(reports)).add(reports, compute_rolling_mean)


def prepare_rolling_inputs(
    typed: DataFrame,
    census: DataFrame,
    group_keys: Sequence[str] = (),
    tally: CaseFrequencies | None = None,
) -> tuple[DataFrame, SlidingWindow]:
    """Run `impute_and_enrich` and `build_series_window` concurrently on shared case frequencies."""
    tally = tally or CaseFrequencies(typed, group_keys)
    enriched, window = run_concurrently(
        typed.sparkSession,
        lambda: impute_and_enrich(typed, census, group_keys, tally),
        lambda: build_series_window(typed, group_keys, tally.reports()),
    )
    return enriched, window


def clean_typed_reports(
    typed: DataFrame, census: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Run every cleaning step after parsing. Medians and series are scoped to each group.

    The result is sorted by `group_keys`, then by `output_sort_order`.
    """
    return add_calendar_columns(
        add_rolling_mean(*prepare_rolling_inputs(typed, census, group_keys))
    )


def clean_reports(
    raw: DataFrame, census: DataFrame, state_filter: str = DEFAULT_STATE_FILTER
) -> DataFrame:
    """Build the clean table: one row per raw report in a matching state, in `output_sort_order`."""
    typed = parse_reports(filter_state(raw, state_filter))
    return clean_typed_reports(typed, census).select(*schemas.CLEAN_REPORTS)


def parse_with_state_key(raw: DataFrame) -> DataFrame:
    """Parse reports, drop null states and add `state_key`, normalised for case and padding."""
    return (
        parse_reports(raw)
        .dropna(subset=["state"])
        .withColumn("state_key", name_key("state"))
    )


def clean_by_state(raw: DataFrame, census: DataFrame) -> DataFrame:
    """Build the clean table for all states, cleaning each `state_key` independently."""
    return clean_typed_reports(parse_with_state_key(raw), census, ["state_key"]).select(
        *schemas.STATE_REPORTS
    )


def curate(
    raw: DataFrame,
    census: DataFrame,
    spellings: DataFrame,
    allowed_districts: DataFrame,
    state_filter: str = DEFAULT_STATE_FILTER,
) -> DataFrame:
    """Build the curated table: clean rows for official districts, with standardised names.

    Keeps the raw Kelvin `temp` and the census area, and defaults the season to Post-Monsoon for
    invalid months. Names are standardised last, so medians, census figures and rolling means are
    based on the original spelling.
    """
    cleaned = clean_typed_reports(
        parse_reports(filter_state(raw, state_filter)), census
    )
    official = filter_official_districts(cleaned, spellings, allowed_districts)
    return official.fillna({"season": "Post-Monsoon"}).select(*schemas.CURATED_REPORTS)


def preview(reports: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of a clean table in `output_sort_order`."""
    return top_n(reports, output_sort_order(), limit).select(
        "ranking", *PREVIEW_COLUMNS
    )
