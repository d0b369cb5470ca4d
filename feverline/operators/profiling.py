"""Data profiling for raw reports, before state filtering, imputation or text normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from feverline.functions import ColumnOrName
from feverline.functions.aggregates import mean, total
from feverline.functions.numbers import bin_edges, finite, round_half_even
from feverline.functions.units import kelvin_to_celsius
from feverline.operators.cleaning import (
    DEFAULT_STATE_FILTER,
    parse_measures,
    state_matches,
)
from feverline.primitives.ordering import descending, add_row_numbers, top_n
from feverline.primitives.quantiles import column_quantiles
from feverline.schemas import REPORT_FIELDS, SERIES_KEYS
from feverline.sources.scratch import materialise_to_parquet

MEASURES = ("cases", "deaths", "temp", "preci", "lai")
QUARTILE_PERCENTS = (25, 50, 75)


class Profile:
    """Profiling tables built from sums, counts and min/max values of the raw reports.

    Each table is rolled up from per-group aggregates. If `shared` is true, these are materialised
    in one pass and reused by all tables; otherwise each table reads only the columns it needs.
    """

    def __init__(self, raw: DataFrame, shared: bool = False) -> None:
        self.raw = raw
        self._shared = (
            materialise_to_parquet(
                _aggregate_totals(raw, ["state_ut", *SERIES_KEYS, "year"])
            )
            if shared
            else None
        )

    def overview(self) -> DataFrame:
        """Return a single row with the record count, coverage, totals and null count."""
        missing_cells = sum(
            col("records") - col(f"with_{name}") for name in REPORT_FIELDS
        )
        return self._per("state_ut", *SERIES_KEYS).agg(
            _count("records").alias("records"),
            count_distinct("state_ut").alias("states"),
            *_coverage_aggregates(),
            total("total_cases").alias("total_cases"),
            total("total_deaths").alias("total_deaths"),
            _count(missing_cells).alias("missing_cells"),
        )

    def state_overview(self, state_filter: str = DEFAULT_STATE_FILTER) -> DataFrame:
        """Return the record count, coverage and filter match flag for each raw state spelling."""
        matches_filter = state_matches(state_filter).alias("kept")
        states = (
            self._per("state_ut", *SERIES_KEYS)
            .dropna(subset=["state_ut"])
            .groupBy("state_ut")
        )
        return states.agg(
            matches_filter, F.sum("records").alias("records"), *_coverage_aggregates()
        )

    def null_profile(self, only_incomplete: bool = False) -> DataFrame:
        """Return the data type and the null and non-null counts of each report field."""
        dtypes = dict(parse_measures(self.raw).dtypes)
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                lit(dtypes[name]).alias("data_type"),
                (_count("records") - _count(f"with_{name}")).alias("missing"),
                _count(f"with_{name}").alias("present"),
            )
            for name in REPORT_FIELDS
        ]
        profile = self._per().agg(inline(array(*column_stats)))
        return profile.filter("missing > 0") if only_incomplete else profile

    def disease_counts(self) -> DataFrame:
        """Return the record count per disease, most frequent first."""
        ranked = add_row_numbers(
            self._records_per_disease(), [*descending("records"), "disease"]
        )
        return ranked.orderBy("ranking")

    def top_diseases(self, limit: int = 8) -> DataFrame:
        """Return the diseases with the most records."""
        return top_n(self._records_per_disease(), [desc("records"), "disease"], limit)

    def yearly_totals(self) -> DataFrame:
        """Return total cases per year, including reports with an invalid month or day."""
        return self._cases_per("year").orderBy("year")

    def top_states(self, limit: int = 10) -> DataFrame:
        """Return the states with the most cases."""
        return top_n(
            self._cases_per("state_ut"), [desc("total_cases"), "state_ut"], limit
        )

    def climate_ranges(self) -> DataFrame:
        """Return a single row with min and max temperature and rainfall, to check their units."""
        min_temp = F.min("min_temp")
        max_temp = F.max("max_temp")
        return self._per().agg(
            min_temp.alias("min_kelvin"),
            max_temp.alias("max_kelvin"),
            kelvin_to_celsius(min_temp).alias("min_celsius"),
            kelvin_to_celsius(max_temp).alias("max_celsius"),
            F.min("min_preci").alias("min_preci"),
            F.max("max_preci").alias("max_preci"),
        )

    def temperature_histogram(self, bins: int = 30) -> DataFrame:
        """Return a `histogram` of temperatures in degrees Celsius over their observed range."""
        temp_range = (
            self.climate_ranges().select("min_celsius", "max_celsius").fillna(0).first()
        )
        return histogram(
            self.raw, kelvin_to_celsius(finite("temp")), bin_edges(*temp_range, bins)
        )

    def _per(self, *keys: str) -> DataFrame:
        """Return aggregates at the grain of `keys` or finer."""
        return (
            _aggregate_totals(self.raw, keys) if self._shared is None else self._shared
        )

    def _records_per_disease(self) -> DataFrame:
        diseases = self._per("disease").dropna(subset=["disease"]).groupBy("disease")
        return diseases.agg(F.sum("records").alias("records"))

    def _cases_per(self, column: str) -> DataFrame:
        grouped = self._per(column).dropna(subset=[column]).groupBy(column)
        return grouped.agg(total("total_cases").alias("total_cases"))


def _aggregate_totals(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_max_columns = ("year", "temp", "preci")
    return (
        parse_measures(raw)
        .groupBy(*keys)
        .agg(
            count("*").alias("records"),
            *[count(name).alias(f"with_{name}") for name in REPORT_FIELDS],
            *[F.sum(name).alias(f"total_{name}") for name in ("cases", "deaths")],
            *[F.min(name).alias(f"min_{name}") for name in min_max_columns],
            *[F.max(name).alias(f"max_{name}") for name in min_max_columns],
        )
    )


def _count(counts: ColumnOrName) -> Column:
    return coalesce(F.sum(counts), lit(0))


def _coverage_aggregates() -> list[Column]:
    return [
        count_distinct("district").alias("districts"),
        count_distinct("disease").alias("diseases"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    ]


def describe(
    raw: DataFrame, measures: Sequence[str] = MEASURES, decimals: int = 3
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each measure."""
    parsed = parse_measures(raw)
    quartiles = column_quantiles(
        parsed, measures, [percent / 100 for percent in QUARTILE_PERCENTS]
    )

    def summarise_measure(name: str) -> Column:
        q1, median, q3 = (
            lit(value).cast("double") for value in quartiles.get(name, [None] * 3)
        )
        stats = {
            "mean": mean(name),
            "std": stddev_samp(name),
            "min_value": F.min(name),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": F.max(name),
        }
        return struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            *[
                round_half_even(stat, decimals).alias(label)
                for label, stat in stats.items()
            ],
        )

    return parsed.agg(inline(array(*map(summarise_measure, measures))))


def approximate_quartiles(
    raw: DataFrame, measures: Sequence[str] = MEASURES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles in a single pass, with a relative rank error of at most 1 / `accuracy`."""
    probabilities = [percent / 100 for percent in QUARTILE_PERCENTS]
    sketches = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in measures
    ]
    return (
        parse_measures(raw)
        .agg(inline(array(*sketches)))
        .select("*", posexplode(lit(list(QUARTILE_PERCENTS))).alias("index", "percent"))
        .select(
            "measure",
            "percent",
            "value_count",
            get("estimates", "index").alias("estimate"),
        )
    )


def approximate_coverage(raw: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count records exactly and estimate distinct districts and series, per state and year.

    Only HyperLogLog sketches of at most 2^`sketch_bits` bytes are shuffled. At 15 bits the standard
    error is 0.6%, and small counts are nearly exact.
    """

    def estimate_distinct(*columns: str) -> Column:
        all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        sketch = hll_sketch_agg(when(all_non_null, xxhash64(*columns)), sketch_bits)
        return hll_sketch_estimate(sketch)

    return (
        raw.dropna(subset=["state_ut", "year"])
        .groupBy("state_ut", "year")
        .agg(
            count("*").alias("records"),
            estimate_distinct("district").alias("districts"),
            estimate_distinct("district", "disease").alias("series"),
        )
    )


def distinct_values(raw: DataFrame) -> DataFrame:
    """Number the distinct districts in code point order and the diseases by first appearance."""
    entries = (
        raw.unpivot("record_id", ["district", "disease"], "column_name", "entry")
        .dropna()
        .groupBy("column_name", "entry")
        .agg(F.min("record_id").alias("first_record_id"))
    )
    disease_order = when(col("column_name") == "disease", col("first_record_id"))
    return add_row_numbers(entries, [disease_order, "entry"], by=["column_name"])


def histogram(df: DataFrame, values: Column, edges: Sequence[float]) -> DataFrame:
    """Count the values in each bin, returning no rows if there are no non-null values.

    `edges` must span all values. Bins include their lower edge; the last also includes its upper.
    """
    cumulative_counts = array(
        *[count_if(col("value") >= edge) for edge in edges[:-1]], lit(0)
    )
    return (
        df.select(values.alias("value"))
        .agg(cumulative_counts.alias("reaching"), lit(list(edges)).alias("edges"))
        .filter("reaching[0] > 0")
        .withColumn("bin", explode(sequence(lit(0), lit(len(edges) - 2))))
        .selectExpr(
            "bin",
            "edges[bin] AS lower_edge",
            "edges[bin + 1] AS upper_edge",
            "reaching[bin] - reaching[bin + 1] AS records",
        )
    )


def first_reports(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first reports in file order, as a preview of the input data."""
    return top_n(raw, ["record_id"], limit).select(
        "ranking", "record_id", *REPORT_FIELDS
    )
