"""Apply late-arriving corrections to raw reports and compute the changes to the clean table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, struct, when

from feverline.operators.cleaning import (
    CLIMATE_COLUMNS,
    nullify_non_finite,
    clean_typed_reports,
)
from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import top_n_per_group
from feverline.schemas import CLEAN_REPORTS, CORRECTIONS, RAW_REPORTS, SERIES_KEYS

# A change to any of these clean columns requires downstream consumers to reload the row.
TRACKED_COLUMNS = (
    "district",
    "disease",
    "date",
    "cases",
    "deaths",
    "cases_per_100k",
    "cases_4wk_avg",
)


def to_base_versions(raw: DataFrame) -> DataFrame:
    """Convert raw reports to the corrections schema, as versions that any correction supersedes."""
    base_metadata = {
        "correction_id": lit(None).cast(CORRECTIONS["correction_id"]),
        "corrected_at": lit(None).cast(CORRECTIONS["corrected_at"]),
        "change_type": lit("upsert"),
    }
    return nullify_non_finite(raw).withColumns(base_metadata).select(*CORRECTIONS)


def get_latest_versions(versions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the latest version of each corrected report, by `corrected_at`, then `correction_id`.

    Deletes are kept as tombstones, so an older correction in a later batch cannot restore a report.
    Upserting the result is therefore idempotent and independent of the order and batching of the
    corrections. Base versions are always superseded, so they are filtered out up front.
    """
    prior_corrections = versions.filter("correction_id IS NOT NULL")
    candidates = lookup_join(
        prior_corrections,
        corrections.select("record_id").distinct(),
        ["record_id"],
        "left_semi",
    )
    candidates = candidates.unionByName(nullify_non_finite(corrections))
    newest_first = [desc_nulls_last("corrected_at"), desc_nulls_last("correction_id")]
    return top_n_per_group(candidates, ["record_id"], newest_first, 1, "_place").drop(
        "_place"
    )


def get_active_reports(versions: DataFrame) -> DataFrame:
    """Return the raw reports that are not deleted, each with its `correction_id`, if any."""
    return versions.filter("change_type != 'delete'").select(
        *RAW_REPORTS, "correction_id"
    )


def find_affected_series(
    corrections: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the distinct series keys of the corrected reports in either `old` or `new`."""
    record_keys = old.select("record_id", *SERIES_KEYS).union(
        new.select("record_id", *SERIES_KEYS)
    )
    corrected_ids = corrections.select("record_id").distinct()
    return (
        lookup_join(record_keys, corrected_ids, ["record_id"], "left_semi")
        .select(*SERIES_KEYS)
        .distinct()
    )


def clean_series(
    typed: DataFrame, census: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    """Clean a subset of complete series, using the climate medians of the full dataset.

    `filled` flags the imputed climate values, so that `reimpute_climate` can update them later.
    """
    null_flags = struct(*[col(name).isNull().alias(name) for name in CLIMATE_COLUMNS])
    imputed = reimpute_climate(typed.withColumn("filled", null_flags), medians)
    return clean_typed_reports(imputed, census).select(*CLEAN_REPORTS, "filled")


def reimpute_climate(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Replace each climate value flagged in `filled` with its median, or null if none is given."""
    return df.withColumns(
        {
            name: when(col("filled")[name], medians.get(name)).otherwise(col(name))
            for name in CLIMATE_COLUMNS
        }
    )


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two clean tables on `TRACKED_COLUMNS`, returning each `insert`, `update` and `delete`.

    Inserts and updates carry the new values; deletes carry the old ones.
    """
    tracked_values = struct(*TRACKED_COLUMNS)
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old.select("record_id", tracked_values.alias("before"))
        .join(
            new.select("record_id", tracked_values.alias("after")), "record_id", "full"
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "record_id",
            change_type.alias("change"),
            coalesce(after, before).alias("values"),
        )
        .select("record_id", "change", "values.*")
    )
