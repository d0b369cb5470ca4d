"""District name standardisation and fuzzy-match suggestions for unmatched names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    length,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    when,
)

from feverline.functions.text import name_key
from feverline.primitives.joins import lookup_join
from feverline.sources.scratch import checkpoint


def correct_spellings(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Correct district names by exact match on `spellings`. Mappings are not transitive."""
    replacements = spellings.selectExpr(
        "spelling AS district", "district AS _replacement"
    )
    return (
        lookup_join(df, replacements.dropna(), ["district"])
        .withColumn("district", coalesce("_replacement", "district"))
        .drop("_replacement")
    )


def get_official_names(allowlist: DataFrame) -> DataFrame:
    """Return the distinct, non-null district names in the allowlist."""
    return allowlist.select("district").dropna().distinct()


def build_spelling_lookup(spellings: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Map each `district` value that is allowlisted after correction to its `_official` name."""
    known_names = (
        allowlist.select("district")
        .union(spellings.select("spelling"))
        .dropna()
        .distinct()
    )
    corrected = correct_spellings(
        known_names.withColumn("_written", col("district")), spellings
    )
    matched = lookup_join(
        corrected, get_official_names(allowlist), ["district"], "left_semi"
    )
    return matched.selectExpr("_written AS district", "district AS _official")


def filter_official_districts(
    df: DataFrame, spellings: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Correct district spellings and keep the rows that then exactly match the allowlist.

    The two lookup tables are combined first, so the input is joined only once.
    """
    matched = lookup_join(
        df, build_spelling_lookup(spellings, allowlist), ["district"], "inner"
    )
    return matched.withColumn("district", col("_official")).drop("_official")


def summarise_matched_districts(
    reports: DataFrame, spellings: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Count the spellings and reports for each district kept by `filter_official_districts`."""
    spelling_counts = (
        reports.groupBy("district").count().withColumn("spelling", col("district"))
    )
    corrected_count = when(col("spelling") != col("district"), col("count")).otherwise(
        0
    )
    return (
        filter_official_districts(spelling_counts, spellings, allowlist)
        .groupBy("district")
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("reports"),
            F.sum(corrected_count).alias("repaired_reports"),
        )
        .orderBy("district")
    )


def find_unmatched_spellings(
    reports: DataFrame, spellings: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Count the `reports` for each non-null `spelling` dropped by `filter_official_districts`."""
    spelling_counts = reports.dropna(subset=["district"]).groupBy("district").count()
    unmatched = lookup_join(
        spelling_counts,
        build_spelling_lookup(spellings, allowlist),
        ["district"],
        "left_anti",
    )
    return unmatched.selectExpr("district AS spelling", "count AS reports")


def suggest_spellings(
    reports: DataFrame, spellings: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Suggest the closest official name within edit distance 1 for each unmatched spelling.

    Case and surrounding whitespace are ignored. `candidates` counts the tied matches, and
    `suggestion` is the first in sort order. To avoid pairwise comparison, both sides are joined on
    deletion signatures, which two names share only if they are at most one edit apart.
    """
    unmatched = checkpoint(find_unmatched_spellings(reports, spellings, allowlist))
    official = get_official_names(allowlist).withColumn("key", name_key("district"))
    max_key_length = official.agg(F.max(length("key"))).scalar()

    official_signatures = (
        official.select(
            "district",
            explode(_deletion_signatures("shorter", "longer")).alias("signature"),
        )
        .groupBy("signature")
        .agg(F.min("district").alias("suggestion"), count("*").alias("candidates"))
    )
    unmatched_signatures = (
        unmatched.withColumn("key", name_key("spelling"))
        .filter(length("key") <= max_key_length + 1)
        .select(
            "spelling",
            explode(_deletion_signatures("longer", "shorter")).alias("signature"),
        )
    )
    best_matches = (
        lookup_join(unmatched_signatures, official_signatures, ["signature"], "inner")
        .groupBy(
            "spelling",
            (col("signature.relation") != "equal").cast("int").alias("edits"),
        )
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.sum("candidates").alias("candidates"),
        )
        .groupBy("spelling")
        .agg(F.min(struct("edits", "suggestion", "candidates")).alias("best"))
    )
    return (
        unmatched.join(best_matches, "spelling", "left")
        .select(
            "spelling", "reports", "best.suggestion", "best.edits", "best.candidates"
        )
        .fillna({"candidates": 0})
    )


def _deletion_signatures(full_key_relation: str, deletion_relation: str) -> Column:
    """Build the distinct signatures of `key`, labelled by how the official name would differ.

    Keys that differ by one substitution match after deleting that position from both. Keys that
    differ by one insertion match after deleting the extra character from the longer key.
    """
    key = col("key")

    def build_signature(
        relation: str, text: Column, position: Column = lit(0)
    ) -> Column:
        return struct(
            lit(relation).alias("relation"), position.alias("place"), text.alias("text")
        )

    def build_deletions(position: Column) -> Column:
        variant = overlay(key, lit(""), position, 1)
        return array(
            build_signature("altered", variant, position),
            build_signature(deletion_relation, variant),
        )

    positions = array_remove(sequence(lit(0), length(key)), 0)
    full_key_signatures = array(
        build_signature("equal", key), build_signature(full_key_relation, key)
    )
    return array_distinct(
        concat(full_key_signatures, flatten(transform(positions, build_deletions)))
    )
