"""The feature table: numeric features followed by one-hot indicators for district and disease."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, get, lit, posexplode

from feverline.primitives.joins import lookup_join
from feverline.primitives.ordering import add_row_numbers
from feverline.schemas import SERIES_KEYS, available_columns
from feverline.sources.scratch import checkpoint, materialise_to_parquet

BASIC_FEATURES = ("temp_celsius", "rainfall_mm", "leaf_area_index", "mon", "cases")
# The standard model also uses the Kelvin temperature if the input has that column.
STANDARD_FEATURES = ("temp", *BASIC_FEATURES)
EXTENDED_FEATURES = (*BASIC_FEATURES, "cases_4wk_avg", "density_per_sqkm")
WEATHER_FEATURES = (*EXTENDED_FEATURES, "humidity")
INDICATOR_COLUMNS = tuple(f"{name}_feature" for name in SERIES_KEYS)


@dataclass(frozen=True)
class FeatureTable:
    """Checkpointed, labelled reports, exposed as model examples and feature metadata."""

    labelled: DataFrame
    numeric: tuple[str, ...]

    @property
    def examples(self) -> DataFrame:
        """The reports with no missing numeric features."""
        return self.labelled.dropna(subset=self.numeric)

    @property
    def rows(self) -> DataFrame:
        """The `examples` with the one-hot feature indices from `with_indicators`."""
        return with_indicators(self.examples, self.features)

    @property
    def compact_rows(self) -> DataFrame:
        """A numeric-only projection of `rows`: record ID, features, feature count and label."""
        indicators = [col(name).cast("int") for name in INDICATOR_COLUMNS]
        feature_count = lit(self.size).alias("feature_count")
        return self.rows.select(
            "record_id", *self.numeric, *indicators, feature_count, "surge"
        )

    @property
    def names(self) -> DataFrame:
        """The feature names (`feature`), ordered by index (`number`)."""
        return self.features.select("number", "feature").orderBy("number")

    @cached_property
    def features(self) -> DataFrame:
        """The result of `list_features`, materialised to Parquet."""
        return materialise_to_parquet(list_features(self.labelled, self.numeric))

    @cached_property
    def size(self) -> int:
        """The number of features."""
        return self.features.count()


def prepare_features(
    labelled: DataFrame, numeric_columns: Sequence[str] = BASIC_FEATURES
) -> FeatureTable:
    """Build a feature table from labelled reports, skipping numeric columns that are absent."""
    numeric_columns = tuple(available_columns(labelled, numeric_columns))
    projected = labelled.select(
        "record_id", *SERIES_KEYS, "date", *numeric_columns, "surge"
    )
    return FeatureTable(checkpoint(projected), numeric_columns)


def with_indicators(df: DataFrame, features: DataFrame) -> DataFrame:
    """Add the indices of each row's two active indicators: `district_feature`, `disease_feature`.

    Indicators are never expanded into columns, since that would take one column per district.
    """
    for source in SERIES_KEYS:
        index_lookup = features.filter(col("source") == source).select(
            col("level").alias(source), col("number").alias(f"{source}_feature")
        )
        df = lookup_join(df, index_lookup, [source])
    return df


def list_features(reports: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """List each feature's zero-based index (`number`) and name (`feature`) in a single pass.

    Indicators also have their `source` column and categorical `level`.
    """
    levels = reports.select(posexplode(array(*SERIES_KEYS)).alias("source_no", "level"))
    source = get(lit(list(SERIES_KEYS)), "source_no")
    indicators = add_row_numbers(
        levels.dropna().distinct(), ["source_no", "level"]
    ).select(
        (col("ranking") + len(numeric_columns) - 1).alias("number"),
        concat_ws("_", source, "level").alias("feature"),
        source.alias("source"),
        "level",
    )
    numeric_features = reports.sparkSession.range(0, len(numeric_columns), 1, 1).select(
        col("id").alias("number"),
        get(lit(list(numeric_columns)), col("id").cast("int")).alias("feature"),
    )
    return numeric_features.unionByName(indicators, allowMissingColumns=True)
