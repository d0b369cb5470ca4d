"""Census enrichment for reports: population, density and cases per 100,000 inhabitants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, try_divide

from feverline.functions.aggregates import total
from feverline.functions.numbers import round_half_even
from feverline.functions.text import name_key
from feverline.functions.units import per_100k
from feverline.primitives.joins import lookup_join
from feverline.primitives.quantiles import column_medians


def census_density(census: DataFrame) -> DataFrame:
    """Build a census lookup table with one row per `district_key`, including `density_per_sqkm`.

    Rows without a positive population and area are dropped. Keys are deduplicated by keeping the
    first district name in code point order, so that a join never duplicates reports.
    """
    density = round_half_even(try_divide("population", "area_sq_km"), 2)
    return (
        census.filter("population > 0 AND area_sq_km > 0 AND district IS NOT NULL")
        .groupBy(name_key("district").alias("district_key"))
        .agg(F.min(struct("district", "population", "area_sq_km")).alias("first"))
        .select("district_key", "first.*")
        .withColumn("density_per_sqkm", density)
    )


def with_district_key(reports: DataFrame) -> DataFrame:
    """Add `district_key`, a join key that ignores case and surrounding whitespace."""
    return reports.withColumn("district_key", name_key("district"))


class CensusLookup:
    """A lookup table of valid census rows, with median fallbacks for unmatched districts."""

    def __init__(self, census: DataFrame) -> None:
        self._figures = census_density(census).selectExpr(
            "district_key",
            "double(population) AS population",
            "double(area_sq_km) AS area_sq_km",
            "density_per_sqkm",
        )
        self._fallback = column_medians(
            self._figures, ["population", "density_per_sqkm"]
        )

    def add_figures(self, df: DataFrame) -> DataFrame:
        """Add `population`, `area_sq_km` and `density_per_sqkm` to a batch or streaming DataFrame.

        Unmatched districts get the median population and density, and a null area.
        """
        joined = lookup_join(with_district_key(df), self._figures, ["district_key"])
        return joined.drop("district_key").fillna(self._fallback)

    def enrich(self, reports: DataFrame) -> DataFrame:
        """Apply `add_figures` and add `cases_per_100k`."""
        rate = round_half_even(per_100k("cases", "population"), 4)
        return self.add_figures(reports).withColumn("cases_per_100k", rate)


def mark_in_census(
    df: DataFrame, census: DataFrame, column: str = "district"
) -> DataFrame:
    """Add `in_census`: whether the name in `column` matches a valid census row."""
    census_keys = census_density(census).select(
        "district_key", lit(True).alias("in_census")
    )
    keyed = df.withColumn("district_key", name_key(column))
    return (
        lookup_join(keyed, census_keys, ["district_key"])
        .drop("district_key")
        .fillna({"in_census": False})
    )


def unmatched_districts(reports: DataFrame, census: DataFrame) -> DataFrame:
    """Count spellings, reports and cases for each district without a valid census match."""
    spelling_counts = (
        reports.dropna(subset=["district"])
        .groupBy("district")
        .agg(count("*").alias("reports"), F.sum("cases").alias("cases"))
    )
    census_keys = census_density(census).select("district_key")
    return (
        lookup_join(
            with_district_key(spelling_counts),
            census_keys,
            ["district_key"],
            "left_anti",
        )
        .groupBy("district_key")
        .agg(
            count("*").alias("spellings"),
            F.sum("reports").alias("reports"),
            total("cases").alias("total_cases"),
        )
    )
