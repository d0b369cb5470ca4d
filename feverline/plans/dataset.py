"""Access to a data directory's tables and to its reports at each cleaning stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.operators import cleaning
from feverline.operators.districts import filter_official_districts
from feverline.sources.tables import read_parquet

# Config key for the state regex. Queries only clean reports whose state contains a match.
STATE_FILTER_SETTING = "spark.feverline.stateFilter"

TABLES = {
    "outbreak_reports": schemas.INCOMING_REPORTS,
    "report_lines": schemas.REPORT_LINES,
    "report_corrections": schemas.CORRECTIONS,
    "district_census": schemas.CENSUS,
    "allowed_districts": schemas.ALLOWED_DISTRICTS,
    "district_spellings": schemas.SPELLINGS,
    "climate_readings": schemas.CLIMATE_READINGS,
    "forecast_log": schemas.FORECASTS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory storing each table in `TABLES` as `<name>.parquet`. Unused tables may be absent.

    Each stage from `typed` to `cleaned` adds columns and compute cost. Queries use the earliest
    stage that has the columns they need, to avoid unnecessary median computations and joins.
    """

    spark: SparkSession
    folder: str

    @property
    def state_filter(self) -> str:
        """The state filter from the session config, or the default if unset."""
        return self.spark.conf.get(STATE_FILTER_SETTING, cleaning.DEFAULT_STATE_FILTER)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.path(table) for table in tables]

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet(self.spark, self.path(table), TABLES[table])

    def raw(self) -> DataFrame:
        """Read the raw reports for all states."""
        return self.read("outbreak_reports")

    def census(self) -> DataFrame:
        """Read the district census table."""
        return self.read("district_census")

    def names(self) -> tuple[DataFrame, DataFrame]:
        """Read the lookup tables of district spellings and allowed districts."""
        return self.read("district_spellings"), self.read("allowed_districts")

    def filtered(self) -> DataFrame:
        """Return the raw reports that match the state filter."""
        return cleaning.filter_state(self.raw(), self.state_filter)

    def typed(self) -> DataFrame:
        """Return the `filtered` reports with cleaned names and parsed types."""
        return cleaning.parse_reports(self.filtered())

    def counted(self) -> DataFrame:
        """Return the `typed` reports with missing case and death counts imputed."""
        return cleaning.impute_counts(self.typed())

    def filled(self) -> DataFrame:
        """Return the `counted` reports with missing climate values also imputed."""
        return cleaning.impute_missing(self.typed())

    def enriched(self) -> DataFrame:
        """Return the `filled` reports enriched with census data and rates."""
        return cleaning.impute_and_enrich(self.typed(), self.census())

    def cleaned(self) -> DataFrame:
        """Build the full cleaned table."""
        return cleaning.clean_reports(self.raw(), self.census(), self.state_filter)

    def curated(self) -> DataFrame:
        """Build the full curated table."""
        return cleaning.curate(
            self.raw(), self.census(), *self.names(), self.state_filter
        )

    def official(self, reports: DataFrame) -> DataFrame:
        """Filter reports from any stage to the curated table's districts, with canonical names."""
        return filter_official_districts(reports, *self.names())
