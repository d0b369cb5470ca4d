"""Schemas of the tables that jobs read and write, as ordered name-to-type mappings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from feverline.errors import SchemaError

Schema = Mapping[str, str]

# A time series is keyed by district and disease, both matched exactly without normalisation.
SERIES_KEYS = ("district", "disease")

# Fields supplied by the sender. `cases` stays a string because it often holds words or ranges.
REPORT_FIELDS: Schema = {
    "week_of_outbreak": "string",
    "state_ut": "string",
    "district": "string",
    "disease": "string",
    "cases": "string",
    "deaths": "double",
    "day": "int",
    "mon": "int",
    "year": "int",
    "latitude": "double",
    "longitude": "double",
    "preci": "double",
    "lai": "double",
    "temp": "double",
}

RAW_REPORTS: Schema = {"record_id": "bigint", **REPORT_FIELDS}

INCOMING_REPORTS: Schema = {**RAW_REPORTS, "received_at": "timestamp_ntz"}

REPORT_LINES: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

CORRECTIONS: Schema = {
    "correction_id": "bigint",
    "record_id": "bigint",
    "corrected_at": "timestamp_ntz",
    "change_type": "string",
    **REPORT_FIELDS,
}

CLEAN_REPORTS: Schema = {
    "record_id": "bigint",
    "week_label": "string",
    "state": "string",
    "district": "string",
    "disease": "string",
    "cases": "double",
    "deaths": "double",
    "day": "int",
    "mon": "int",
    "year": "int",
    "latitude": "double",
    "longitude": "double",
    "rainfall_mm": "double",
    "leaf_area_index": "double",
    "temp_celsius": "double",
    "date": "date",
    "population": "double",
    "density_per_sqkm": "double",
    "cases_per_100k": "double",
    "season": "string",
    "quarter": "int",
    "cases_4wk_avg": "double",
}

CURATED_REPORTS: Schema = {**CLEAN_REPORTS, "temp": "double", "area_sq_km": "double"}

STATE_REPORTS: Schema = {**CLEAN_REPORTS, "state_key": "string"}

CENSUS: Schema = {"district": "string", "population": "bigint", "area_sq_km": "bigint"}

ALLOWED_DISTRICTS: Schema = {"district": "string"}

SPELLINGS: Schema = {"spelling": "string", "district": "string"}

CLIMATE_READINGS: Schema = {
    "reading_id": "bigint",
    "district": "string",
    "observed_at": "timestamp_ntz",
    "temp": "double",
    "preci": "double",
    "humidity": "double",
}

FORECASTS: Schema = {
    "forecast_id": "bigint",
    "forecaster": "string",
    "district": "string",
    "disease": "string",
    "issued_at": "timestamp_ntz",
    "probability": "double",
    "outcome": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def subset_schema(schema: Schema, columns: Iterable[str]) -> Schema:
    """Return a schema containing only the given columns."""
    return {name: schema[name] for name in columns}


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `SchemaError` if any of the given columns is missing (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    require_columns(df, schema, source)
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


def available_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in the DataFrame, in the requested order."""
    existing = set(df.columns)
    return [name for name in columns if name in existing]
