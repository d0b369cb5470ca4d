"""Read and write Parquet and CSV tables with explicit schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from feverline.errors import UnsafeOutputError
from feverline.functions.text import null_if_token
from feverline.primitives.concurrency import run_concurrently
from feverline.schemas import Schema, conform_to_schema, require_columns
from feverline.sources import files
from feverline.sources.scratch import materialise_to_parquet

Source = TypeVar("Source")

# Values may contain line breaks, so CSV files are not splittable: one task reads each file.
CSV_FILE_ROWS_SETTING = "spark.feverline.csvFileRows"
DEFAULT_CSV_FILE_ROWS = 250_000

# RFC 4180 quoting, with no trimming and no translation of line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark distinguishes an empty field (null) from a quoted empty string only if nullValue is neither.
_NULL_SENTINEL = "\ufdd0null\ufdd0"

# File and directory names that Spark writers create at the top level of a table directory.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|\w+=.*"
)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, optional: Schema | None = None
) -> DataFrame:
    """Read the columns in `schema`, plus any `optional` columns that are present.

    A missing table or required column raises an error instead of producing nulls.
    """
    files.first_data_file(spark, path)
    df = spark.read.parquet(path)
    return conform_to_schema(df, _add_optional_fields(schema, optional, df), path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional: Schema | None = None,
    null_tokens: bool = False,
) -> DataFrame:
    """Read CSV like `read_parquet`, matching columns by header name. Round-trips with `write_csv`.

    Empty strings and tokens such as `NA` and `None` become null in numeric and date columns. With
    `null_tokens` they also become null in string columns, as in most other tools. Inconsistent
    headers across files raise an error.
    """
    files.first_data_file(spark, path)
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": _NULL_SENTINEL,
    }
    raw_df = spark.read.csv(path, **options)
    if raw_df.columns and raw_df.columns[-1].endswith("\r"):
        # Windows line endings. Auto-detection is off by default as it alters line breaks in values.
        raw_df = spark.read.csv(path, **{**options, "lineSep": None})
    schema = _add_optional_fields(schema, optional, raw_df)
    require_columns(raw_df, schema, path)

    def parse_column(name: str) -> Column:
        value = (
            col(name)
            if schema[name] == "string" and not null_tokens
            else null_if_token(name)
        )
        # Some tools write integers as floats (3.0) when the column contains nulls.
        return (value.cast("double") if schema[name] == "int" else value).alias(name)

    return conform_to_schema(raw_df.select(*map(parse_column, schema)), schema, path)


def read_table(
    spark: SparkSession, path: str, schema: Schema, optional: Schema | None = None
) -> DataFrame:
    """Read a Parquet or CSV table, detecting the format automatically."""
    read_fn = read_parquet if files.is_parquet(spark, path) else read_csv
    return read_fn(spark, path, schema, optional)


def read_columnar(
    spark: SparkSession, path: str, schema: Schema, optional: Schema | None = None
) -> DataFrame:
    """Like `read_table`, but materialise CSV as Parquet so multi-pass jobs parse it only once."""
    df = read_table(spark, path, schema, optional)
    return df if files.is_parquet(spark, path) else materialise_to_parquet(df)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output.

    Sorting the files by name preserves row order.
    """
    rows_per_file = df.sparkSession.conf.get(
        CSV_FILE_ROWS_SETTING, str(DEFAULT_CSV_FILE_ROWS)
    )
    _safe_overwrite_writer(df, path).option("maxRecordsPerFile", rows_per_file).csv(
        path, **_CSV_DIALECT
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    _safe_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    spark: SparkSession,
    source: Source,
    table_builders: Mapping[str, Callable[[Source], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build tables from one source, write each to `<output_dir>/<name>`, and return them."""

    def write_table(name: str) -> DataFrame:
        return write_parquet(table_builders[name](source), f"{output_dir}/{name}")

    write_jobs = [partial(write_table, name) for name in table_builders]
    return dict(zip(table_builders, run_concurrently(spark, *write_jobs)))


def _add_optional_fields(
    schema: Schema, optional: Schema | None, df: DataFrame
) -> Schema:
    columns = {name.lower() for name in df.columns}
    return {
        **schema,
        **{name: dtype for name, dtype in (optional or {}).items() if name in columns},
    }


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, rejecting paths that hold unrelated files or job inputs."""
    spark = df.sparkSession
    if files.exists(spark, path):
        entries = files.list_directory(spark, path)
        if files.is_file(spark, path) or not all(
            map(_TABLE_ENTRY_PATTERN.fullmatch, entries)
        ):
            raise UnsafeOutputError(
                f"{path} holds something other than a table written by Spark"
            )
        output_uri = files.folder_uri(spark, path)
        if any(input_uri.startswith(output_uri) for input_uri in df.inputFiles()):
            raise UnsafeOutputError(f"{path} is also an input of this job")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
