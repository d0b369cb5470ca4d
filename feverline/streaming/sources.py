"""Streaming Parquet file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.errors import MissingInputError
from feverline.sources import files


def read_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory."""
    if not files.exists(spark, path):
        raise MissingInputError(f"no folder to watch at {path}")
    if files.is_file(spark, path):
        # The file source accepts only directories and globs; braces turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
