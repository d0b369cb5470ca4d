"""Read delivered CSV files as a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from feverline import schemas
from feverline.primitives.joins import lookup_join, with_aggregates
from feverline.primitives.ordering import add_running_totals
from feverline.sources import files
from feverline.sources.scratch import checkpoint
from feverline.sources.tables import read_parquet


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line, with `line_id`, `file_name`, `line_no` and `line_text`.

    `path` can point to either the raw text files or a Parquet table of their lines.
    """
    if files.is_parquet(spark, path):
        return read_parquet(spark, path, schemas.REPORT_LINES)
    return _number_lines(spark.read.text(path, recursiveFileLookup=True))


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines within each file (`line_no`) and across files in name order (`line_id`).

    Spark splits large files into blocks. Lines are counted per block and only the block counts are
    sorted, so no file has to be processed by a single task.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = checkpoint(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    blocks_df = add_running_totals(
        blocks_df, order=block_keys, running={"last_id": "lines"}
    )
    blocks_df = with_aggregates(
        blocks_df, ["file_name"], in_earlier_files=F.min(col("last_id") - col("lines"))
    )
    line_id = col("last_id") - (col("last") - col("serial"))
    return lookup_join(lines_df, blocks_df, block_keys).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("in_earlier_files")).alias("line_no"),
        "line_text",
    )
