"""Parse the lines of incoming CSV files into typed raw reports and rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    expr,
    forall,
    lit,
    lower,
    size,
    transform,
    when,
)

from feverline.functions.numbers import parse_number, whole_number
from feverline.functions.text import (
    csv_field_count,
    csv_fields,
    is_well_quoted,
    null_if_token,
)
from feverline.primitives.joins import lookup_join
from feverline.schemas import REPORT_FIELDS

_NUMERIC_FIELDS = [name for name, dtype in REPORT_FIELDS.items() if dtype != "string"]


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the column count (`width`) and report field `positions` per file with a valid header.

    A valid header is on line 1 and contains every report field exactly once, in any case and order.
    """
    names = col("names")
    required_fields = lit(list(REPORT_FIELDS))

    def appears_once(field: Column) -> Column:
        return size(names) - size(array_remove(names, field)) == 1

    return (
        lines.filter((col("line_no") == 1) & is_well_quoted("line_text"))
        .select("file_name", csv_fields(lower("line_text")).alias("names"))
        .filter(forall(required_fields, appears_once))
        .select(
            "file_name",
            size(names).alias("width"),
            transform(required_fields, lambda field: array_position(names, field) - 1)
            .cast("array<int>")
            .alias("positions"),
        )
    )


def validate_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each non-empty data line to its file's layout and add a rejection `reason` if invalid.

    Each file is parsed using its own header, which Spark's CSV source cannot do for a directory of
    files with different schemas. Lines with too few fields or unparseable values are not rejected.
    """
    data_lines = lines.filter("line_no != 1 AND line_text != ''")
    reason = (
        when(col("positions").isNull(), "bad_header")
        .when(~is_well_quoted("line_text"), "bad_quoting")
        .when(csv_field_count("line_text") > col("width"), "too_many_fields")
    )
    return lookup_join(data_lines, layouts, ["file_name"]).withColumn("reason", reason)


def get_accepted_reports(validated_lines: DataFrame) -> DataFrame:
    """Parse lines that pass `validate_lines` into raw reports with `line_id` and `file_name`."""
    raw_values = {
        name: expr(f"get(fields, positions[{i}])")
        for i, name in enumerate(REPORT_FIELDS)
    }

    def parse_field(name: str) -> Column:
        if name not in _NUMERIC_FIELDS:
            return null_if_token(raw_values[name])
        number = col("numbers")[_NUMERIC_FIELDS.index(name)]
        return whole_number(number) if REPORT_FIELDS[name] == "int" else number

    # Parse as one array: nine separate parsers generate a method too large for the JVM to compile.
    numbers = transform(
        array(*[raw_values[name] for name in _NUMERIC_FIELDS]), parse_number
    )
    return (
        validated_lines.filter("reason IS NULL")
        .withColumn("fields", csv_fields("line_text"))
        .withColumn("numbers", numbers)
        .select(
            "line_id",
            "file_name",
            *[parse_field(name).alias(name) for name in REPORT_FIELDS],
        )
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that fail `validate_lines`, unchanged and with their rejection reason."""
    rejected = validated_lines.filter("reason IS NOT NULL")
    return rejected.select("line_id", "file_name", "line_no", "reason", "line_text")
