"""Comparing a query's result with its DuckDB statement."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feverline.plans import sql
from feverline.plans.dataset import TABLES

# Means of fractions can lie on a rounding tie, which the order of adding may tip either way.
_ROUNDING_TOLERANCES = {
    "district_summary": {"avg_temp_c": 0.01, "avg_rainfall": 0.01},
    "describe_numeric": {"mean": 0.001, "q1": 0.001, "median": 0.001, "q3": 0.001},
}


def run_sql(text: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(text).to_arrow_table()


def get_expected_rows(name: str, data_dir: str) -> list[dict]:
    """The rows that a statement gives."""
    return run_sql(sql.load_statement(name), data_dir).to_pylist()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert the same columns, types and rows as the statement, with doubles equal to 9 digits."""
    actual, expected = result.toArrow(), run_sql(sql.load_statement(name), data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    order = [(f.name, "ascending") for f in actual.schema if f.type != pa.float64()]
    if order:
        actual, expected = actual.sort_by(order), expected.sort_by(order)
    for column in actual.column_names:
        slack = _ROUNDING_TOLERANCES.get(name, {}).get(column, 0.0)
        pairs = zip(actual[column].to_pylist(), expected[column].to_pylist())
        for row, (got, wanted) in enumerate(pairs):
            if got != wanted and not _is_close(got, wanted, slack):
                both = [
                    table.slice(row, 1).to_pylist()[0] for table in (actual, expected)
                ]
                raise AssertionError(f"{name}.{column} differs:\n{both[0]}\n{both[1]}")


def _is_close(got: object, wanted: object, slack: float) -> bool:
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return False
    both_nan = math.isnan(got) and math.isnan(wanted)
    return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9 + slack)
