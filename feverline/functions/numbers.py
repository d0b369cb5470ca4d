"""Numeric parsing of raw strings, and null-safe arithmetic."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from feverline.functions import ColumnOrName, as_column

# A decimal in ASCII digits with optional sign, fraction, exponent and surrounding spaces or tabs.
_DECIMAL = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
# Fast path for the common case: plain digits are cheaper to match and cannot overflow.
_PLAIN_COUNT = r"\A[0-9]{1,15}+\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison rules out all three.
    return when(F.abs(value) < math.inf, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    A cast alone is too lenient: it reads `12d` and `7f` as Java literals and accepts `NaN`.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_PLAIN_COUNT), number).when(
        text.rlike(_DECIMAL), finite(number)
    )


def whole_number(number: ColumnOrName) -> Column:
    """Cast a double to int, returning null if it has a fractional part or overflows 32 bits."""
    number = as_column(number)
    return when(rint(number) == number, number.try_cast("int"))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round as NumPy and pandas do: scale the double, round ties to even, scale back.

    Spark's `round` and `bround` use the double's decimal representation and differ near ties.
    """
    scale = float(10**decimals)
    return rint(as_column(value) * scale) / scale


def bin_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return equal-width bin edges from `low` to `high`, padding each bound by 0.5 if equal."""
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [
        *(low + index * ((high - low) / num_bins) for index in range(num_bins)),
        high,
    ]


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def seeded_hash(seed: int, salt: str, key: ColumnOrName) -> Column:
    """Return a deterministic pseudo-random 64-bit integer for the given seed, salt and key.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    Different salts give independent values for the same key.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def seeded_uniform(seed: int, salt: str, key: ColumnOrName) -> Column:
    """Map `seeded_hash` to a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, key), 11) / float(2**53)


def count_null_columns(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int(isnull(`{name}`))" for name in columns))
