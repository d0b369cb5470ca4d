"""Unit conversions. Rounding is left to the caller."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from feverline.functions import ColumnOrName, as_column

ZERO_CELSIUS_IN_KELVIN = 273.15


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return as_column(kelvin) - ZERO_CELSIUS_IN_KELVIN


def per_100k(count: ColumnOrName, population: ColumnOrName) -> Column:
    """Return the rate per 100,000 population, or null if the population is zero or null."""
    return try_divide(count, population) * 100_000
