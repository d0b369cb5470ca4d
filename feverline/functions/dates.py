"""Calendar arithmetic on date parts that may be null or invalid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    when,
)

from feverline.functions import ColumnOrName, as_column

# The full years representable by a nanosecond timestamp. Any other year is a data entry error. The
# range also bounds the size of every window over the days, weeks or months of a series.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# The months of the four Indian seasons, in reporting order.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
}


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    year, month = as_column(year), as_column(month)
    return make_date(
        when(year.between(FIRST_YEAR, LAST_YEAR), year),
        when(month.between(1, 12), month),
        lit(1),
    )


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from its parts, returning null if any part is null or the date is invalid."""
    start = month_start(year, month)
    day = as_column(day)
    return when(day.between(1, dayofmonth(last_day(start))), date_add(start, day - 1))


def month_number(date: ColumnOrName) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def quarter_of_month(month: ColumnOrName) -> Column:
    """Return the quarter. The month is not validated, so month 13 maps to quarter 5."""
    return ceil(as_column(month) / 3).cast("int")


def season_of_month(month: ColumnOrName) -> Column:
    """Return the season name, or null if the month is null or invalid."""
    month = as_column(month)
    return coalesce(
        *[when(month.isin(*months), season) for season, months in SEASON_MONTHS.items()]
    )


def season_number(season: ColumnOrName) -> Column:
    """Return the 1-based index of the season, starting with Winter."""
    return array_position(lit(list(SEASON_MONTHS)), as_column(season)).cast("int")
