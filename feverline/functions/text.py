"""Name normalisation and CSV line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from feverline.functions import ColumnOrName, as_column

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and scripts use to represent null in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# RFC 4180 field patterns. Possessive quantifiers prevent backtracking on long lines.
_IN_QUOTES, _BARE = r'(?:[^"]++|"")*+', r'[^",]*+'
_CSV_FIELD = f'"{_IN_QUOTES}"|{_BARE}'
_COMMA_AND_CONTENT = f',"?+((?<="){_IN_QUOTES}|{_BARE})'
_NON_DELIMITER_TEXT = r'"[^"]*+"|[^",]++'


def name_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching, preserving accents and internal whitespace."""
    return lower(btrim(name, lit(WHITE_SPACE)))


def null_if_token(text: ColumnOrName) -> Column:
    """Replace values that exactly match one of `NULL_TOKENS` with null."""
    text = as_column(text)
    # On wide tables, one comparison per token generates a method too large for the JVM to compile.
    return when(~text.rlike(rf"\A(?:{'|'.join(NULL_TOKENS)})\z"), text)


def is_well_quoted(line: ColumnOrName) -> Column:
    """Check whether a CSV line's quoting conforms to RFC 4180."""
    line = as_column(line)
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"
    )


def csv_field_count(line: ColumnOrName) -> Column:
    """Count the fields in a correctly quoted CSV line without splitting it."""
    line = as_column(line)
    commas = when(
        line.contains('"'), length(regexp_replace(line, _NON_DELIMITER_TEXT, ""))
    )
    return 1 + commas.otherwise(
        octet_length(line) - octet_length(replace(line, lit(",")))
    )


def csv_fields(line: ColumnOrName) -> Column:
    """Parse a correctly quoted CSV line into an array of field values.

    `from_csv` is unsuitable: it needs the field count up front and repairs malformed quoting.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_CONTENT))
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(as_column(line).contains('"'), unescaped).otherwise(split(line, ","))
