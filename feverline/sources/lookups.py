"""Lookup tables for census data, official district names and known misspellings.

Each reader takes the path of a Parquet or CSV table and defaults to built-in Tamil Nadu data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.sources.tables import read_table

# District, population and area in square kilometres, based on the 2011 Census of India.
TAMIL_NADU_CENSUS = (
    ("Chennai", 7088000, 426),
    ("Coimbatore", 3458127, 4723),
    ("Cuddalore", 2605914, 3703),
    ("Dindigul", 2159775, 6267),
    ("Erode", 2251744, 5714),
    ("Kanchipuram", 3998252, 4432),
    ("Krishnagiri", 1879809, 5051),
    ("Madurai", 3038252, 3741),
    ("Nagapattinam", 1616450, 2715),
    ("Namakkal", 1726601, 3363),
    ("Pudukkottai", 1618345, 4663),
    ("Ramanathapuram", 1353445, 4175),
    ("Salem", 3482056, 5245),
    ("Sivaganga", 1339101, 4189),
    ("Thanjavur", 2405890, 3481),
    ("The Nilgiris", 735394, 2545),
    ("Theni", 1243003, 3242),
    ("Thoothukudi", 1750176, 4621),
    ("Tiruchirappalli", 2722290, 4404),
    ("Tirunelveli", 3072880, 6823),
    ("Tiruppur", 1795974, 5189),
    ("Tiruvannamalai", 2464875, 6191),
    ("Vellore", 3927780, 6077),
    ("Villupuram", 3458873, 7194),
    ("Virudhunagar", 1942288, 4283),
)

# The 38 official districts of Tamil Nadu.
TAMIL_NADU_DISTRICTS = (
    "Ariyalur",
    "Chengalpattu",
    "Chennai",
    "Coimbatore",
    "Cuddalore",
    "Dharmapuri",
    "Dindigul",
    "Erode",
    "Kallakurichi",
    "Kanchipuram",
    "Kanniyakumari",
    "Karur",
    "Krishnagiri",
    "Madurai",
    "Mayiladuthurai",
    "Nagapattinam",
    "Namakkal",
    "Nilgiris",
    "Perambalur",
    "Pudukkottai",
    "Ramanathapuram",
    "Ranipet",
    "Salem",
    "Sivaganga",
    "Tenkasi",
    "Thanjavur",
    "Theni",
    "Thoothukudi",
    "Tiruchirappalli",
    "Tirunelveli",
    "Tirupathur",
    "Tiruppur",
    "Tiruvallur",
    "Tiruvannamalai",
    "Tiruvarur",
    "Vellore",
    "Villupuram",
    "Virudhunagar",
)

# Spelling variants found in reports, each mapped to its official name.
TAMIL_NADU_SPELLINGS = (
    ("Kanyakumari", "Kanniyakumari"),
    ("Pudukottai", "Pudukkottai"),
    ("The Nilgiris", "Nilgiris"),
    ("Thoothukudi", "Thoothukudi"),
    ("Tiruchirapalli", "Tiruchirappalli"),
)


def read_census(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the population and area of each district."""
    return _read_or_default(spark, path, schemas.CENSUS, TAMIL_NADU_CENSUS)


def read_allowed_districts(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the official district names."""
    return _read_or_default(
        spark,
        path,
        schemas.ALLOWED_DISTRICTS,
        [(name,) for name in TAMIL_NADU_DISTRICTS],
    )


def read_spellings(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the mapping from known misspellings and former names to official district names."""
    return _read_or_default(spark, path, schemas.SPELLINGS, TAMIL_NADU_SPELLINGS)


def _read_or_default(
    spark: SparkSession,
    path: str | None,
    schema: schemas.Schema,
    default_rows: Sequence[tuple],
) -> DataFrame:
    if path is None:
        return spark.createDataFrame(list(default_rows), schemas.to_ddl(schema))
    return read_table(spark, path, schema)
