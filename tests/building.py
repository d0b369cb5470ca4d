"""Test data builders. All names, values and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feverline import schemas
from feverline.plans.dataset import TABLES
from feverline.session import DEFAULT_SETTINGS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

VALID_REPORT = {
    "week_of_outbreak": "3rd week",
    "state_ut": "Tamil Nadu",
    "district": "Chennai",
    "disease": "Dengue",
    "cases": "10",
    "deaths": 0.0,
    "day": 15,
    "mon": 1,
    "year": 2021,
    "latitude": 13.0,
    "longitude": 80.0,
    "preci": 1.0,
    "lai": 1.0,
    "temp": 300.15,
    "received_at": datetime(2021, 1, 20),
}


def new_session(spark: SparkSession) -> SparkSession:
    """Create a session with the library defaults that a test can safely reconfigure."""
    session = spark.newSession()
    for name, value in DEFAULT_SETTINGS.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(rows: Iterable[Mapping], schema: schemas.Schema) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples and a schema of the form "name type, name type"."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    return spark.createDataFrame(
        make_arrow_table([dict(zip(schema, row)) for row in rows], schema)
    )


def reports(*overrides: Mapping, first_id: int = 1) -> list[dict]:
    """Build reports with consecutive ids by applying each set of overrides to `VALID_REPORT`."""
    return [
        {"record_id": i, **VALID_REPORT, **fields}
        for i, fields in enumerate(overrides, first_id)
    ]


def make_raw_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(reports(*overrides), schemas.INCOMING_REPORTS)
    )


def write_table(path: Path, rows: Iterable[Mapping], schema: schemas.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all dataset tables to `data_dir`. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_column(df: DataFrame, column: str, order_by: str = "record_id") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small tables with nulls, invalid values, ties, duplicates, odd text and one hot key."""
    rng = random.Random(seed)
    raw = []
    for record_id in rng.sample(range(1, 5000), 900):
        fields = (
            rng.choice(raw[:5])
            if raw and rng.random() < 0.15
            else _make_edge_case_fields(rng)
        )
        raw.append(
            {**fields, "record_id": record_id, "received_at": _random_timestamp(rng)}
        )
    corrections = [
        {
            **_make_edge_case_fields(rng),
            "correction_id": correction_id,
            "record_id": rng.choice(
                [*(r["record_id"] for r in raw[:40]), -3, 2**40, 2**40 + 1]
            ),
            "corrected_at": datetime(2024, 1, rng.randint(1, 3)),
            "change_type": rng.choice(["upsert", "upsert", "delete", "DELETE"]),
        }
        for correction_id in range(100)
    ]
    readings = [
        {
            "reading_id": reading_id,
            "district": rng.choice(
                ["Hotport", "HOTPORT\xa0", "Alder", "Birch", "Élan"]
            ),
            "observed_at": _random_timestamp(rng),
            "temp": _maybe_edge_value(
                rng, round(rng.uniform(290, 310), 2), None, math.nan
            ),
            "preci": _maybe_edge_value(
                rng, round(rng.uniform(0, 20), 2), None, math.inf
            ),
            "humidity": _maybe_edge_value(rng, 55.1, None),
        }
        for reading_id in range(300)
    ]
    forecasts = [
        _make_edge_case_forecast(rng, forecast_id) for forecast_id in range(500)
    ]
    census = [
        ("Hotport", 9_000_001, 431),
        ("HOTPORT ", 5, 5),
        ("Alder", 400_000, 0),
        ("alder", 410_000, 3_000),
        ("The Birch", 700_000, 2_500),
        ("Birch", 650_000, 2_400),
        ("Cedar", -1, 100),
        ("Élan", 1_200_000, 6_400),
        ("Unheard", 2_000_000, 1_000),
    ]
    spellings = [
        ("Hotprot", "Hotport"),
        ("The Birch", "Birch"),
        ("Bi", "The Birch"),
        ("NA", "NA"),
    ]
    allowed = [
        "Hotport",
        "Alder",
        "Alder",
        "ALDER",
        "Elder",
        "Birch",
        "Cedar",
        "Élan",
        "NA",
        "X",
    ]
    return {
        "outbreak_reports": raw,
        "report_lines": _make_edge_case_lines(rng),
        "report_corrections": corrections + corrections[:10],
        "climate_readings": readings + readings[:40],
        "forecast_log": forecasts,
        "district_census": [dict(zip(schemas.CENSUS, row)) for row in census],
        "district_spellings": [dict(zip(schemas.SPELLINGS, row)) for row in spellings],
        "allowed_districts": [{"district": name} for name in allowed],
    }


_DISTRICTS = (
    *("Alder", "Birch", "Cedar", "Élan") * 4,
    *(
        "\tAlder\xa0",
        "ÉLAN",
        "Elan",
        "Hotprot",
        "The Birch",
        "Bi",
        "Older",
        "Allder",
        "Ceda",
    ),
    *(
        "NA",
        "",
        " ",
        'Two, "quoted"\r\nlines\n',
        "back\\slash",
        "\U0001f332lder",
        "Long " * 400,
    ),
    None,
)
_INVALID_CASE_COUNTS = (
    None,
    "",
    "12d",
    "1,200",
    "NaN",
    "inf",
    "1e999",
    "0x1F",
    "7\n",
    "２４",
)
_UNUSUAL_CASE_COUNTS = (" 12\t", "012", "-3", "0", "7.", ".25", "+1e3", "900000")


def _maybe_edge_value(rng: random.Random, default, *edge_values):
    return rng.choice(edge_values) if rng.random() < 0.1 else default


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2020, 1, 1) + timedelta(
        days=rng.randrange(1095), hours=rng.choice([0, 23])
    )


def _make_edge_case_fields(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    disease = rng.choice(
        ["Fever", "Fever", "Pox", "fever ", "None", "Never counted", None]
    )
    count = str(
        rng.choice(
            [rng.randint(1, 9), rng.randint(1, 40), int(rng.expovariate(1 / 60))]
        )
    )
    cases = _maybe_edge_value(
        rng,
        count if is_hot_key else _maybe_edge_value(rng, count, *_UNUSUAL_CASE_COUNTS),
        *_INVALID_CASE_COUNTS,
    )
    return {
        "week_of_outbreak": _maybe_edge_value(
            rng, "Wk 3", None, "n/a", " 3rd week ", "a\rb", '"'
        ),
        "state_ut": _maybe_edge_value(
            rng,
            rng.choice(["Tamilia", "OSTAMIL ", "ostamil", "Tamilia", "Ünter"]),
            None,
            "",
            "a/b=c",
            "123",
        ),
        "district": "Hotport" if is_hot_key else rng.choice(_DISTRICTS),
        "disease": "Fever" if is_hot_key else disease,
        "cases": "unknown" if disease == "Never counted" and not is_hot_key else cases,
        "deaths": rng.choice([None, math.nan, 0.0, 1.0, 4.0]),
        "day": _maybe_edge_value(
            rng, rng.choice([1, 2, 15, 29, 30, 31]), None, 0, 32, -(2**31)
        ),
        "mon": _maybe_edge_value(rng, rng.randint(1, 12), None, 0, 13, -7),
        "year": _maybe_edge_value(
            rng, rng.randint(2020, 2022), None, 1677, 2262, 1969, 2**31 - 1
        ),
        "latitude": _maybe_edge_value(
            rng, rng.choice([9.0, 9.3, 9.6, rng.uniform(8, 12)]), None, math.nan
        ),
        "longitude": _maybe_edge_value(
            rng, rng.choice([61.0, 61.3, 179.9, -179.9]), None, -math.inf
        ),
        "preci": _maybe_edge_value(
            rng, round(rng.uniform(0, 20), 6), None, math.nan, math.inf, -0.0
        ),
        "lai": _maybe_edge_value(rng, 1.1, None, math.nan),
        "temp": _maybe_edge_value(rng, round(rng.uniform(288, 311), 3), None, math.nan),
    }


def _make_edge_case_forecast(rng: random.Random, forecast_id: int) -> dict:
    forecaster = rng.choice(
        ["busy", "busy", "busy", "Busy ", "timid", "unlucky", "lucky"]
    )
    probability = rng.choice([rng.random(), rng.randint(0, 20) * 5 / 100])
    outcome = _maybe_edge_value(rng, int(rng.random() < probability), None, 2)
    return {
        "forecast_id": forecast_id,
        "forecaster": forecaster,
        "district": _maybe_edge_value(rng, "Hotport", None),
        "disease": rng.choice(["Fever", "Pox", None]),
        "issued_at": _random_timestamp(rng),
        "probability": _maybe_edge_value(
            rng,
            probability * 1e-9 if forecaster == "timid" else probability,
            None,
            math.nan,
            -0.0,
            -0.1,
            1.1,
        ),
        "outcome": {"unlucky": 0, "lucky": 1}.get(forecaster, outcome),
    }


def to_csv_line(values: Iterable, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    fields = list(schemas.REPORT_FIELDS)
    headers = {
        "plain.csv": fields,
        "shuffled.csv": [
            "",
            *(name.title() for name in rng.sample(fields, 14)),
            "remarks, long",
        ],
        "twice.csv": [*fields, "CASES"],
        "padded.csv": [*fields[:-1], " temp"],
        "headless.csv": fields,
    }
    malformed_lines = [
        "",
        " ",
        ",,,",
        'a,"open',
        'a,b"c',
        '"a"b,c',
        "," * 20,
        "w,Tamil,Alder,Pox,5,x,7.0,1e1,3e9",
    ]
    lines = []
    for file_name, header in headers.items():
        records = [_make_edge_case_fields(rng) for _ in range(60)]
        data_lines = [
            to_csv_line((r.get(n.lower(), "x") for n in header), rng.random() < 0.3)
            for r in records
        ]
        first_line_no = 2 if file_name == "headless.csv" else 1
        for line_no, text in enumerate(
            [to_csv_line(header), *data_lines, *malformed_lines, data_lines[0]],
            first_line_no,
        ):
            lines.append(
                dict(zip(schemas.REPORT_LINES, (len(lines), file_name, line_no, text)))
            )
    return lines
