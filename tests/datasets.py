"""Builders for synthetic test datasets. All people, numbers and places are fictional."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.values import SAS_EPOCH
from landfall.plans.cleaning.arrivals import INVALID_ORIGINS
from landfall.schemas import RAW_AIRPORTS_SCHEMA, RAW_TABLE_SCHEMAS
from landfall.sources.csv_files import AIRPORT_CSV, CITY_CSV
from landfall.sources.deliveries import monthly_file_names
from tests.sas_writer import build_sas_file

SAS_COLUMNS = {
    "cicid": float,
    "i94yr": float,
    "i94mon": float,
    "i94port": str,
    "i94cit": float,
    "i94bir": float,
    "i94visa": float,
    "gender": str,
}

_PORTS = [
    *(f"P{i:02}" for i in range(12)),
    "007",
    "4E2",
    " P00",
    "p00",
    "a/b=%41",
    "É😀",
]
_TOWNS = [
    *(f"Town {letter * 3}" for letter in "ABCDEFGHIJKLMN"),
    'Qu"ote; Bay',
    "Séaside",
    "Ox",
]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1.5,
    -0.5,
    -7.9,
    2.0**31,
    2.0**63,
    -(2.0**63),
]
_EDGE_CASE_VALUES = {
    "i94yr": [None, math.nan, 2016.7, 3e9],
    "i94mon": [None, math.nan, 0.0, 13.0, 2.5],
    "i94port": [None, ""],
    "i94cit": [*_EDGE_CASE_NUMBERS, 999.0, 54.9, 2.0**31 - 0.5],
    "i94res": [*_EDGE_CASE_NUMBERS, 999.0],
    "i94bir": [*_EDGE_CASE_NUMBERS, 1790.0, 2.0**31 - 1, -(2.0**31)],
    "arrdate": [*_EDGE_CASE_NUMBERS, -715510.0, -715509.5, 2936549.9, 2936550.0],
    "depdate": [*_EDGE_CASE_NUMBERS, -715509.0, 2936549.0, 19000.0],
    "dtadfile": [
        None,
        "",
        "20160231",
        "00000101",
        "00010101",
        "2016041",
        "20160401\n",
        "16-04-01",
    ],
    "admnum": [*_EDGE_CASE_NUMBERS, 0.0, 0.4, 7.0],
    "insnum": [None, "", "7", " 7"],
    "gender": [None, "", "m", " "],
    "occup": [None, "", "prüfer " * 400],
    "cicid": _EDGE_CASE_NUMBERS,
    "i94visa": _EDGE_CASE_NUMBERS,
}
_EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    " 12 ",
    "+5",
    "-5",
    "0",
    "n/a",
    "12.5",
    "1,200",
    "1e3",
    "7\t",
    "٣",
]


def as_arrow(table_name: str, records: Sequence[Mapping]) -> pa.Table:
    """Convert records to an Arrow table with the raw table's schema. Missing fields become null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(RAW_TABLE_SCHEMAS[table_name])
    )


def create_raw_df(
    spark: SparkSession, table_name: str, records: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        as_arrow(table_name, records), RAW_TABLE_SCHEMAS[table_name]
    )


def write_raw_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables. Omitted tables are empty, except ``invalid_origins``, which gets the default codes."""
    tables.setdefault("invalid_origins", [{"code": code} for code in INVALID_ORIGINS])
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            as_arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_arrival(cicid, port="AAA", **overrides) -> dict:
    """Build an arrival record whose default values pass cleaning."""
    defaults = {
        "i94yr": 2016,
        "i94mon": 1,
        "i94cit": 101,
        "i94bir": 30,
        "i94visa": 1,
        "gender": "F",
    }
    return {"cicid": cicid, "i94port": port, **defaults, **overrides}


def make_message(msg_id: int, msg_type: str, cicid, **overrides) -> dict:
    """Build a feed message for an arrival record. ``received_at`` defaults to the event time."""
    event_time = overrides.get("event_time", datetime(2017, 1, 1, 12))
    timestamps = {"event_time": event_time, "received_at": event_time}
    return {
        "msg_id": msg_id,
        "msg_type": msg_type,
        **make_arrival(cicid, **timestamps | overrides),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write tables with a skewed port key, many duplicates, long ID chains and edge-case values."""
    rng = random.Random(seed)
    arrivals = [_generate_arrival(rng, index) for index in range(3000)]
    arrivals += [make_arrival(1, "P01", admnum=5, insnum="copy", arrdate=20500)] * 1000
    arrivals += [
        make_arrival(None, admnum=9000 + n // 2, insnum=f"c{(n + 1) // 2}")
        for n in range(80)
    ]
    arrivals += rng.sample(arrivals, 100) + [make_arrival(2, "ONLY", i94cit=999)]
    rng.shuffle(arrivals)
    revisions = [
        {
            **row,
            "survey_year": year,
            "published_at": datetime(2015 + rng.randrange(3), 6, 1),
        }
        for year in (2013, 2014, 2015, 2016, 2014, 2018)
        for row in _generate_cities(rng)
    ]
    revision_ids = rng.sample(range(len(revisions)), len(revisions))
    return write_raw_tables(
        output_dir,
        arrivals=arrivals,
        arrival_feed=_generate_feed(rng, arrivals),
        cities=_generate_cities(rng),
        city_years=[
            {**row, "revision_id": revision_id}
            for row, revision_id in zip(revisions, revision_ids)
        ],
        airports=[
            *_generate_airports(rng),
            {"iata_code": "P04", "iso_region": "-", "municipality": "a\r\nb\r"},
        ],
        csv_files=_generate_csv_files(rng),
        sas_files=_generate_sas_files(rng),
    )


def _inject_edge_cases(
    rng: random.Random, record: dict, edge_cases: Mapping[str, list], rate: float
) -> dict:
    return record | {
        column: rng.choice(edge_cases[column])
        for column in edge_cases
        if rng.random() < rate
    }


def _generate_arrival(rng: random.Random, index: int) -> dict:
    arrival_date = date(2013, 1, 1) + timedelta(rng.randrange(1461))
    port = _PORTS[0] if rng.random() < 0.33 else rng.choice(_PORTS)
    origin = 110 + _PORTS.index(port) % 5 + int(rng.expovariate(0.5))
    record = {
        "cicid": rng.randrange(200),
        "i94yr": arrival_date.year,
        "i94mon": arrival_date.month,
        "i94cit": origin,
        "i94res": origin + (rng.random() < 0.2),
        "i94port": port,
        "i94addr": ["S0", "S1", "S2", "99", "", None][index % 6],
        "arrdate": (arrival_date - SAS_EPOCH).days,
        "depdate": (arrival_date - SAS_EPOCH).days + rng.randrange(-2, 40),
        "i94bir": rng.randrange(18, 70),
        "i94visa": rng.choice([1, 1, 1, 2, 3]),
        "dtadfile": f"{arrival_date + timedelta(rng.randrange(10)):%Y%m%d}",
        "gender": rng.choice("MF"),
        "insnum": str(rng.randrange(1500)) if rng.random() < 0.4 else None,
        "admnum": index if rng.random() < 0.7 else rng.randrange(3000),
    }
    return _inject_edge_cases(rng, record, _EDGE_CASE_VALUES, 0.05)


def _generate_feed(rng: random.Random, arrivals: list[dict]) -> list[dict]:
    records = rng.sample(arrivals, 150) + [
        _generate_arrival(rng, 0) | {"i94yr": 2017} for _ in range(90)
    ]
    delays = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (1, 24, 31)
        for offset in (-1, 0, 1)
    ]
    messages = []
    for msg_id in rng.sample(range(-50, 5000), 700):
        event_time = datetime(2017, 1, 15) + timedelta(days=3 * rng.randrange(12))
        event_time += timedelta(
            microseconds=rng.choice([0, 0, 999_999, rng.randrange(10**11)])
        )
        msg_type = rng.choice(
            ["arrival", "arrival", "departure", "correction", "withdrawal"]
        )
        record = _inject_edge_cases(
            rng,
            rng.choice(records),
            _EDGE_CASE_VALUES | {"i94port": _PORTS + [""]},
            0.1,
        )
        timestamps = {
            "event_time": event_time,
            "received_at": event_time + rng.choice(delays),
        }
        messages.append(
            {**record, **timestamps, "msg_id": msg_id, "msg_type": msg_type}
        )
    messages += rng.sample(messages, 50) + [make_message(9000, "arrival", 1)] * 300
    return rng.sample(messages, len(messages))


def _generate_cities(rng: random.Random) -> list[dict]:
    numeric_cols = [
        "median_age",
        "male_population",
        "total_population",
        "foreign_born",
        "race_count",
    ]
    edge_cases = dict.fromkeys(numeric_cols, _EDGE_CASE_NUMERIC_STRINGS) | {
        "city": [None, ""],
        "state_code": [None, "S1"],
    }
    rows = []
    for index, town in enumerate(_TOWNS):
        city = {
            "city": town,
            "state_code": f"S{index % 3}",
            "median_age": f"{rng.randrange(25, 45)}.5",
            "male_population": "400",
            "female_population": str(600 + 70 * index),
            "total_population": str(1000 + 70 * index),
            "foreign_born": str(rng.randrange(1200)),
        }
        for race in range(2 + index % 3):
            count = "0" if index == 11 else str(rng.randrange(1, 900))
            rows.append(
                _inject_edge_cases(
                    rng,
                    {**city, "race": f"R{race}", "race_count": count},
                    edge_cases,
                    0.04,
                )
            )
    return rows + rng.sample(rows, 4)


def _generate_airports(rng: random.Random) -> list[dict]:
    locations = [
        (port, f"US-S{i % 3}", town)
        for i, (port, town) in enumerate(zip(_PORTS, _TOWNS))
    ]
    locations += [
        locations[1],
        ("P02", "ES-S0", _TOWNS[0]),
        ("0", "US-", "X"),
        ("empty-value", "US", "X"),
    ]
    misspelled_towns = [
        "town aaa ",
        "Twn DDD",
        "SEASIDE",
        "Séaside",
        "O",
        "Towm GGGx",
        "#\\ far",
        " ",
    ]
    locations += [
        ("P03", f"US-S{state}-A", town) for town in misspelled_towns for state in (0, 1)
    ]
    columns = ["iata_code", "iso_region", "municipality"]
    rows = [
        dict(zip(columns, location), ident=f"F{index}")
        for index, location in enumerate(locations)
    ]
    edge_cases = dict.fromkeys([*columns, "ident"], [None, ""]) | {
        "iata_code": [None, "", "NEW", "OLD"]
    }
    return rows + [
        _inject_edge_cases(rng, row, edge_cases, 0.5) for row in rng.sample(rows, 15)
    ]


def _generate_csv_files(rng: random.Random) -> list[dict]:
    column_renames = {"state": "state_code", "count": "race_count"}
    city_headers = {
        header: column_renames.get(name, name)
        for header, name in CITY_CSV.columns.items()
    }
    files = []
    for variant, (bom, line_ending) in enumerate([("", "\n"), ("\ufeff", "\r\n")]):
        for csv_format, headers, rows in [
            (CITY_CSV, city_headers, _generate_cities(rng)),
            (
                AIRPORT_CSV,
                {name: name for name in RAW_AIRPORTS_SCHEMA.names},
                _generate_airports(rng)[5:],
            ),
        ]:
            header_row = rng.sample(list(headers), len(headers)) + ["a;b,c"] * variant
            buffer = io.StringIO()
            quoting = csv.QUOTE_ALL if variant else csv.QUOTE_MINIMAL
            writer = csv.writer(
                buffer,
                delimiter=csv_format.separator,
                lineterminator=line_ending,
                quoting=quoting,
            )
            writer.writerow(header_row)
            for row in rows:
                fields = [row.get(headers.get(header)) for header in header_row]
                writer.writerow(
                    rng.choice(
                        [fields] * 12 + [fields[:4], [*fields, "stray"], [], [" "]]
                    )
                )
            files.append(
                {
                    "file_path": f"e{variant}/{csv_format.file_name}",
                    "content": bom + buffer.getvalue(),
                }
            )
    return [
        *files,
        {"file_path": "e0/old-us-cities-demographics.csv", "content": "other"},
    ]


def _generate_sas_files(rng: random.Random) -> list[dict]:
    paths = [
        f"a/whole/{name}"
        for name in monthly_file_names(2016) + monthly_file_names(2017)[:1]
    ]
    paths += [f"partial/{name}" for name in monthly_file_names(2016)[2:]]
    paths += ["partial/I94_JAN16_SUB.sas7bdat", "partial/i94_foo16_sub.sas7bdat"]
    schemas = [
        SAS_COLUMNS,
        {name.upper(): dtype for name, dtype in reversed(SAS_COLUMNS.items())},
        {**SAS_COLUMNS, "desk": str, "arrdate": float},
        {name: dtype for name, dtype in SAS_COLUMNS.items() if name != "gender"},
    ]
    files = []
    for index, path in enumerate(paths):
        schema, ports = schemas[index % len(schemas)], [
            "P00",
            "007",
            " P00",
            "Éü",
            " ",
            None,
        ]
        records = [
            _generate_arrival(rng, n) for n in range(rng.choice([0, 3, 20, 300]))
        ]
        records = [record | {"i94port": rng.choice(ports)} for record in records]
        rows = [[record.get(name.lower()) for name in schema] for record in records]
        files.append(
            {
                "file_path": path,
                "content": build_sas_file(schema, rows, mixed=index % 3 == 0),
            }
        )
    return files
