"""Helpers for building small test tables and comparing results as multisets of rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.definitions import load_sql_definition
from skyledger.schemas import (
    BRIDGE,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    MEASURES,
    POLLS,
    STAGING,
    TRACKED_CITIES,
    TableSpec,
)

INPUT_TABLES = {
    "tracked": TRACKED_CITIES,
    "polls": POLLS,
    "staging": STAGING,
    "cities": DIM_CITY,
    "conditions": DIM_CONDITION,
    "facts": FACT,
    "bridge": BRIDGE,
}
ALL_DATASETS = ("sample", "awkward", "empty")


def at(iso_timestamp: str, **offset: float) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(
        tzinfo=timezone.utc
    ) + timedelta(**offset)


def write_rows(path: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema())), path
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    for name, spec in INPUT_TABLES.items():
        write_rows(data_dir / f"{spec.name}.parquet", spec, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def make_measures(**overrides) -> dict:
    return {
        name: 0 if data_type.typeName() == "long" else 10.0
        for name, data_type in MEASURES.items()
    } | overrides


def make_fact(
    observation_id: int, city_id: int, time: datetime | None, **overrides
) -> dict:
    return {
        "observation_id": observation_id,
        "city_id": city_id,
        "observation_time": time,
        **make_measures(**overrides),
    }


def make_city(
    city_id: int, name: str = "Alpha", country: str | None = "AA", **overrides
) -> dict:
    return {
        "city_id": city_id,
        "city_name": name,
        "country": country,
        "latitude": 1.0,
        "longitude": 2.0,
        "timezone": 0,
    } | overrides


def make_staging_row(
    name: str | None, time: datetime | None, ingestion_time: datetime, **overrides
) -> dict:
    row = (
        dict.fromkeys(STAGING.columns)
        | make_measures()
        | {
            "country": "AA",
            "latitude": 1.0,
            "longitude": 2.0,
            "timezone": 0,
        }
    )
    return (
        row
        | {
            "city_name": name,
            "observation_time": time,
            "ingestion_timestamp": ingestion_time,
            "weather_id": 800,
        }
        | overrides
    )


def make_response(
    name="Alpha",
    time: datetime | None = at("2025-03-10 12:00"),
    temperature=12.5,
    country="AA",
) -> dict:
    """Build a synthetic weather API response that passes validation."""
    return {
        "name": name,
        "sys": {"country": country, "sunrise": 1741586400, "sunset": 1741629600},
        "coord": {"lat": 10.5, "lon": 20.25},
        "timezone": 3600,
        "main": {
            "temp": temperature,
            "feels_like": 11,
            "temp_min": 10.0,
            "temp_max": 14.0,
            "pressure": 1013,
            "humidity": 87,
        },
        "clouds": {"all": 40},
        "wind": {"speed": 3.5, "deg": 350},
        "weather": [
            {"id": 800, "main": "Clear", "description": "open sky", "icon": "s0d"}
        ],
        "dt": time and int(time.timestamp()),
    }


def make_poll(
    poll_id: int,
    body: dict | str | None,
    fetch_time: datetime = at("2025-03-10 13:00:05"),
    **overrides,
) -> dict:
    return {
        "poll_id": poll_id,
        "requested_city": "Alpha",
        "run_hour": fetch_time.replace(minute=0, second=0, microsecond=0)
        - timedelta(hours=1),
        "fetched_at": fetch_time,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES.values():
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    return query_duckdb(data_dir, load_sql_definition(name))


def _sort_key(row: dict, columns: list[str]):
    """Build a sort key with non-float values first, so rounding can only reorder otherwise equal rows."""
    values = [row[name] for name in columns]
    exact_keys = [(value is not None, value) for value in values]
    float_keys = [
        (value is not None, round(value or 0, 5))
        for value in values
        if value is None or isinstance(value, float)
    ]
    return [
        (False, None) if isinstance(value, float) else (is_not_null, value)
        for is_not_null, value in exact_keys
    ], float_keys


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])
    assert set(actual[0]) == set(columns)
    for actual_row, expected_row in zip(
        *[
            sorted(rows, key=lambda row: _sort_key(row, columns))
            for rows in (actual, expected)
        ]
    ):
        for name in columns:
            if isinstance(expected_row[name], float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=1e-12,
                    abs_tol=tolerance,
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == expected_row[name], (
                    name,
                    actual_row,
                    expected_row,
                )


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]
