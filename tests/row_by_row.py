"""The jobs done the slow, obvious way, one row at a time in plain Python, for comparison."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import date
from itertools import count
from statistics import fmean

from skyledger.plans import polls as rules
from skyledger.schemas import (
    BRIDGE,
    CITY_ATTRIBUTES,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    MEASURES,
    POLLS,
    STAGING,
)
from tests.support import at, read_rows

ABSENT, REFUSED = object(), object()


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse(poll: dict):
    if poll["http_status"] is None or poll["http_status"] >= 400:
        return ABSENT
    try:
        return json.loads(poll["body"], parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return ABSENT


def _get_by_path(value, path: str):
    for step in path.replace("[0]", ".0").split("."):
        if step == "0":
            value = value[0] if isinstance(value, list) and value else ABSENT
        else:
            value = value.get(step, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def _convert(field: rules.FieldMapping, value):
    is_number = type(value) in (int, float) and math.isfinite(value)
    if value is ABSENT:
        return 0 if field.optional else REFUSED
    if field.conversion is rules.INTEGER:
        spelled = isinstance(value, str) and re.fullmatch(" *[+-]?[0-9]+ *", value)
        accepted = (is_number or spelled or isinstance(value, bool)) and -(
            2**63
        ) <= int(value) < 2**63
        return int(value) if accepted else REFUSED
    if value is None:
        return None
    if field.conversion is rules.TEXT:
        return value if isinstance(value, str) else REFUSED
    if field.conversion is rules.DOUBLE_VALUE:
        return float(value) if is_number else REFUSED
    if not is_number or value != int(value) or not -(2**63) <= value < 2**63:
        return REFUSED
    if field.conversion is rules.LONG_VALUE:
        return int(value)
    try:
        return at("1970-01-01", seconds=value)
    except OverflowError:
        return REFUSED


def check(poll: dict) -> tuple[str | None, list[str], dict]:
    """The reason to reject a poll, the columns at fault, and its staging row."""
    document = parse(poll)
    if not isinstance(document, dict):
        return (
            "http_error" if (poll["http_status"] or 400) >= 400 else "not_json_object",
            [],
            {},
        )
    row = {
        field.column: _convert(field, _get_by_path(document, field.path))
        for field in rules.FIELD_MAPPINGS
    }
    faults = sorted(name for name, value in row.items() if value is REFUSED)
    missing = any(
        _get_by_path(document, field.path) is ABSENT and not field.optional
        for field in rules.FIELD_MAPPINGS
    )
    reason = "missing_field" if missing else "bad_value" if faults else None
    return reason, faults, row | {"ingestion_timestamp": poll["fetched_at"]}


def read_distinct_polls(data_dir: str) -> list[dict]:
    polls = {poll["poll_id"]: poll for poll in read_rows(data_dir, POLLS)}
    return sorted(
        polls.values(), key=lambda poll: (poll["fetched_at"], poll["poll_id"])
    )


def _index_by_key(rows: list[dict], *key: str) -> dict[tuple, list[dict]]:
    """Rows by key. A key with a null is left out, so it never matches."""
    index = defaultdict(list)
    for row in rows:
        if all(row[name] is not None for name in key):
            index[tuple(row[name] for name in key)].append(row)
    return index


class ReferenceWarehouse:
    def __init__(self, data_dir: str):
        self.staging = read_rows(data_dir, STAGING)
        self.cities = read_rows(data_dir, DIM_CITY)
        self.conditions = read_rows(data_dir, DIM_CONDITION)
        self.facts = read_rows(data_dir, FACT)
        self.bridge = read_rows(data_dir, BRIDGE)
        # If set, the staging rows that the last ingest wrote, which are then the only ones processed.
        self.batch: dict[int, dict] | None = None
        self._new_ids = (("new", number) for number in count())

    def ingest(self, polls: list[dict]) -> dict[int, dict]:
        stored = _index_by_key(self.staging, "city_name", "observation_time")
        written = {}
        for reason, _, row in map(check, polls):
            if reason:
                continue
            key = row["city_name"], row["observation_time"]
            for match in stored[key]:
                match.update(
                    row,
                    **{
                        name: match[name]
                        for name in ("country", "latitude", "longitude")
                    },
                )
            written |= {id(match): match for match in stored[key] or [row]}
            if not stored[key]:
                self.staging.append(row)
                stored[key] += [] if None in key else [row]
        return written

    def _day(self, run_date: date) -> list[dict]:
        rows = self.staging if self.batch is None else self.batch.values()
        return [row for row in rows if row["ingestion_timestamp"].date() == run_date]

    def upsert_cities(self, run_date: date) -> None:
        names = ["city_name", "country", *CITY_ATTRIBUTES]
        variants = {
            tuple(row[name] for name in names)
            for row in self._day(run_date)
            if row["city_name"] is not None
        }
        source = [dict(zip(names, variant)) for variant in variants]
        known = _index_by_key(self.cities, "city_name", "country")
        reported = _index_by_key(source, "city_name", "country")
        for row in self.cities:
            matches = reported[row["city_name"], row["country"]]
            row.update(
                matches[0] if len(matches) == 1 else {},
                action=["kept", "updated", "conflict"][min(2, len(matches))],
            )
        unknown = [row for row in source if not known[row["city_name"], row["country"]]]
        self.cities += [
            row | {"city_id": next(self._new_ids), "action": "inserted"}
            for row in unknown
        ]

    def insert_conditions(self) -> None:
        known = {row["weather_id"] for row in self.conditions}
        names = ["weather_id", "weather_main", "weather_description", "weather_icon"]
        variants = {
            tuple(row[name] for name in names)
            for row in self.staging
            if row["weather_id"] not in known
        }
        self.conditions += [
            dict(zip(DIM_CONDITION.columns, variant)) for variant in variants
        ]

    def _pairs(self, run_date: date) -> list[tuple[dict, list[dict]]]:
        """The day's rows under each of their city ids, with the facts that they match."""
        cities = _index_by_key(self.cities, "city_name", "country")
        facts = _index_by_key(self.facts, "city_id", "observation_time")
        return [
            (
                row | {"city_id": city["city_id"]},
                facts[city["city_id"], row["observation_time"]],
            )
            for row in self._day(run_date)
            for city in cities[row["city_name"], row["country"]]
        ]

    def insert_facts(self, run_date: date) -> list[dict]:
        columns = ["city_id", "observation_time", *MEASURES]
        inserted = [
            {name: row[name] for name in columns}
            for row, facts in self._pairs(run_date)
            if not facts
        ]
        self.facts += [
            row | {"observation_id": next(self._new_ids)} for row in inserted
        ]
        return inserted

    def process(self, run_date: date) -> list[dict]:
        self.upsert_cities(run_date)
        self.insert_conditions()
        inserted = self.insert_facts(run_date)
        for row, facts in self._pairs(run_date):
            self.bridge += [
                {
                    "observation_id": fact["observation_id"],
                    "weather_id": row["weather_id"],
                }
                for fact in facts
            ]
        return inserted

    def ingest_then_process(self, polls: list[dict]) -> None:
        for day in sorted({poll["fetched_at"].date() for poll in polls}):
            self.ingest([poll for poll in polls if poll["fetched_at"].date() == day])
            self.process(day)

    def names_of(self, city_id) -> dict:
        city = next((row for row in self.cities if row["city_id"] == city_id), {})
        stored_id = city_id if isinstance(city_id, int) else None
        return {
            "stored_city_id": stored_id,
            "city_name": city.get("city_name"),
            "country": city.get("country"),
        }

    def marts(self) -> list[dict]:
        def of(function, rows: list[dict], column: str):
            values = [row[column] for row in rows if row[column] is not None]
            return function(values) if values else None

        by_city = defaultdict(lambda: defaultdict(list))
        for fact in self.facts:
            by_city[fact["city_id"]][
                fact["observation_time"] and fact["observation_time"].date()
            ].append(fact)
        result = []
        for city_id, days in by_city.items():
            series, names = [], self.names_of(city_id)
            for day in sorted(days, key=lambda day: day or date.min):
                row = names | {"date": day, "observation_count": len(days[day])}
                for name in (
                    "temperature",
                    "pressure",
                    "humidity",
                    "wind_speed",
                    "cloud_percentage",
                    "visibility",
                ):
                    row[f"avg_{name}"] = of(fmean, days[day], name)
                row |= {
                    "min_temperature": of(min, days[day], "temp_min"),
                    "max_temperature": of(max, days[day], "temp_max"),
                }
                previous = series[-1]["avg_temperature"] if series else None
                series.append(row)
                for name in ("temperature", "humidity", "pressure"):
                    row[f"rolling_avg_7day_{name}"] = of(
                        fmean, series[-7:], f"avg_{name}"
                    )
                change = (
                    0
                    if None in (previous, row["avg_temperature"])
                    else row["avg_temperature"] - previous
                )
                trend = (
                    "INCREASING"
                    if change > 1e-9
                    else "DECREASING" if change < -1e-9 else "STABLE"
                )
                row |= {
                    "previous_day_temperature": previous,
                    "temperature_trend": None if previous is None else trend,
                }
            result += series
        return result
