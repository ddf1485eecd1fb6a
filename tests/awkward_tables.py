"""Small synthetic tables with low-cardinality values, so nulls, ties and duplicate keys are frequent."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import (
    at,
    make_city,
    make_fact,
    make_poll,
    make_response,
    make_staging_row,
    write_tables,
)

NAMES = ["Alpha", "alpha", "Alpha ", "Bêta", "Quorvenhithe", "O'Gamma/=%", "Δέλτα"]
COUNTRIES = ["AA", "AA", "AA", "BB", None]
# Edge cases: near the date line, near a pole, at the origin, and null or out of range.
COORDINATES = [
    (10.0, 179.9),
    (10.1, -179.9),
    (10.5, -179.8),
    (89.9, 0.0),
    (89.9, 180.0),
    (0.0, 0.0),
    (None, 5.0),
    (95.0, 0.0),
]
UTC_OFFSETS = [0, 20700, -43200, 64800, 64801, None]
CONDITIONS = [
    (800, "Clear"),
    (500, "Rain"),
    (300, "Drizzle"),
    (600, "Snow"),
    (999, None),
]
MIDNIGHT = at("2025-03-10")


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    pick = rng.choice
    times = [
        MIDNIGHT + timedelta(minutes=minutes)
        for minutes in (-4000, -181, -1, 0, 7, 20, 45, 59, 60, 240, 420, 601, 1439)
    ]
    times += [at("2024-11-15"), at("1969-12-31 23:59:59"), None]

    def random_readings() -> dict:
        return {
            "temperature": pick([None, -90.0, 0.0, 7.5, 7.5, 20.25, 60.0, 290.0]),
            "temp_min": pick([None, -3.0, 5.0, 9.0]),
            "temp_max": pick([None, 8.0, 9.0, 30.0]),
            "pressure": pick([0, 850, 1013, 1101]),
            "humidity": pick([0, 55, 100, 255]),
            "cloud_percentage": pick([-1, 20, 100]),
            "wind_speed": pick([None, -1.0, 0.0, 4.5, 121.0]),
            "wind_degree": pick([-1, 0, 11, 12, 348, 349, 360, 725]),
        }

    def random_location() -> dict:
        latitude, longitude = pick(COORDINATES)
        return {
            "latitude": latitude,
            "longitude": longitude,
            "timezone": pick(UTC_OFFSETS),
        }

    cities = [
        make_city(city_id, pick(NAMES[:5]), pick(COUNTRIES), **random_location())
        for city_id in range(-2, 14)
    ]
    city_ids = [*range(-2, 9), 14, 2**40]

    observations = [
        (pick(city_ids), pick(times), random_readings()) for _ in range(120)
    ]
    for city_id in city_ids[:8]:
        day = at("2024-01-20")
        while day < MIDNIGHT:
            day += timedelta(
                days=pick([0, 1, 1, 1, 1, 2, 45]), hours=pick([0, 0, 2, 7, 8])
            )
            temperature = float(day.month + city_id + rng.randrange(4))
            observations.append(
                (
                    city_id,
                    day,
                    random_readings()
                    | {
                        "temperature": temperature,
                        "temp_max": temperature + day.day // 8 * 9,
                    },
                )
            )
    facts = [
        make_fact(3 * i - 50, city_id, time, **values)
        for i, (city_id, time, values) in enumerate(observations)
    ]

    def random_staging_row() -> dict:
        weather_id, main = pick(CONDITIONS)
        ingested_at = MIDNIGHT + timedelta(
            hours=pick([-30, -1, 0, 0, 3, 3, 23]),
            microseconds=pick([-1, 0, 0, 5, 10**9, 2 * 10**9]),
        )
        sun_times = {
            "sunrise": pick([None, times[3], times[5]]),
            "sunset": pick([None, times[3], times[9], times[9]]),
        }
        conditions = {
            "weather_id": weather_id,
            "weather_main": main,
            "weather_icon": pick(["d", "n", None]),
        }
        name = pick([*NAMES, None])
        location = random_location() if name in ("Alpha", "Δέλτα") else {}
        return make_staging_row(
            name,
            pick(times),
            ingested_at,
            country=pick(COUNTRIES),
            **random_readings(),
            **location,
            **sun_times,
            **conditions,
        )

    staging = [random_staging_row() for _ in range(260)]
    staging += staging[:15]
    cities_by_id = {row["city_id"]: row for row in cities}
    staging += [
        make_staging_row(
            cities_by_id[city_id]["city_name"],
            time,
            MIDNIGHT,
            country=cities_by_id[city_id]["country"],
            **values,
        )
        for city_id, time, values in observations[:40]
        if city_id in cities_by_id
    ]

    def random_response_body() -> str | None:
        response = make_response(
            pick([*NAMES, "Newtown", None]),
            pick(times),
            pick([None, 1.5, 2, 3.25]),
            pick(COUNTRIES),
        )
        response["coord"]["lat"] = pick([10.5, 10.5, 10.5, 11.0, None])
        response["weather"][0]["id"] = pick([800, 800, 701, "702"])
        response |= pick(
            [
                {},
                {},
                {"rain": {"1h": pick([0.5, 2, "trace", None])}},
                {"rain": []},
                {"x.y": [[1], [], {"": None}]},
            ]
        )
        response |= pick(
            [{}] * 12
            + [
                {"weather": []},
                {"main": None},
                {"visibility": None},
                {"sys": {}},
                {"timezone": 0.5},
            ]
        )
        text = json.dumps(
            response, indent=pick([None, 2]), ensure_ascii=pick([True, False])
        )
        return pick([text] * 16 + [None, text[:-9], text + "}", f"[{text}]", "null"])

    def random_fetched_at():
        return MIDNIGHT + timedelta(
            minutes=pick([0, 30, 90, 181, 600, 1439, 1440, 1500, 1530, 1620]),
            microseconds=pick([0, 0, 1]),
        )

    polls = [
        make_poll(
            poll_id,
            random_response_body(),
            random_fetched_at(),
            requested_city=pick(NAMES),
            http_status=pick([200] * 7 + [399, 400, None]),
        )
        for poll_id in rng.sample(range(1000), 400)
    ]
    for late_poll in polls[:20]:
        late_poll["run_hour"] -= timedelta(minutes=330)
    polls += rng.sample(polls, 40)

    links = [(rng.randrange(-5, 200), pick(CONDITIONS)[0]) for _ in range(400)]
    links += [(i, pick([800, 800, 600, 999, 500])) for i in range(200, 400)]
    bridge = [
        {"observation_id": 3 * i - 50, "weather_id": weather_id}
        for i, weather_id in links
    ]

    return write_tables(
        folder,
        tracked=[
            {"entry_id": entry_id, "requested_city": name}
            for entry_id, name in enumerate([*NAMES[1:], "Bêta", "Unpolled"])
        ],
        polls=polls,
        staging=staging,
        cities=cities,
        conditions=[
            {"weather_id": weather_id, "main": main}
            for weather_id, main in [*CONDITIONS[:3], (500, "Mist"), (500, "Rain")]
        ],
        facts=facts,
        bridge=bridge,
    )


def write_sparse_tables(folder: Path, seed: int = 1) -> str:
    """Write tables for hundreds of cities with only a few rows each, to cover every event ordering."""
    rng = random.Random(seed)
    pick = rng.choice
    days = [
        MIDNIGHT - timedelta(days=days_ago)
        for days_ago in (*range(12), 30, 31, 32, 44, 45, 90)
    ]
    cities, facts, staging = [], [], []
    for name in (f"Town {number}" for number in range(400)):
        for _ in range(pick([0, 1, 1, 2])):
            cities.append(make_city(len(cities), name, pick(["AA", "AA", "AA", None])))
            for time in rng.sample([*days, None], rng.randrange(len(days))):
                facts.append(
                    make_fact(
                        len(facts),
                        len(cities) - 1,
                        time,
                        temperature=pick([None, 1.0, 2.0, 4.5]),
                    )
                )
        times = rng.sample([*days[:12], None], 3)
        for _ in range(rng.randrange(9)):
            values = {
                "country": pick(["AA"] * 5 + [None]),
                "timezone": pick([0, 3600, None]),
            }
            staging.append(
                make_staging_row(
                    name,
                    pick(times),
                    pick(days[:4]),
                    temperature=rng.random(),
                    **values,
                )
            )
    return write_tables(folder, cities=cities, facts=facts, staging=staging)
