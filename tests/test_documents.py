"""Tests for validating, flattening and profiling response bodies. All bodies are synthetic, and many are corrupt."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from skyledger.plans.polls import FIELD_MAPPINGS
from skyledger.reports.feed import document_path_profile
from tests import row_by_row
from tests.support import (
    ALL_DATASETS,
    assert_same_rows,
    at,
    make_poll,
    make_response,
    write_tables,
)

EDGE_CASE_VALUES = [
    *[
        "null",
        "true",
        "false",
        "0",
        "-0.9",
        "1013.9",
        "3600.0",
        "1e3",
        "1.5E300",
        "1e400",
        "1e-400",
        "-7",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809",
        "9.3e18",
    ],
    *["253402300799", "253402300800", "-62135596800", "-62135596801", "1741608000000"],
    *[
        '"87"',
        '" +87 "',
        '"87.5"',
        '"8_7"',
        '"\\t87"',
        '"87\\n"',
        '"٨٧"',
        '"99999999999999999999"',
        '""',
        '" "',
    ],
    *[
        '"NaN"',
        '"Infinity"',
        '"null"',
        '"true"',
        '"{}"',
        '"a\\"b\\\\"',
        '"\\u00e9\\ud83c\\udf27"',
        '" "',
    ],
    *["[]", "{}", "[1]", '{"a": 1}'],
]
CONTAINERS = [
    "null",
    "[]",
    "{}",
    "7",
    '""',
    '"x"',
    "[null]",
    "[[]]",
    '[5, {"id": 1}]',
    '{"id": 1}',
    '[{"lat": 1}]',
]
VALID_BODY = json.dumps(make_response())
MALFORMED_BODIES = [
    *[
        VALID_BODY + suffix
        for suffix in (" x", "}", "]", ",", ",1]", VALID_BODY, ',"seal":1}', "\x00")
    ],
    *[
        VALID_BODY + suffix
        for suffix in (
            "," + VALID_BODY,
            ',{"_seal":1}]}',
            '],"list":[{},' + VALID_BODY,
            '],"other":[1',
        )
    ],
    VALID_BODY.replace("}]", '}, {"main": "a\\x, "icon": "b"}]'),
    *[
        VALID_BODY[:-1],
        VALID_BODY[:-1] + ",}",
        VALID_BODY.replace('"', "'"),
        "﻿" + VALID_BODY,
        "/* c */" + VALID_BODY,
    ],
    *[
        VALID_BODY.replace("12.5", number)
        for number in ("NaN", "Infinity", "012", "+1", "1.", ".5")
    ],
    *[
        VALID_BODY[:-1] + f', "unread": {value}}}'
        for value in ('"a\tb"', '"\\x"', "tru", "[1,]", '{"a"}', "NaN")
    ],
    *["", " ", "<html></html>", "nullx", "1 2", None],
]
OTHER_JSON = [
    "null",
    "3",
    ' "text" ',
    "true",
    f"[{VALID_BODY}]",
    f"\r\n {VALID_BODY}\n",
    '{"a":\n"b c\u0085"}',
    "{}",
]


def make_body_with_field(path: str, raw_json: str | None) -> str:
    """Build a body from a valid response, setting the field at ``path`` to ``raw_json`` or omitting it if None."""
    document = parent = make_response()
    *parent_segments, leaf_key = path.replace("[0]", ".0").split(".")
    for segment in parent_segments:
        parent = parent[int(segment) if segment == "0" else segment]
    parent.pop(leaf_key, None)
    if raw_json is not None:
        parent[leaf_key] = "<value>"
    return json.dumps(document).replace('"<value>"', raw_json or "")


@pytest.fixture(scope="module")
def corrupt_dir(tmp_path_factory) -> str:
    bodies = [
        make_body_with_field(field.path, value)
        for field in FIELD_MAPPINGS
        for value in [None, *EDGE_CASE_VALUES]
    ]
    bodies += [
        make_body_with_field(name, value)
        for name in ("sys", "coord", "main", "weather")
        for value in CONTAINERS
    ]
    bodies += [
        VALID_BODY.replace("}]", f"}}, {extra_element}]")
        for extra_element in ("5", "null", '{"id": "x"}')
    ]
    bodies += MALFORMED_BODIES + OTHER_JSON
    polls = [make_poll(poll_id, body) for poll_id, body in enumerate(bodies)]
    polls += [
        make_poll(-status, VALID_BODY, http_status=status)
        for status in (302, 399, 400, 503)
    ]
    return write_tables(
        tmp_path_factory.mktemp("corrupt"),
        polls=[*polls, make_poll(-1, VALID_BODY, http_status=None), *polls[:9]],
    )


def iter_typed_paths(value, path: str | None = None):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    if path is not None:
        yield path, json_types.get(type(value), "null")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_typed_paths(
                member, name if path is None else f"{path}.{name}"
            )
    elif isinstance(value, list):
        for element in value:
            yield from iter_typed_paths(element, f"{path}[]")


@pytest.fixture(scope="module")
def nested_dir(tmp_path_factory) -> str:
    rng = random.Random(4)
    strings = ["", "a", "a.b", "a[]", '"', "\\", '":', "-1", "2e5", "{", "é\n"]

    def generate_value(depth: int):
        kind = rng.randrange(5 if depth else 3)
        if kind == 3:
            return [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        if kind == 4:
            return {
                name: generate_value(depth - 1)
                for name in rng.sample(strings, rng.randrange(4))
            }
        return rng.choice(
            [strings, [0, -1.5, 1e300, 10**30], [True, False, None]][kind]
        )

    bodies = [
        json.dumps(
            {name: generate_value(4) for name in rng.sample(strings, 3)},
            indent=rng.choice([None, 1]),
        )
        for _ in range(300)
    ]
    bodies += [
        '{"deep": ' + "[" * 150 + "]" * 150 + "}",
        json.dumps({"long": '"\\' * 20_000}),
    ]
    polls = [
        make_poll(poll_id, body, at("2025-03-10", minutes=poll_id))
        for poll_id, body in enumerate(bodies)
    ]
    return write_tables(tmp_path_factory.mktemp("nested"), polls=polls + polls[:20])


@pytest.mark.parametrize(
    "data_dir", [*ALL_DATASETS, "corrupt", "nested"], indirect=True
)
def test_path_profile_matches_python_reference(spark, data_dir):
    fetch_times_by_path = defaultdict(list)
    for poll in row_by_row.read_distinct_polls(data_dir):
        if isinstance(document := row_by_row.parse(poll), dict):
            for typed_path in set(iter_typed_paths(document)):
                fetch_times_by_path[typed_path].append(poll["fetched_at"])
    expected = [
        {
            "path": path,
            "json_type": json_type,
            "polls": len(times),
            "first_seen": min(times),
            "last_seen": max(times),
        }
        for (path, json_type), times in fetch_times_by_path.items()
    ]
    assert_same_rows(document_path_profile(spark, data_dir), expected)
