"""Tests that streaming output matches batch output regardless of micro-batching, ordering, duplicates and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from skyledger.schemas import (
    FACT,
    POLLS,
    TableSpec,
)
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.marts import stream_daily_mart, stream_rolling_trend
from skyledger.streaming.monitors import (
    stream_latest_conditions,
    stream_poll_health,
    stream_poll_outages,
)
from tests.row_by_row import read_distinct_polls
from tests.support import (
    INPUT_TABLES,
    at,
    make_poll,
    read_rows,
    collect_rows,
    write_rows,
)


class LandingZone:
    """A copy of ``source_dir`` in which the streamed table starts empty and is populated one file at a time."""

    def __init__(self, landing_dir: Path, source_dir: str, stream_spec: TableSpec):
        self.path = str(landing_dir)
        self._streamed = stream_spec
        self._files = 0
        self.rows = read_rows(source_dir, stream_spec)
        random.Random(3).shuffle(self.rows)
        for spec in INPUT_TABLES.values():
            if spec is not stream_spec:
                write_rows(
                    landing_dir / f"{spec.name}.parquet",
                    spec,
                    read_rows(source_dir, spec),
                )

    def land(self, rows: list[dict]) -> None:
        self._files += 1
        write_rows(
            Path(
                self.path,
                f"{self._streamed.name}.parquet",
                f"part-{self._files}.parquet",
            ),
            self._streamed,
            rows,
        )


def test_late_arriving_failure_merges_outages_across_midnight(
    spark, empty_dir, tmp_path, output_dir
):
    landing = LandingZone(tmp_path / "landing", empty_dir, POLLS)
    landing.land(
        [
            make_poll(1, None, at("2025-03-10 22:45"), http_status=None),
            make_poll(2, None, at("2025-03-11 01:45"), http_status=500),
        ]
    )
    assert stream_poll_outages(spark, landing.path, output_dir).count() == 2
    landing.land([make_poll(3, None, at("2025-03-11 00:15"), http_status=404)])
    (outage,) = collect_rows(stream_poll_outages(spark, landing.path, output_dir))
    assert list(outage.values()) == [
        "Alpha",
        at("2025-03-10 22:45"),
        at("2025-03-11 01:45"),
        3,
        1,
    ]


def test_rejects_warehouse_as_file_stream_source(spark, awkward_dir, output_dir):
    assert Warehouse(spark, output_dir, awkward_dir)[FACT].exists
    with pytest.raises(ValueError, match="belongs to a warehouse"):
        stream_daily_mart(spark, output_dir, output_dir)
