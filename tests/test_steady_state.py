"""Tests for the cost of hourly or daily incremental loads on a populated warehouse: rows written and directories read."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from skyledger import samples
from skyledger.jobs.housekeeping import compact_tables
from skyledger.reports.dashboards import city_history_lookup
from skyledger.reports.feed import ingest_run_metrics
from skyledger.schemas import MARTS, TableSpec
from skyledger.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, collect_rows


def get_last_write_row_count(spark, output_dir: str, spec: TableSpec) -> int:
    *_, last_step = Warehouse(spark, output_dir)[spec].commit.steps.values()
    return last_step["metrics"]["rows"]


def corrupt_files(output_dir: str, spec: TableSpec, *exclude: str) -> None:
    """Corrupt a table's Parquet files, except those whose path contains any substring in ``exclude``."""
    files = [
        path
        for path in Path(output_dir, spec.name).rglob("*.parquet")
        if not any(s in str(path) for s in exclude)
    ]
    assert files
    for path in files:
        path.write_bytes(b"spoilt by the test")


def test_refresh_writes_only_affected_rows_and_compaction_preserves_data(
    spark, sample_dir, output_dir
):
    refreshed_rows = collect_rows(
        samples.incremental_mart_refresh(spark, sample_dir, output_dir)
    )
    num_rows_with_new_facts = sum(row["new_observations"] > 0 for row in refreshed_rows)
    assert [get_last_write_row_count(spark, output_dir, spec) for spec in MARTS] == [
        num_rows_with_new_facts,
        *[len(refreshed_rows)] * 2,
    ]

    snapshots = [Warehouse(spark, output_dir)[spec] for spec in MARTS]
    compact_tables(spark, output_dir)
    for snapshot in snapshots:
        compacted = Warehouse(spark, output_dir)[snapshot.spec]
        assert (
            not compacted.scattered_periods
            and compacted.commit.source_version == snapshot.commit.source_version
        )
        assert_same_rows(compacted.read(), collect_rows(snapshot.read()), tolerance=0)
