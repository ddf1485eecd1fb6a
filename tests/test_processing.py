from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.jobs.consolidation import city_consolidation
from skyledger.jobs.maintenance import (
    bridge_compaction,
    fact_apply_corrections,
    fact_deduplication,
    implausible_readings,
)
from skyledger.plans.marts import daily_summary, with_window_metrics
from skyledger.reports.audits import warehouse_integrity_audit
from skyledger.samples import (
    RUN_DATE,
    dim_city_upsert,
    fact_observation_insert,
    incremental_mart_refresh,
    processing_rerun,
    warehouse_processing,
)
from skyledger.schemas import (
    BRIDGE,
    CITY_CONFLICTS,
    CLEAN_FACT,
    DAILY_MART,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    IMPLAUSIBLE_FACT,
    MARTS,
    ROLLING_MART,
    STAR_TABLES,
    TREND_MART,
)
from skyledger.sources.warehouse import Warehouse
from tests.row_by_row import ReferenceWarehouse, read_distinct_polls
from tests.support import (
    ALL_DATASETS,
    assert_same_rows,
    at,
    make_city,
    run_reference_query,
    make_fact,
    read_rows,
    collect_rows,
    make_staging_row,
    drop_columns,
    write_tables,
)


def assert_star_schema(spark, output_dir: str, reference: ReferenceWarehouse) -> None:
    """Assert that the tables match the reference, ignoring surrogate key values, and that those keys are unique."""
    warehouse = Warehouse(spark, output_dir)
    cities = collect_rows(warehouse[DIM_CITY].read())
    facts = collect_rows(warehouse[FACT].read())
    assert_same_rows(
        drop_columns(cities, "city_id"),
        drop_columns(reference.cities, "city_id", "action"),
    )
    assert_same_rows(
        drop_columns(facts, "observation_id", "city_id"),
        drop_columns(reference.facts, "observation_id", "city_id"),
    )
    assert_same_rows(warehouse[DIM_CONDITION].read(), reference.conditions)
    assert len({row["city_id"] for row in cities} - {None}) == len(cities)
    assert len({row["observation_id"] for row in facts} - {None}) == len(facts)

    def rekey_bridge_by_time(
        bridge: list[dict], observations: list[dict]
    ) -> list[dict]:
        time_by_id = {
            row["observation_id"]: row["observation_time"] for row in observations
        }
        return [
            {
                "time": time_by_id.get(row["observation_id"]),
                "weather_id": row["weather_id"],
            }
            for row in bridge
        ]

    assert_same_rows(
        rekey_bridge_by_time(collect_rows(warehouse[BRIDGE].read()), facts),
        rekey_bridge_by_time(reference.bridge, reference.facts),
    )


def assert_marts_match_rebuild(spark, output_dir: str) -> None:
    warehouse = Warehouse(spark, output_dir)
    rebuilt_df = with_window_metrics(daily_summary(warehouse[FACT].read()))
    for spec in (DAILY_MART, ROLLING_MART, TREND_MART):
        assert_same_rows(
            warehouse[spec].read(), collect_rows(rebuilt_df.select(*spec.columns))
        )


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_city_upsert(spark, data_dir, output_dir):
    reference = ReferenceWarehouse(data_dir)
    reference.upsert_cities(RUN_DATE)
    cities = collect_rows(dim_city_upsert(spark, data_dir, output_dir))
    assert_same_rows(
        drop_columns(cities, "city_id"),
        drop_columns(
            [row | reference.names_of(row["city_id"]) for row in reference.cities],
            "city_id",
        ),
    )
    assert len({row["city_id"] for row in cities} - {None}) == len(cities)
    conflict_ids = {
        row["city_id"]
        for row in collect_rows(Warehouse(spark, output_dir)[CITY_CONFLICTS].read())
    }
    assert conflict_ids == {
        row["city_id"] for row in reference.cities if row["action"] == "conflict"
    }


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_fact_insert(spark, data_dir):
    inserted_rows = collect_rows(fact_observation_insert(spark, data_dir))
    assert_same_rows(
        drop_columns(inserted_rows, "observation_id"),
        ReferenceWarehouse(data_dir).insert_facts(RUN_DATE),
    )
    existing_ids = {row["observation_id"] for row in read_rows(data_dir, FACT)}
    assert len(
        {row["observation_id"] for row in inserted_rows} - existing_ids - {None}
    ) == len(inserted_rows)


@pytest.mark.parametrize("greatest_id", [5, 2**63 - 1])
def test_new_ids_do_not_collide_with_orphaned_fact_keys(spark, tmp_path, greatest_id):
    noon = at("2025-03-10 12:00")
    facts = [make_fact(greatest_id - i, greatest_id - i, noon) for i in range(5)]
    data_dir = write_tables(
        tmp_path,
        cities=[make_city(0)],
        facts=facts,
        staging=[make_staging_row("Newtown", noon, noon)],
    )
    mart_rows = collect_rows(warehouse_processing(spark, data_dir))
    assert sorted(
        (row["city_name"] or "", row["observation_count"]) for row in mart_rows
    ) == [("", 1)] * 5 + [("Newtown", 1)]


@pytest.mark.parametrize(
    "table", [DIM_CONDITION, FACT, BRIDGE, TREND_MART], ids=lambda spec: spec.name
)
def test_retry_after_failure_applies_each_step_once(
    spark, awkward_dir, output_dir, stopping_at, table
):
    with stopping_at(table):
        warehouse_processing(spark, awkward_dir, output_dir)
    reference = ReferenceWarehouse(awkward_dir)
    reference.process(RUN_DATE)
    assert_same_rows(
        warehouse_processing(spark, awkward_dir, output_dir), reference.marts()
    )
    assert_star_schema(spark, output_dir, reference)


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_rerun_duplicates_bridge_rows_and_rows_with_null_keys(
    spark, data_dir, output_dir
):
    reference = ReferenceWarehouse(data_dir)
    expected = {}
    for column in ("rows_before", "rows_after_first", "rows_after_second"):
        if column != "rows_before":
            reference.process(RUN_DATE)
        row_counts = {
            DIM_CITY.name: reference.cities,
            DIM_CONDITION.name: reference.conditions,
            FACT.name: reference.facts,
            BRIDGE.name: reference.bridge,
        }
        row_counts = {name: len(rows) for name, rows in row_counts.items()}
        row_counts |= {
            spec.name: None if column == "rows_before" else len(reference.marts())
            for spec in (DAILY_MART, ROLLING_MART, TREND_MART)
        }
        for name, row_count in row_counts.items():
            expected.setdefault(name, {"table_name": name})[column] = row_count
    assert_same_rows(
        processing_rerun(spark, data_dir, output_dir), list(expected.values())
    )
    assert_star_schema(spark, output_dir, reference)


def test_mart_windows_use_rows_not_calendar_days(spark, tmp_path):
    temperatures = {
        1: 15.0,
        2: 15.0,
        4: 14.0,
        5: None,
        6: 16.0,
        7: 16.0,
        8: 17.0,
        9: 18.0,
    }
    facts = [
        make_fact(day, 1, at(f"2024-01-0{day} 23:59:59"), temperature=value)
        for day, value in temperatures.items()
    ]
    mart_rows = sorted(
        collect_rows(warehouse_processing(spark, write_tables(tmp_path, facts=facts))),
        key=lambda row: row["date"],
    )
    expected_trends = [
        None,
        "STABLE",
        "DECREASING",
        "STABLE",
        None,
        "STABLE",
        "INCREASING",
        "INCREASING",
    ]
    assert [row["temperature_trend"] for row in mart_rows] == expected_trends
    assert mart_rows[-1]["rolling_avg_7day_temperature"] == 16.0


def test_incremental_refresh_uses_sufficient_lookback_per_city(
    spark, patchy_dir, output_dir
):
    refreshed_df = incremental_mart_refresh(spark, patchy_dir, output_dir)
    assert_same_rows(
        refreshed_df, run_reference_query(patchy_dir, "incremental_mart_refresh")
    )
    assert_marts_match_rebuild(spark, output_dir)


@pytest.mark.parametrize("table", [FACT, DIM_CITY], ids=lambda spec: spec.name)
def test_consolidation_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, output_dir, stopping_at, table
):
    def get_table_versions() -> list[int]:
        return [
            Warehouse(spark, output_dir)[spec].commit.version
            for spec in STAR_TABLES + MARTS
        ]

    with stopping_at(table):
        city_consolidation(spark, awkward_dir, output_dir)
    daily_df = city_consolidation(spark, awkward_dir, output_dir)
    assert_same_rows(daily_df, run_reference_query(awkward_dir, "city_consolidation"))
    assert_marts_match_rebuild(spark, output_dir)
    canonical_ids = {
        row["canonical_city_id"]
        for row in run_reference_query(awkward_dir, "city_identity_groups")
    }
    warehouse = Warehouse(spark, output_dir)
    cities = read_rows(awkward_dir, DIM_CITY)
    assert_same_rows(
        warehouse[DIM_CITY].read(),
        [row for row in cities if row["city_id"] in canonical_ids],
    )
    assert warehouse[BRIDGE].read().count() == len(read_rows(awkward_dir, BRIDGE))

    versions_before = get_table_versions()
    city_consolidation(spark, awkward_dir, output_dir)
    assert get_table_versions() == versions_before


def test_reports_accept_warehouse_as_input_dir(spark, awkward_dir, output_dir):
    warehouse_processing(spark, awkward_dir, output_dir)
    bridge_compaction(spark, awkward_dir, output_dir)
    audit = {
        row["check_name"]: row
        for row in collect_rows(warehouse_integrity_audit(spark, output_dir))
    }
    assert audit["bridge_repeated_pair"]["violations"] == 0
    assert audit["fact_null_time"]["rows_checked"] > len(read_rows(awkward_dir, FACT))


def test_plausibility_check_routes_each_fact_to_exactly_one_table(
    spark, awkward_dir, output_dir
):
    invalid_ids = {
        row["observation_id"]
        for row in collect_rows(implausible_readings(spark, awkward_dir, output_dir))
    }
    warehouse = Warehouse(spark, output_dir)
    facts = read_rows(awkward_dir, FACT)
    assert_same_rows(
        warehouse[IMPLAUSIBLE_FACT].read(),
        [row for row in facts if row["observation_id"] in invalid_ids],
    )
    assert_same_rows(
        warehouse[CLEAN_FACT].read(),
        [row for row in facts if row["observation_id"] not in invalid_ids],
    )
