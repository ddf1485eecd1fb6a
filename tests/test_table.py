from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds, when

from skyledger.jobs.housekeeping import compact_tables, unused_folders
from skyledger.schemas import FACT, MEASURES
from skyledger.session import new_work_dir
from skyledger.sources.table import ConcurrentWriteError
from skyledger.sources.warehouse import Warehouse, read_table
from tests.support import assert_same_rows, at, make_fact, collect_rows, write_tables

STORED_FACTS = [
    make_fact(1, 1, at("2025-03-09 23:59:59.999999")),
    make_fact(2, 1, at("2025-03-10")),
    make_fact(3, 1, None),
]


@pytest.fixture
def seed_dir(tmp_path) -> str:
    return write_tables(tmp_path / "seed", facts=STORED_FACTS)


@pytest.fixture
def table(spark, seed_dir, output_dir):
    return Warehouse(spark, output_dir, seed_dir)[FACT]


def make_new_facts_df(spark, *timestamps):
    return spark.createDataFrame(
        [make_fact(None, 9, ts) for ts in timestamps], FACT.schema()
    ).drop("observation_id")


def collect_city_ids(df) -> list[int]:
    return sorted(row.city_id for row in df.collect())


def test_seeding_does_not_copy_data_files(table, output_dir):
    assert table.read().count() == 3
    assert not list(Path(output_dir).rglob("*.parquet"))


def test_append_is_idempotent_per_step(spark, table, output_dir):
    table.append(make_new_facts_df(spark, at("2025-03-10")), "load")
    Warehouse(spark, output_dir)[FACT].append(
        make_new_facts_df(spark, at("2025-03-10")), "load"
    )
    assert collect_city_ids(read_table(spark, output_dir, FACT)) == [1, 1, 1, 9]
    assert (
        collect_city_ids(table.before("load").read()),
        collect_city_ids(table.written_by("load")),
    ) == ([1, 1, 1], [9])


def test_failed_write_leaves_table_unchanged(spark, table, output_dir):
    failing_df = spark.range(0, 80, 1, 8).select(
        when(col("id") == 79, raise_error("simulated failure"))
        .otherwise(col("id"))
        .alias("city_id"),
        timestamp_seconds("id").alias("observation_time"),
        *[lit(0).cast(data_type).alias(name) for name, data_type in MEASURES.items()],
    )
    with pytest.raises(Exception, match="simulated failure"):
        table.replace(failing_df, "replace")
    assert collect_city_ids(read_table(spark, output_dir, FACT)) == [1, 1, 1]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table, seed_dir
):
    snapshot_df = table.read()
    table.replace_periods(
        make_new_facts_df(spark, at("2025-03-10 05:00"), None, None),
        ["2025-03-10", None],
        "first",
    )
    table.replace_periods(make_new_facts_df(spark), [None], "second")
    assert collect_city_ids(table.read()) == [1, 9]
    assert [
        collect_city_ids(table.read([day]))
        for day in ("2025-03-09", "2025-03-10", None)
    ] == [[1], [9], []]
    assert (
        collect_city_ids(snapshot_df)
        == collect_city_ids(read_table(spark, seed_dir, FACT))
        == [1, 1, 1]
    )
    empty_write_dir = f"write={table.commit.steps['second']['write']}"
    unused_dirs = sorted(Path(path).name for path in table.unused_folders())
    assert unused_dirs == [
        "observation_day=__HIVE_DEFAULT_PARTITION__",
        empty_write_dir,
    ]


def test_stale_writer_raises_concurrent_write_error(spark, table, output_dir):
    Warehouse(spark, output_dir)[FACT].append(make_new_facts_df(spark, None), "quick")
    with pytest.raises(ConcurrentWriteError):
        table.append(make_new_facts_df(spark, None), "slow")
    assert collect_city_ids(read_table(spark, output_dir, FACT)) == [1, 1, 1, 9]


def test_surrogate_keys_are_unique_across_tasks_writes_and_duplicate_rows(spark, table):
    for step in ("first", "second"):
        table.append(
            make_new_facts_df(
                spark, *[at("2025-03-01", days=i % 20) for i in range(4000)]
            ),
            step,
        )
    assert table.read().select("observation_id").dropna().distinct().count() == 8003


def test_task_retries_do_not_drop_or_duplicate_rows(spark, output_dir):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("simulated loss")

    # Disable partitioning and clustering to avoid a shuffle, so the failing tasks also assign IDs and write the rows.
    table = Warehouse(spark, output_dir)[
        replace(FACT, partitioning=None, cluster_by=())
    ]
    facts_df = make_new_facts_df(spark, *[None] * 800)
    table.append(facts_df.mapInArrow(fail_first_attempt, facts_df.schema), "load")
    assert table.metrics_of("load")["rows"] == table.read().count() == 800
    assert table.read().select("observation_id").dropna().distinct().count() == 800


def test_expired_steps_are_pruned_without_deleting_rows(spark, table, monkeypatch):
    table.append(make_new_facts_df(spark, None), "old")
    monkeypatch.setattr("skyledger.sources.table.STEP_MEMORY", timedelta(0))
    table.append(make_new_facts_df(spark, None), "new")
    assert (list(table.commit.steps), collect_city_ids(table.read())) == (
        ["new"],
        [1, 1, 1, 9, 9],
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_data(
    spark, table, output_dir
):
    table.append(
        make_new_facts_df(spark, at("2025-03-09"), at("2025-03-10 01:00"), None),
        "first",
    )
    table.append(make_new_facts_df(spark, at("2025-03-10 02:00"), None), "second")
    assert collect_rows(compact_tables(spark, output_dir)) == [
        {"table_name": FACT.name, "days": 2, "row_count": 6}
    ]
    assert compact_tables(spark, output_dir).count() == 0
    compacted_df = Warehouse(spark, output_dir)[FACT].read(lineage=True)
    assert_same_rows(compacted_df, collect_rows(table.read(lineage=True)))

    unused_dirs = [
        Path(row["path"].removeprefix("file:"))
        for row in collect_rows(unused_folders(spark, output_dir))
    ]
    active_files = {
        Path(uri.removeprefix("file://")) for uri in compacted_df.inputFiles()
    }
    stale_files = set(Path(output_dir).rglob("*.parquet")) - active_files
    assert (
        stale_files
        and {path for directory in unused_dirs for path in directory.rglob("*.parquet")}
        == stale_files
    )


def test_warehouse_can_be_seeded_from_another_warehouse(
    spark, table, output_dir, tmp_path
):
    table.append(make_new_facts_df(spark, None), "load")
    assert collect_city_ids(
        Warehouse(spark, str(tmp_path / "copy"), output_dir)[FACT].read()
    ) == [1, 1, 1, 9]


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert new_work_dir(spark, "job").startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")
