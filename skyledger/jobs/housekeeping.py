"""Warehouse file maintenance. These jobs never change table contents or delete files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import APPENDED_TABLES, TableSpec
from skyledger.sources.warehouse import Warehouse

COMPACTION_JOB = "compact-files"


def compact_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact daily partitions that multiple runs have appended to into a few sorted files.

    Superseded staging and mart rows are omitted, so reads no longer need a join. Returns the number of
    partitions and rows rewritten for each compacted table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    compacted = []
    existing_tables = warehouse.table_names()
    with warehouse.run(COMPACTION_JOB) as run:
        for table in (
            warehouse[spec] for spec in APPENDED_TABLES if spec.name in existing_tables
        ):
            if days := table.scattered_periods:
                df = table.read(days, lineage=True)
                table.replace_periods(
                    df, days, run, source_version=table.commit.source_version
                )
                compacted.append(
                    (table.spec.name, len(days), table.metrics_of(run)["rows"])
                )
    return spark.createDataFrame(
        compacted, "table_name string, days bigint, row_count bigint"
    )


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List folders that no table references: superseded versions and abandoned writes.

    In-progress writes look abandoned, and an interrupted run may still need an earlier version. Generate the
    list only after all runs have finished, and wait for readers active at that time before expiring the folders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [
        warehouse[TableSpec(name, columns={})] for name in warehouse.table_names()
    ]
    folders = [
        (table.spec.name, path) for table in tables for path in table.unused_folders()
    ]
    return spark.createDataFrame(folders, "table_name string, path string")
