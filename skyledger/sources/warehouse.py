"""Table access for Parquet export directories and job-managed warehouses."""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta, timezone
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.utc import to_aware_datetime, in_period, on_days
from skyledger.schemas import ALL_TABLES, POLLS, STAGING, STAR_TABLES, TableSpec
from skyledger.session import apply_defaults, new_work_dir
from skyledger.sources.files import Folder
from skyledger.sources.revisions import RevisedTable
from skyledger.sources.table import Table, scan_export

TimeBound = date | datetime | None

# In a long history, polls from a time range this short are concentrated in a few input splits.
_SHORT_PERIOD = timedelta(days=7)

# Tables that a new warehouse initializes from its seed directory.
SEEDED_TABLES = {spec.name for spec in (STAGING, *STAR_TABLES)}


def export_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's Parquet export in ``data_dir``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def is_warehouse_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether the table in ``data_dir`` is a warehouse table rather than a plain Parquet export."""
    return Folder(apply_defaults(spark), data_dir).exists(f"{spec.name}/commits")


def read_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read a table with its declared schema from an export directory or a warehouse.

    For a table partitioned by day, ``days`` selects the partitions to read.
    """
    if is_warehouse_table(spark, data_dir, spec):
        return Warehouse(spark, data_dir)[spec].read(
            None if days is None else [str(day) for day in days]
        )
    rows = spark.read.schema(spec.schema()).parquet(export_path(data_dir, spec))
    return (
        rows if days is None else rows.filter(on_days(spec.partitioning.column, days))
    )


def read_period(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    start: TimeBound,
    end: TimeBound,
) -> DataFrame:
    """Read the rows in ``[start, end)``, filtering on the time column that the table is partitioned by."""
    if is_warehouse_table(spark, data_dir, spec):
        rows = Warehouse(spark, data_dir)[spec].scan()
    else:
        rows = scan_export(spark, export_path(data_dir, spec), spec)
    return rows.filter(
        period_scan_filter(spec, spec.partitioning.column, start, end)
    ).select(*spec.columns)


def period_scan_filter(
    spec: TableSpec, column: str, start: TimeBound, end: TimeBound
) -> Column:
    """Build an ``in_period`` predicate that also bounds the date partition column to enable partition pruning."""
    (partition_date,) = [
        col(level.name) for level in spec.folder_levels if level.column == column
    ]
    predicate = in_period(column, start, end)
    if start is not None:
        predicate &= (
            partition_date >= to_aware_datetime(start).astimezone(timezone.utc).date()
        )
    if end is not None:
        predicate &= (
            partition_date
            <= (to_aware_datetime(end) - timedelta.resolution)
            .astimezone(timezone.utc)
            .date()
        )
    return predicate


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the current snapshot of each table in ``data_dir`` as a temporary view of the same name."""
    table_names = {
        name.removesuffix(".parquet") for name in Folder(spark, data_dir).names("")
    }
    for spec in ALL_TABLES:
        if spec.name in table_names:
            read_table(spark, data_dir, spec).createOrReplaceTempView(spec.name)


def read_polls(
    spark: SparkSession, data_dir: str, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Read the landed polls, optionally filtered to those fetched in ``[start, end)``."""
    polls = read_table(spark, data_dir, POLLS).filter(
        in_period("fetched_at", start, end)
    )
    is_short_period = (
        start
        and to_aware_datetime(end or datetime.now(timezone.utc))
        - to_aware_datetime(start)
        <= _SHORT_PERIOD
    )
    return (
        repartition_across_cores(polls)
        if is_short_period
        else repartition_small_scan(polls)
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` evenly across all cores."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer input splits than cores.

    Response bodies compress so well that a few megabytes of input can take seconds to parse.
    """
    return (
        repartition_across_cores(rows)
        if rows.rdd.getNumPartitions()
        < rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


@dataclass(frozen=True)
class JobRun:
    """A job run. ``id`` prefixes its step names, and ``source`` is the source's state when the run first started."""

    id: str
    source: list[int] | None = None
    follows_stop: bool = False


class Warehouse:
    """The tables under a root directory. ``warehouse[spec]`` opens a table, creating it if it doesn't exist.

    Staging and star schema tables are initialized from ``seed_dir`` where available; the seed data is
    never modified. If ``path`` is omitted, the warehouse uses a new directory in shared scratch storage.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, seed_dir: str | None = None
    ):
        self.spark = apply_defaults(spark)
        self.folder = Folder(spark, path or new_work_dir(spark, "warehouse"))
        self.path = self.folder.path
        self._seed = Folder(spark, seed_dir) if seed_dir else None
        self._tables: dict[str, Table] = {}
        self._opening = threading.Lock()

    def __getitem__(self, spec: TableSpec) -> Table:
        with self._opening:
            if spec.name not in self._tables:
                table_class = RevisedTable if spec.revision_key else Table
                table = table_class(
                    self.spark, f"{self.path}/{spec.name}", spec, self._is_unfinished
                )
                if not table.exists:
                    self._create(table)
                self._tables[spec.name] = table
            return self._tables[spec.name]

    def catch_up(self) -> None:
        """Refresh all open tables to pick up commits from other jobs."""
        for table in self._tables.values():
            table.catch_up()

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.folder.names("")
            if self.folder.exists(f"{name}/commits")
        ]

    def _create(self, table: Table) -> None:
        spec = table.spec
        should_seed = self._seed is not None and spec.name in SEEDED_TABLES
        if should_seed and self._seed.exists(f"{spec.name}/commits"):
            table.replace(
                Warehouse(self.spark, self._seed.path)[spec]
                .read(lineage=True)
                .drop("revision"),
                "seed",
            )
        elif should_seed and self._seed.exists(f"{spec.name}.parquet"):
            table.create(adopt=export_path(self._seed.path, spec))
        else:
            table.create()

    @contextmanager
    def run(self, job_name: str) -> Iterator[str]:
        """Yield the run id for a job that processes only the input recorded by its own first step.

        If the previous run was interrupted, its id is reused and its completed steps are skipped.
        """
        with self.running(JobRun(self._next_id(job_name))) as run:
            yield run.id

    def runs(
        self, job_name: str, *parameters: object, source: list[int] | None = None
    ) -> Iterator[JobRun]:
        """Yield the runs that one job invocation must execute, usually a single new run.

        If the previous run with the same parameters was interrupted, it is resumed first with its original
        ``source``, skipping completed steps. A new run then processes any data that has landed since, unless the
        source is known to be unchanged. A run is marked as finished when the caller advances the iterator.
        """
        if parameters:
            job_name += (
                "-"
                + hashlib.sha256(" ".join(map(str, parameters)).encode()).hexdigest()[
                    :12
                ]
            )
        was_interrupted = self._is_unfinished(run_id := self._next_id(job_name))
        with self.running(JobRun(run_id, source)) as run:
            yield run
        if was_interrupted and (source is None or source != run.source):
            with self.running(
                JobRun(self._next_id(job_name), source, follows_stop=True)
            ) as run:
                yield run

    @contextmanager
    def running(self, run: JobRun) -> Iterator[JobRun]:
        """Record a run's start and completion, yielding the metadata saved on its first attempt."""
        if self.folder.exists(start_marker := f"started_runs/{run.id}.json"):
            run = JobRun(**json.loads(self.folder.read_text(start_marker)))
        else:
            self.folder.publish(start_marker, json.dumps(asdict(run)))
        yield run
        if not self.folder.exists(completion_marker := f"finished_runs/{run.id}"):
            self.folder.publish(completion_marker, "")

    def _next_id(self, job_name: str) -> str:
        return f"{job_name}/{len(self.folder.names(f'finished_runs/{job_name}')) + 1}"

    def _is_unfinished(self, step: str) -> bool:
        """Return whether ``step`` belongs to a run that has started but not finished."""
        run_ids = accumulate(step.split("/"), "{}/{}".format)
        exists = self.folder.exists
        return any(
            exists(f"started_runs/{run_id}.json")
            and not exists(f"finished_runs/{run_id}")
            for run_id in run_ids
        )
