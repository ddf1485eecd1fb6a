"""Atomic, idempotent writes to file-based tables.

Spark's overwrite mode deletes the old data before the new data is complete, and cannot replace a
path that the same job reads. Instead, each write goes to a new directory and becomes visible once a
small commit file references it::

    <table>/data/write=<id>/[<partition>=<period>/]part-*.parquet
    <table>/commits/<version>.json

An interrupted write leaves only an orphaned directory. Each commit also records the job step that
produced it, so a restarted job can skip completed steps.
"""

from __future__ import annotations

import bisect
import copy
import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from skyledger.functions.utc import on_days
from skyledger.operators.identity import id_range, generate_unused_id, extend_id_range
from skyledger.operators.joins import replace_rows, without_match
from skyledger.schemas import TableSpec
from skyledger.session import empty_frame
from skyledger.sources.files import Folder

Period = str | None
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Retention period for the step records of completed runs. Those of interrupted runs never expire.
STEP_MEMORY = timedelta(days=30)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "compression": "gzip",
    }
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has modified the table since this run read it."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table."""

    version: int = 0
    # Path to the external Parquet files the table was created from, and the day partitions rewritten since.
    adopted: str | None = None
    rewritten_days: list[Period] = field(default_factory=list)
    # Data directories managed by the table, as [write id, period].
    folders: list[list] = field(default_factory=list)
    # Timestamp, committed version, write id and observed metrics of each recent step.
    steps: dict[str, dict] = field(default_factory=dict)
    # Minimum and maximum surrogate keys ever used, so new keys can be generated without a table scan.
    id_range: list[int] | None = None
    # For a derived table, the source table version it was computed from.
    source_version: int | None = None


def scan_export(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a plain Parquet export and derive the table's partition columns."""
    rows = spark.read.schema(spec.schema()).parquet(path)
    return rows.withColumns({level.name: level.value() for level in spec.folder_levels})


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        is_unfinished: Callable[[str], bool] = lambda step: True,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self.commit = (
            self._load(version) if (version := self._newest_version()) else Commit()
        )
        self._is_unfinished = is_unfinished
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    @property
    def exists(self) -> bool:
        return self.commit.version > 0

    @property
    def is_empty(self) -> bool:
        return not (self.commit.adopted or self.commit.folders)

    @property
    def periods(self) -> list[Period]:
        """The partitions that contain data written by the table, ignoring adopted files."""
        return list({period for _, period in self.commit.folders})

    @property
    def scattered_periods(self) -> list[Period]:
        """The partitions that are fragmented across multiple write directories."""
        return [
            period
            for period, count in Counter(
                period for _, period in self.commit.folders
            ).items()
            if count > 1
        ]

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it doesn't exist, either empty or from the Parquet files at ``adopt``.

        Adopted files are referenced in place and never modified, so they must not be moved or deleted.
        """
        if not self.exists:
            self._publish(adopted=adopt)

    def catch_up(self) -> None:
        """Refresh to the latest version to pick up commits from other jobs."""
        while self.folder.exists(_commit_path(self.commit.version + 1)):
            self.commit, self._scans = self._load(self.commit.version + 1), {}

    # Reading

    def read(
        self, periods: Collection[Period] | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the partitions in ``periods``."""
        return self._declared(self.scan(periods), lineage)

    def scan(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Like ``read``, but include the lineage columns and the partition columns needed for pruning."""
        spec = self.spec
        commit = self.commit
        requested_periods = None if periods is None else set(periods)
        rows = self._scan(
            [
                entry
                for entry in commit.folders
                if requested_periods is None or entry[1] in requested_periods
            ]
        )
        if commit.adopted:
            adopted_rows = scan_export(self.spark, commit.adopted, spec)
            if requested_periods is not None and spec.partitioning:
                adopted_rows = adopted_rows.filter(
                    on_days(spec.partitioning.column, requested_periods)
                )
            if commit.rewritten_days:
                adopted_rows = adopted_rows.filter(
                    ~on_days(spec.partitioning.column, commit.rewritten_days)
                )
            rows = rows.unionByName(adopted_rows, allowMissingColumns=True)
        return rows

    def at(self, version: int) -> Table:
        snapshot = copy.copy(self)
        if version != snapshot.commit.version:
            snapshot.commit = self._load(version)
        return snapshot

    def before(self, run_id: str) -> Table:
        """Return the snapshot preceding a step, or preceding all of a run's steps (``<run_id>/...``)."""
        return self.at(
            min(
                (step["version"] - 1 for step in self._steps_of(run_id)),
                default=self.commit.version,
            )
        )

    def after(self, step: str) -> Table:
        """Return the snapshot committed by a completed step, ignoring later writes."""
        return self.at(self.commit.steps[step]["version"])

    def written_by(self, *run_ids: str, lineage: bool = False) -> DataFrame:
        """Return the rows written by the given steps or runs (``<run_id>/...``), even if later overwritten."""
        write_ids = [
            step["write"] for run_id in run_ids for step in self._steps_of(run_id)
        ]
        return self._declared(
            self._scan(
                [
                    folder
                    for write_id in write_ids
                    for folder in self._folders_of(write_id)
                ]
            ),
            lineage,
        )

    def written_since(self, version: int | None) -> DataFrame:
        """Return the rows appended or rewritten after ``version``, or all rows if it is ``None``."""
        return (
            self.read()
            if version is None
            else self._declared(self._scan(self._folders_since(version)))
        )

    def has_finished(self, step: str) -> bool:
        return step in self.commit.steps

    def metrics_of(self, step: str) -> dict:
        """Return the write metrics of a completed step; ``rows`` is the number of rows written."""
        return self.commit.steps[step]["metrics"]

    def touched_by(self, rows: DataFrame) -> list[Period]:
        """Collect the partitions affected by ``rows`` (bounded by their date range); none if the table is empty."""
        if self.is_empty:
            return []
        if not self.spec.partitioning:
            return [None]
        periods = rows.select(self.spec.partitioning.value().cast("string")).distinct()
        return [row[0] for row in periods.collect()]

    def unused_folders(self) -> list[str]:
        """List the write and partition directories that the current version does not reference."""
        referenced = {
            (f"write={write_id}", period) for write_id, period in self.commit.folders
        }
        referenced_write_dirs, unreferenced = {
            write_dir for write_dir, _ in referenced
        }, []
        for write_dir in self.folder.names("data"):
            if write_dir in referenced_write_dirs:
                partitions = self._partitions_in(write_dir).items()
                unreferenced += [
                    f"{write_dir}/{name}"
                    for name, period in partitions
                    if (write_dir, period) not in referenced
                ]
            else:
                unreferenced.append(write_dir)
        return [f"{self.folder.path}/data/{name}" for name in unreferenced]

    # Writing

    def append(self, rows: DataFrame, step: str, **options) -> None:
        """Append ``rows``. Like all write methods, this is a no-op if ``step`` has already completed."""
        self._write(rows, step, {"folders": self.commit.folders}, **options)

    def replace(self, rows: DataFrame, step: str, **options) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(
            rows,
            step,
            {"folders": [], "adopted": None, "rewritten_days": []},
            **options,
        )

    def replace_periods(
        self, rows: DataFrame, periods: Collection[Period], step: str, **options
    ) -> None:
        """Overwrite the partitions in ``periods`` with ``rows``, leaving other partitions unchanged."""
        periods = set(periods)
        retained = {
            "folders": [
                entry for entry in self.commit.folders if entry[1] not in periods
            ]
        }
        if self.commit.adopted and self.spec.partitioning:
            retained["rewritten_days"] = sorted(
                periods.union(self.commit.rewritten_days), key=str
            )
        elif periods:
            retained["adopted"] = None
        self._write(rows, step, retained, **options)

    def insert_missing(
        self, rows: DataFrame, key_columns: Sequence[str], step: str, **options
    ) -> None:
        """Insert the rows whose key is not already in the table. Rows with the same key must share a partition."""
        if not self.has_finished(step):
            self.append(
                without_match(rows, self.read(self.touched_by(rows)), key_columns),
                step,
                **options,
            )

    def merge(
        self, rows: DataFrame, merge_fn: MergeFunction, step: str, **options
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_fn(existing_rows, rows)``."""
        if not self.has_finished(step):
            periods = self.touched_by(rows)
            self.replace_periods(
                merge_fn(self.read(periods, lineage=True), rows),
                periods,
                step,
                **options,
            )

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], step: str, **options
    ) -> None:
        """Upsert ``rows``, matching on ``key_columns`` with null-safe equality."""
        self.merge(rows, partial(replace_rows, on=key_columns), step, **options)

    def _write(
        self,
        rows: DataFrame,
        step: str,
        retained: dict,
        metrics: Mapping[str, Column] | None = None,
        source_version: int | None = None,
        foreign_ids: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Write ``rows`` to a new directory and commit it along with the existing data listed in ``retained``.

        ``metrics`` are aggregates to observe during the write. ``foreign_ids`` are ids in other tables that
        new surrogate keys must not collide with; they are scanned only before the table's first write.
        Disable ``rebalance`` if the rows are already evenly distributed and each task covers few table partitions.
        """
        if self.has_finished(step):
            return
        used_id_range = self.commit.id_range
        metrics = {"rows": F.count(lit(1)), **(metrics or {})}
        rows = self._laid_out(rows, rebalance)
        if key := self.spec.surrogate_key:
            if used_id_range is None:
                existing_ids = self.read().select(key)
                used_id_range = id_range(
                    existing_ids
                    if foreign_ids is None
                    else existing_ids.union(foreign_ids)
                )
            rows = rows.withColumn(
                key, coalesce(key, generate_unused_id(used_id_range))
            )
            metrics |= {"least_id": F.min(key), "greatest_id": F.max(key)}

        write_id, now = uuid.uuid4().hex, time.time()
        observed = self._save(rows, write_id, metrics)
        if key:
            used_id_range = extend_id_range(
                used_id_range, observed.pop("least_id"), observed.pop("greatest_id")
            )
        cutoff = now - STEP_MEMORY.total_seconds()
        prior_steps = self.commit.steps.items()
        steps = {
            name: record
            for name, record in prior_steps
            if record["time"] >= cutoff or self._is_unfinished(name)
        }
        steps[step] = {
            "time": now,
            "version": self.commit.version + 1,
            "write": write_id,
            "metrics": observed,
        }
        folders = retained["folders"] + (
            self._folders_of(write_id) if observed["rows"] else []
        )
        self._publish(
            **{**retained, "folders": folders},
            steps=steps,
            id_range=used_id_range,
            source_version=source_version,
        )

    def _save(
        self, rows: DataFrame, write_id: str, metrics: Mapping[str, Column]
    ) -> dict:
        """Write ``rows`` to the directory for ``write_id`` and return the observed values of ``metrics``."""
        spec, observation = self.spec, Observation()
        partition_columns = [level.name for level in spec.folder_levels]
        (
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
            .select(*dict.fromkeys([*spec.columns, *spec.lineage, *partition_columns]))
            .write.format(spec.file_format)
            .options(**_FORMAT_OPTIONS.get(spec.file_format, {}))
            .partitionBy(*partition_columns)
            .save(f"{self.folder.path}/data/write={write_id}")
        )
        return observation.get

    def _laid_out(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add partition columns and missing optional columns, then rebalance and sort the rows for writing.

        Rebalancing coalesces small partitions and splits large ones across tasks, so even a
        single-day load is written in parallel by the whole cluster.
        """
        spec, input_columns = self.spec, set(rows.columns)
        optional = {
            name: data_type
            for name, data_type in spec.columns.items()
            if name == spec.surrogate_key
        }
        missing = {
            name: data_type
            for name, data_type in {**optional, **spec.lineage}.items()
            if name not in input_columns
        }
        rows = rows.withColumns(
            {name: lit(None).cast(data_type) for name, data_type in missing.items()}
        )
        rows = rows.withColumns(
            {level.name: level.value() for level in spec.folder_levels}
        )
        sort_columns = [*(level.name for level in spec.folder_levels), *spec.cluster_by]
        if not sort_columns:
            return rows
        return (
            rows.hint("rebalance", sort_columns[0]) if rebalance else rows
        ).sortWithinPartitions(*sort_columns)

    # Commit log and data directories

    def _steps_of(self, run_id: str) -> list[dict]:
        return [
            step
            for name, step in self.commit.steps.items()
            if f"{name}/".startswith(f"{run_id}/")
        ]

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _declared(self, rows: DataFrame, lineage: bool = False) -> DataFrame:
        return rows.selectExpr(*self.spec.schema(lineage).names)

    def _folders_since(self, version: int) -> list[list]:
        prior_write_ids = {write_id for write_id, _ in self._load(version).folders}
        return [
            entry for entry in self.commit.folders if entry[0] not in prior_write_ids
        ]

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self.folder.read_text(_commit_path(version))))

    def _publish(self, **changes) -> None:
        commit = replace(self.commit, version=self.commit.version + 1, **changes)
        try:
            self.folder.publish(
                _commit_path(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another run; run again"
            ) from error
        self.commit, self._scans = commit, {}

    def _folders_of(self, write_id: str) -> list[list]:
        if not self.spec.partitioning:
            return [[write_id, None]]
        return [
            [write_id, period]
            for period in self._partitions_in(f"write={write_id}").values()
        ]

    def _partitions_in(self, write_dir: str) -> dict[str, Period]:
        periods = {
            name: name.split("=", 1)[1]
            for name in self.folder.names(f"data/{write_dir}")
            if "=" in name
        }
        return {
            name: None if period == _NULL_PARTITION else period
            for name, period in periods.items()
        }

    def _scan(self, folders: list[list]) -> DataFrame:
        """Return a single scan of ``folders``, memoized per version to avoid repeated file listings."""
        spec = self.spec
        base_path = f"{self.folder.path}/data"
        scan_cache = self._scans
        schema = spec.schema(lineage=True)
        partitioning = spec.partitioning
        for level in spec.folder_levels:
            if level.name not in schema.names:
                schema.add(level.name, level.data_type)
        if not folders:
            return empty_frame(self.spark, schema)
        paths = tuple(
            f"{base_path}/write={write_id}"
            + (
                f"/{partitioning.name}={period or _NULL_PARTITION}"
                if partitioning
                else ""
            )
            for write_id, period in folders
        )
        if paths not in scan_cache:
            reader = self.spark.read.format(spec.file_format).options(
                **_FORMAT_OPTIONS.get(spec.file_format, {})
            )
            reader = reader.schema(schema.add("write", "string")).option(
                "basePath", base_path
            )
            scan_cache[paths] = reader.load(list(paths)).drop("write")
        return scan_cache[paths]
