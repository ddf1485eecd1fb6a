"""Spark session configuration, shared scratch storage and helpers for reusing intermediate results."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.files import Folder

SESSION_DEFAULTS = {
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Preserve write parallelism for small results that span hundreds of date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Rows with the same key compress well in a shuffle, so join skew appears well below the default 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Allow AQE to coalesce small partitions and split skewed ones in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use RocksDB so that streaming state (one entry per city) does not have to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "skyledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    # A job run compiles several hundred classes; the default cache size of 100 would recompile them every batch.
    builder = builder.config("spark.sql.codegen.cache.maxEntries", "5000")
    return apply_defaults(builder.config(map=settings or {}).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding user settings."""
    listing_parallelism = max(8, spark.sparkContext.defaultParallelism)
    settings = {
        **SESSION_DEFAULTS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so tasks can import it even if it isn't installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    archive_name = f"{package_dir.name}-tasks.zip"
    if package_dir.is_dir() and not any(
        path.endswith(archive_name) for path in sc.listFiles
    ):
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = Folder(spark, new_work_dir(spark, "library"))
        folder.publish(archive_name, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{archive_name}".removeprefix("file:"))


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder below ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


class _ScratchFolder(Folder):
    """A temporary directory for one intermediate result. It generates its own path, so it cannot delete other data."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_work_dir(spark, "intermediate"))

    def remove(self) -> None:
        self._fs.delete(self._path_class(self.path), True)


class ScratchScope:
    """A context manager that, on exit, deletes everything ``materialize`` wrote within its scope.

    With ``keep_latest``, the last result is retained on success. The enclosing scope, if there is one, takes
    ownership of it; otherwise it is not cleaned up.
    """

    def __init__(self, keep_latest: bool = False):
        self._keep_latest = keep_latest
        self._folders: list[_ScratchFolder] = []

    def __enter__(self) -> ScratchScope:
        self._token = _scope_folders.set(self._folders)
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        _scope_folders.reset(self._token)
        if self._keep_latest and self._folders and not exc_type:
            _scope_folders.get([]).append(self._folders.pop())
        while self._folders:
            self._folders.pop().remove()

    def release_earlier(self) -> None:
        """Delete all but the latest result. Useful in loops where each iteration reads only the previous result."""
        while len(self._folders) > 1:
            self._folders.pop(0).remove()


_scope_folders: ContextVar[list[_ScratchFolder]] = ContextVar("scope_folders")


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads them back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, it executes the plan
    only once, and downstream joins are planned with accurate size statistics. Inside a ``ScratchScope``,
    the result is readable until the scope exits. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = _ScratchFolder(spark)
    _scope_folders.get([]).append(folder)
    rows.write.options(**options).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across a job's writes, and unpersist them on exit.

    The cache is populated eagerly. Otherwise concurrent readers would each recompute the rows, and joins
    would be planned without size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps before raising the first error, so no writes continue after the job has failed.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
