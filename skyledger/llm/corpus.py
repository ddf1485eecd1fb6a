"""Corpus table reader and DataFrame helpers shared by all text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from skyledger.session import apply_defaults, materialize, ship_library

# Tasks hold several word-level arrays for each batch, so batches must be far smaller than Spark's default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return apply_defaults(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to Python workers, and cap the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared scratch space, eagerly deleting its shuffle files unless configured otherwise."""
    conf = df.sparkSession.conf
    if conf.get(_CLEANUP_SETTING, None) is not None:
        return materialize(df)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_CLEANUP_SETTING)


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def sha256_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``, for use as a join or grouping key."""
    return coalesce(unhex(sha2(content, 256)), lit(b""))


def row_key() -> Column:
    """Build a ``key`` that distinguishes documents even if they share an id. It sorts by id, nulls last, then digest."""
    key = F.struct(col("doc_id").isNull(), "doc_id", sha256_digest(text_or_empty()))
    return key.cast("struct<no_id: boolean, doc_id: long, digest: binary>").alias("key")


def transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the ``text`` column, and recompute ``n_chars`` if present.

    The other columns are packed into a struct to avoid name collisions. ``transform`` may drop rows and add columns.
    The result has exactly the columns of ``docs``.
    """
    passthrough_columns = [name for name in docs.columns if name != "text"]
    transformed = transform(
        docs.select(F.struct("*").withField("text", lit("")).alias("others"), "text")
    )
    columns = {name: col("others")[name] for name in passthrough_columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = length("text").cast(docs.schema["n_chars"].dataType)
    return transformed.select(*(columns[name].alias(name) for name in docs.columns))


def with_struct_fields(
    df: DataFrame, struct: Column, packed_in: str | None = None
) -> DataFrame:
    """Expand the fields of ``struct`` into columns, replacing any with the same name. The struct is evaluated once.

    The existing columns are taken from ``df``, or from the fields of its struct column ``packed_in`` if given.
    """
    packed = df.select(
        (col(packed_in) if packed_in else F.struct("*")).alias("old"),
        struct.alias("new"),
    )
    old_names, new_names = (
        packed.schema[column].dataType.names for column in ("old", "new")
    )
    passthrough_columns = [
        col("old")[name].alias(name)
        for name in old_names
        if name.lower() not in new_names
    ]
    return packed.select(*passthrough_columns, "new.*")
