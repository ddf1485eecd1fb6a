"""Find runs of equal values (gaps and islands) in per-key time series without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    unix_micros,
    when,
)

from skyledger.operators.joins import skew_aware_join
from skyledger.session import materialize


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into one row per run.

    ``df`` must have one row per key and non-null ``time_col``. A gap longer than ``max_gap`` starts a new
    run. Each output row holds the run's ``start`` and ``end`` times, ``value`` and row count (``rows``),
    plus the ``next_start`` and ``next_value`` of the following run.

    Runs are first computed within range-partitioned blocks, which spreads a skewed key across tasks.
    Only a key's first and last run in a block can cross a block boundary, so only those are merged in a
    second, per-key pass, which processes at most two rows per block.
    """
    series = df.select(
        *keys, col(time_col).alias("start"), col(value_col).alias("value")
    )
    intervals = _with_block_id(series, keys, "start").withColumn("end", col("start"))
    block_window = Window.partitionBy(*keys, "block").orderBy("start")
    partial_runs = (
        _with_run_number(intervals, block_window, max_gap, "piece")
        .groupBy(*keys, "block", "piece", "value")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("rows"),
        )
        .withColumns(
            {
                "next_start": lead("start").over(block_window),
                "next_value": lead("value").over(block_window),
            }
        )
    )
    # A block's interior runs are already complete, so they get a separate partition in the second window.
    is_last_in_block = col("next_start").isNull()
    partial_runs = partial_runs.withColumn(
        "inner_block", when((col("piece") > 1) & ~is_last_in_block, col("block"))
    )
    key_window = Window.partitionBy(*keys, "inner_block").orderBy("start")
    numbered_runs = _with_run_number(
        partial_runs, key_window, max_gap, "run"
    ).withColumns(
        {
            "next_start": coalesce("next_start", lead("start").over(key_window)),
            "next_value": when(
                is_last_in_block, lead("value").over(key_window)
            ).otherwise(col("next_value")),
        }
    )
    runs = numbered_runs.groupBy(*keys, "inner_block", "run", "value").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("rows").alias("rows"),
        max_by("next_start", "start").alias("next_start"),
        max_by("next_value", "start").alias("next_value"),
    )
    return runs.drop("inner_block", "run")


def with_row_number(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``number``, a 1-based row number per key ordered by ``time_col``, which must be unique per key.

    Rows are numbered within each block, then offset by the key's row count in preceding blocks.
    """
    # Materialize because the blocks are read twice, and resampling could change the range boundaries.
    df = materialize(_with_block_id(df, keys, time_col))
    block_keys = [*keys, "block"]
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = (
        df.groupBy(*block_keys)
        .count()
        .select(*block_keys, (cumulative_count - col("count")).alias("earlier"))
    )
    ranked = df.withColumn(
        "number", row_number().over(Window.partitionBy(*block_keys).orderBy(time_col))
    )
    joined = skew_aware_join(ranked, offsets, block_keys, nulls_match=True)
    return joined.withColumn("number", col("number") + col("earlier")).drop(
        "block", "earlier"
    )


def _with_block_id(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Range-partition by key and time into blocks of roughly equal size, regardless of key skew."""
    return df.repartitionByRange(*keys, time_col).withColumn(
        "block", spark_partition_id()
    )


def _with_run_number(
    df: DataFrame, window: WindowSpec, max_gap: timedelta | None, output_col: str
) -> DataFrame:
    """Add a 1-based run number. Rows that ``next_start`` shows to be non-adjacent never share a run."""
    previous_end = lag("end").over(window)
    is_same_run = previous_end.isNotNull() & lag("value").over(window).eqNullSafe(
        col("value")
    )
    if max_gap is not None:
        is_same_run &= is_within_gap(previous_end, col("start"), max_gap)
    if "next_start" in df.columns:
        is_same_run &= lag("next_start").over(window).isNull()
    return (
        df.withColumn("opens", (~is_same_run).cast("int"))
        .withColumn(output_col, F.sum("opens").over(window))
        .drop("opens")
    )


def is_within_gap(earlier: Column, later: Column, max_gap: timedelta) -> Column:
    """Check whether ``later`` is at most ``max_gap`` after ``earlier``, with microsecond precision."""
    return unix_micros(later) - unix_micros(earlier) <= max_gap // timedelta(
        microseconds=1
    )


def streak_number(position: Column, window: WindowSpec) -> Column:
    """Return a gaps-and-islands group id for each streak of consecutive integer positions in a window."""
    return position - row_number().over(window)
