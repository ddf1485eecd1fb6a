"""Incrementally update the marts from a stream of new facts, including arbitrarily late data.

The daily mart serves as the streaming state; without a watermark, a state store would duplicate it. A checkpoint
is therefore valid only while the mart reflects exactly the files that the checkpoint lists. If another job has
written to the mart, the stream starts a new checkpoint and its first micro-batch overwrites the mart. Both streaming
jobs share the checkpoint, and the window marts record which daily mart version they were computed from, so a
warehouse can switch between the two jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.housekeeping import COMPACTION_JOB
from skyledger.jobs.marts import rebuild_window_marts, revise_window_marts
from skyledger.operators.joins import semi_join
from skyledger.plans.marts import (
    MART_KEY,
    merge_daily_summaries,
    daily_summary,
    join_marts,
)
from skyledger.schemas import DAILY_MART, FACT, ROLLING_MART, TREND_MART, WINDOW_MARTS
from skyledger.session import cached
from skyledger.sources.table import ConcurrentWriteError, Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import Pace, read_stream, run_stream

_STREAM_NAME_PREFIX = "marts-from-"


def _get_last_change_step(table: Table) -> list[str]:
    """Return the name segments of the last non-compaction step; the first segment identifies its job or stream."""
    steps = [step.split("/") for step in table.commit.steps]
    return next((step for step in reversed(steps) if step[0] != COMPACTION_JOB), [""])


def _update_window_marts(warehouse: Warehouse) -> None:
    """Sync the seven-day rolling and trend marts with the daily mart, incrementally where possible."""
    daily_mart = warehouse[DAILY_MART]
    window_marts = [warehouse[spec] for spec in WINDOW_MARTS]
    checkpoint_prefix = _get_last_change_step(daily_mart)[:2]
    last_steps = [_get_last_change_step(mart) for mart in window_marts]
    step = "/".join(
        [
            *checkpoint_prefix,
            *(str(table.commit.version) for table in (*window_marts, daily_mart)),
        ]
    )
    if any(last_step[:2] != checkpoint_prefix for last_step in last_steps):
        rebuild_window_marts(warehouse, step)
    elif (
        synced_version := min(int(last_step[-1]) for last_step in last_steps)
    ) < daily_mart.commit.version:
        revise_window_marts(
            warehouse,
            daily_mart.written_since(synced_version).select(*MART_KEY).distinct(),
            step,
        )


def _maintain_marts(
    warehouse: Warehouse, data_dir: str, pace: Pace, with_windows: bool
) -> None:
    facts = read_stream(warehouse.spark, data_dir, FACT, pace)
    daily_mart = warehouse[DAILY_MART]
    last_writer = _get_last_change_step(daily_mart)[0]
    stream_name = (
        last_writer
        if last_writer.startswith(_STREAM_NAME_PREFIX)
        else f"{_STREAM_NAME_PREFIX}{daily_mart.commit.version}"
    )

    def process_batch(batch: DataFrame, step: str) -> None:
        if step.endswith("/0"):
            daily_mart.replace(daily_summary(batch), step)
        elif _get_last_change_step(daily_mart)[0] != stream_name:
            raise ConcurrentWriteError(
                "the daily mart was replaced while its stream ran; start the stream again"
            )
        else:
            with cached(daily_summary(batch)) as summary:
                existing_rows = daily_mart.read(
                    daily_mart.touched_by(summary), lineage=True
                ).select(*summary.columns)
                daily_mart.revise(
                    merge_daily_summaries(
                        semi_join(existing_rows, summary, MART_KEY, nulls_match=True),
                        summary,
                    ),
                    step,
                )
        if with_windows:
            _update_window_marts(warehouse)

    if with_windows and last_writer == stream_name:
        _update_window_marts(warehouse)
    run_stream(facts, warehouse, stream_name, process_batch, pace)


def stream_daily_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream facts into the daily mart and return it. Each micro-batch writes only the affected cities and dates."""
    warehouse = Warehouse(spark, output_dir)
    _maintain_marts(warehouse, data_dir, pace, with_windows=False)
    return warehouse[DAILY_MART].read()


def stream_rolling_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update all three marts. A late-arriving fact also updates rows for subsequent dates.

    Returns the seven-day rolling mart joined with the trend mart.
    """
    warehouse = Warehouse(spark, output_dir)
    _maintain_marts(warehouse, data_dir, pace, with_windows=True)
    joined_marts = join_marts(
        warehouse[TREND_MART].read(), warehouse[ROLLING_MART].read()
    )
    rolling_columns = [name for name in ROLLING_MART.columns if name not in MART_KEY]
    return joined_marts.select(
        *MART_KEY,
        "avg_temperature",
        *rolling_columns,
        "previous_day_temperature",
        "temperature_trend",
    )
