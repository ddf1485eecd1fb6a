"""Streaming monitors for the feed: latest conditions, poll health and outages."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when, window

from skyledger.functions.utc import epoch_hour, hour_start, utc_date
from skyledger.operators.runs import is_within_gap
from skyledger.plans.polls import (
    OUTCOMES,
    validate_polls,
    has_failed,
    filter_loadable_polls,
    poll_outcome,
)
from skyledger.schemas import (
    CITY_KEY,
    FAILED_POLLS,
    LATEST_CONDITIONS,
    OUTAGES,
    POLL_HEALTH,
    POLL_OUTCOMES,
    POLLS,
)
from skyledger.session import cached
from skyledger.sources.warehouse import Warehouse, repartition_small_scan
from skyledger.streaming.runner import Pace, read_stream, run_stream

HEALTH_WINDOW = "3 hours"
# Maximum gap between failures in the same outage. Must be longer than an hour and shorter than a day.
OUTAGE_GAP = timedelta(minutes=90)


def stream_latest_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest observation for each city; corrections overwrite the original observation.

    The streaming state holds one poll per city. Returns the latest conditions table.
    """
    warehouse = Warehouse(spark, output_dir)
    conditions_table = warehouse[LATEST_CONDITIONS]
    value_struct = struct(
        *[name for name in LATEST_CONDITIONS.columns if name not in CITY_KEY]
    )
    # A batch usually has fewer files than the cluster has cores, and parsing costs far more than a shuffle.
    polls = read_stream(spark, data_dir, POLLS, pace).repartition(
        spark.sparkContext.defaultParallelism
    )
    latest_conditions = (
        filter_loadable_polls(validate_polls(polls))
        .dropna(subset=[*CITY_KEY, "observation_time"])
        .groupBy(*CITY_KEY)
        .agg(
            max_by(
                value_struct, struct("observation_time", "fetched_at", "poll_id")
            ).alias("newest")
        )
        .select(*CITY_KEY, "newest.*")
    )

    def upsert_batch(updates: DataFrame, step: str) -> None:
        # The state store commits only once every row has been read, even if the table skips this step.
        with cached(updates):
            conditions_table.upsert(updates, CITY_KEY, step)

    run_stream(latest_conditions, warehouse, "latest-conditions", upsert_batch, pace)
    return conditions_table.read()


def count_outcomes_by_window(outcomes: DataFrame) -> DataFrame:
    """Count polls by outcome and hour, then expand the hourly counts into windows that slide by one hour."""
    hourly_counts = outcomes.groupBy(hour_start("fetched_at").alias("hour")).agg(
        *[count_if(col("outcome") == name).alias(name) for name in OUTCOMES]
    )
    return hourly_counts.select(
        window("hour", HEALTH_WINDOW, "1 hour")["start"].alias("window_start"),
        *OUTCOMES,
    )


def _merge_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    combined = stored.select(*counts.columns).unionByName(counts)
    totals = combined.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in OUTCOMES]
    )
    errors = col("failed") + col("rejected")
    return totals.withColumn("polls", errors + col("loadable")).withColumn(
        "error_share", errors / col("polls")
    )


def stream_poll_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count failed, rejected and loadable polls in sliding three-hour windows, deduplicated by poll ID.

    Returns all windows, including those that are still open.
    """
    warehouse = Warehouse(spark, output_dir)
    outcomes_table = warehouse[POLL_OUTCOMES]
    health_table = warehouse[POLL_HEALTH]

    def process_batch(polls: DataFrame, step: str) -> None:
        validated = validate_polls(repartition_small_scan(polls)).select(
            "poll_id", "fetched_at", poll_outcome().alias("outcome")
        )
        with cached(validated.distinct()) as outcomes:
            outcomes_table.insert_missing(outcomes, ["poll_id"], step)
        health_table.merge(
            count_outcomes_by_window(outcomes_table.written_by(step)),
            _merge_counts,
            step,
        )

    run_stream(
        read_stream(spark, data_dir, POLLS, pace),
        warehouse,
        "poll-health",
        process_batch,
        pace,
    )
    return health_table.read()


def extend_outages(outages: DataFrame, failures: DataFrame) -> DataFrame:
    """Add new failed polls to existing outages, merging outages bridged by a late-arriving failure.

    Failures within the same hour always belong to the same outage, so they are pre-aggregated. This limits
    the per-city sort to one row per hour, regardless of the number of failures.
    """
    hourly_failures = failures.groupBy("requested_city", epoch_hour("fetched_at")).agg(
        F.min("fetched_at").alias("first_failure"),
        F.max("fetched_at").alias("last_failure"),
        count("*").alias("failed_polls"),
        count_if(col("http_status").isNull()).alias("timeouts"),
    )
    city_window = Window.partitionBy("requested_city").orderBy(
        "first_failure", "last_failure"
    )
    previous_end = F.max("last_failure").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_outage = when(
        is_within_gap(previous_end, col("first_failure"), OUTAGE_GAP), 0
    ).otherwise(1)
    return (
        outages.unionByName(hourly_failures.select(*outages.columns))
        .withColumn("opens", is_new_outage)
        .withColumn("outage", F.sum("opens").over(city_window))
        .groupBy("requested_city", "outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failed_polls").alias("failed_polls"),
            F.sum("timeouts").alias("timeouts"),
        )
        .drop("outage")
    )


def stream_poll_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionise each requested city's failed polls into outages. Returns all outages, including open ones.

    Outages that ended before the day preceding a batch's earliest failure are not read again.
    """
    warehouse = Warehouse(spark, output_dir)
    failures_table = warehouse[FAILED_POLLS]
    outages_table = warehouse[OUTAGES]

    def process_batch(failed_polls: DataFrame, step: str) -> None:
        first_day = F.min(utc_date("fetched_at")).cast("string")
        failures_table.insert_missing(
            failed_polls.distinct(), ["poll_id"], step, metrics={"first_day": first_day}
        )
        if earliest := failures_table.metrics_of(step)["first_day"]:
            cutoff = (date.fromisoformat(earliest) - timedelta(days=1)).isoformat()
            days = [day for day in outages_table.periods if day >= cutoff]
            outages_table.replace_periods(
                extend_outages(
                    outages_table.read(days), failures_table.written_by(step)
                ),
                days,
                step,
            )

    failures = (
        read_stream(spark, data_dir, POLLS, pace)
        .filter(has_failed())
        .select(*FAILED_POLLS.columns)
    )
    run_stream(failures, warehouse, "poll-outages", process_batch, pace)
    return outages_table.read()
