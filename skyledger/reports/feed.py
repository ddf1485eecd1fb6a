"""Feed monitoring reports: ingestion run metrics, poll coverage and API response drift."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    percentile_approx,
    sequence,
    struct,
    unix_micros,
    when,
)

from skyledger.functions.documents import (
    is_json_object,
    json_skeleton,
    extract_typed_paths,
)
from skyledger.functions.utc import (
    MICROS_PER_SECOND,
    collect_distinct_days,
    epoch_hour,
    hour_start,
    utc_date,
)
from skyledger.operators.joins import skew_aware_join
from skyledger.plans.polls import (
    validate_polls,
    filter_loadable_polls,
    poll_outcome,
    poll_order,
    parse_valid_documents,
)
from skyledger.plans.series import filter_timestamped
from skyledger.plans.staging import STAGING_KEY, has_null_key
from skyledger.schemas import CITY_KEY, FACT, MEASURES, POLLS, STAGING, TRACKED_CITIES
from skyledger.session import materialize
from skyledger.sources.warehouse import read_polls, read_table

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def ingest_run_metrics(
    spark: SparkSession,
    data_dir: str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Count the polls per scheduled run that failed, were rejected, or inserted or updated a staging row.

    Polls are compared with the current staging table, so run this before loading them. Only the first poll
    for a new key is an insert. Every other poll updates all rows with that key, which is reflected in
    ``rows_affected``. Polls are pre-aggregated by key and run before the join. Only polls fetched in
    [``start``, ``end``) are included, and staging is pruned to their observation-day partitions.
    """
    validated = validate_polls(read_polls(spark, data_dir, start, end)).withColumn(
        "outcome", poll_outcome()
    )
    is_loadable_with_key = (col("outcome") == "loadable") & ~has_null_key()
    key_cols = [
        when(is_loadable_with_key, col(name)).alias(name) for name in STAGING_KEY
    ]
    polls = validated.select(
        "poll_id", "fetched_at", "run_hour", "outcome", *key_cols
    ).distinct()
    grouped_polls = polls.groupBy(*STAGING_KEY, "run_hour", "outcome")
    poll_counts = materialize(
        grouped_polls.agg(
            count("*").alias("polls"), F.min(poll_order()).alias("first_poll")
        )
    )
    staging = read_table(
        spark, data_dir, STAGING, collect_distinct_days(poll_counts, "observation_time")
    )
    is_first_for_key = col("first_poll") == F.min("first_poll").over(
        Window.partitionBy(*STAGING_KEY)
    )
    staging_counts = staging.groupBy(*STAGING_KEY).agg(count("*").alias("stored_rows"))
    joined = skew_aware_join(
        poll_counts.withColumn("opens_key", is_first_for_key),
        staging_counts,
        STAGING_KEY,
        "left",
    )

    def count_outcome(outcome: str) -> Column:
        return when(col("outcome") == outcome, col("polls")).otherwise(0)

    is_new_key = col("opens_key") & col("stored_rows").isNull()
    insert_count = when(has_null_key(), count_outcome("loadable")).otherwise(
        is_new_key.cast("int")
    )
    update_count = count_outcome("loadable") - insert_count
    return joined.groupBy("run_hour").agg(
        F.sum("polls").alias("polls"),
        F.sum(count_outcome("failed")).alias("failed"),
        F.sum(count_outcome("rejected")).alias("rejected"),
        F.sum(insert_count).alias("inserted"),
        F.sum(update_count).alias("updated"),
        F.sum(insert_count + update_count * coalesce("stored_rows", lit(1))).alias(
            "rows_affected"
        ),
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected, polled and loadable hour counts and the longest gap for each tracked city.

    Every hour from the first run to the last is expected, since missed runs are never backfilled.
    """
    hour = epoch_hour("run_hour")
    hourly = (
        validate_polls(read_polls(spark, data_dir))
        .groupBy("requested_city", hour.alias("hour"))
        .agg(bool_or(col("reason").isNull()).alias("loadable"))
    )
    loadable_hour = when(col("loadable"), col("hour"))
    previous_hour = lag(loadable_hour).over(
        Window.partitionBy("requested_city", "loadable").orderBy("hour")
    )
    # Repartition by city so the window and the aggregation share one shuffle; a city has one row per hour.
    gaps = hourly.repartition("requested_city").withColumn(
        "gap", loadable_hour - previous_hour - 1
    )
    city_stats = gaps.groupBy("requested_city").agg(
        count("*").alias("polled_hours"),
        count_if("loadable").alias("loadable_hours"),
        F.min(loadable_hour).alias("first_loaded"),
        F.max(loadable_hour).alias("last_loaded"),
        F.max("gap").alias("inner_gap"),
    )
    schedule = read_table(spark, data_dir, POLLS).agg(
        struct(F.min(hour).alias("first"), F.max(hour).alias("last"))
    )
    tracked_cities = (
        read_table(spark, data_dir, TRACKED_CITIES).select("requested_city").distinct()
    )
    coverage = tracked_cities.join(city_stats, "requested_city", "left").withColumn(
        "schedule", schedule.scalar()
    )
    expected_hours = coalesce(col("schedule.last") - col("schedule.first") + 1, lit(0))
    longest_gap = expr(
        "greatest(inner_gap, first_loaded - schedule.first, schedule.last - last_loaded)"
    )
    return coverage.fillna(0, ["polled_hours", "loadable_hours"]).select(
        "requested_city",
        expected_hours.alias("expected_hours"),
        "polled_hours",
        "loadable_hours",
        coalesce(longest_gap, expected_hours).alias("longest_gap_hours"),
    )


def poll_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tracked city entries that cause redundant requests or return no data.

    Each requested name is resolved to the city the API returns most often for it. Its ``finding`` is
    'never_polled'; 'unanswered' if no loadable poll returned a city; 'alias' if an earlier entry, ``same_as``,
    resolves to the same city; 'repeated' if it has duplicate entries; or 'ok' otherwise.
    """
    has_valid_city = (
        col("reason").isNull()
        & col("city_name").isNotNull()
        & col("country").isNotNull()
    )
    polls = validate_polls(read_polls(spark, data_dir)).withColumn(
        "city", when(has_valid_city, struct(*CITY_KEY))
    )
    poll_counts = polls.groupBy("requested_city", "city").agg(
        count_distinct("poll_id").alias("polls")
    )
    most_frequent = min_by("city", struct(col("city").isNull(), -col("polls"), "city"))
    resolved = poll_counts.groupBy("requested_city").agg(
        F.sum("polls").alias("polls"), most_frequent.alias("city")
    )
    entries = (
        read_table(spark, data_dir, TRACKED_CITIES)
        .groupBy("requested_city")
        .agg(count("*").alias("entries"), F.min("entry_id").alias("first_entry"))
    )
    tracked = materialize(
        entries.join(resolved, "requested_city", "left")
        .fillna(0, "polls")
        .select("*", "city.*")
    )
    canonical_names = tracked.groupBy(*CITY_KEY).agg(
        min_by("requested_city", "first_entry").alias("first_name")
    )
    same_as = nullif("first_name", "requested_city")
    finding = (
        when(col("polls") == 0, "never_polled")
        .when(col("city").isNull(), "unanswered")
        .when(same_as.isNotNull(), "alias")
        .when(col("entries") > 1, "repeated")
        .otherwise("ok")
    )
    return skew_aware_join(tracked, canonical_names, CITY_KEY, "left").select(
        "requested_city",
        "entries",
        "polls",
        *CITY_KEY,
        same_as.alias("same_as"),
        finding.alias("finding"),
    )


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose measures the API revised between polls.

    The fact table keeps the first version loaded, so this shows how often, and how long after a load,
    ``fact_apply_corrections`` is needed. ``last_revised_at`` is when the newest version was first fetched.
    """
    key_cols = [*CITY_KEY, "observation_time"]
    polls = filter_loadable_polls(validate_polls(read_polls(spark, data_dir))).dropna(
        subset=key_cols
    )
    versions = polls.groupBy(*key_cols, *MEASURES).agg(
        F.min(poll_order()).alias("first"), F.max(poll_order()).alias("last")
    )
    observations = versions.groupBy(*key_cols).agg(
        count("*").alias("versions"),
        F.min("first.fetched_at").alias("first_fetched_at"),
        F.max("first.fetched_at").alias("last_revised_at"),
        min_by("temperature", "first").alias("first_temperature"),
        max_by("temperature", "last").alias("last_temperature"),
    )
    return observations.filter(col("versions") > 1)


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll count and first and last seen times per JSON path and type in successful responses.

    Schema drift (a new field or a type change) shows up as a late ``first_seen``. Polls are pre-aggregated
    by JSON skeleton, so paths are extracted only once per distinct skeleton.
    """
    json_objects = parse_valid_documents(read_polls(spark, data_dir)).filter(
        is_json_object(col("body"))
    )
    polls = json_objects.select(
        "poll_id", "fetched_at", json_skeleton(col("body")).alias("outline")
    ).distinct()
    skeletons = polls.groupBy("outline").agg(
        count("*").alias("polls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return (
        skeletons.select("*", inline(extract_typed_paths(col("outline"))))
        .groupBy("path", "json_type")
        .agg(
            F.sum("polls").alias("polls"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def approx_ingestion_lag(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate hourly percentiles of observation-to-ingestion lag, with a relative rank error of 1 / ``accuracy``."""
    lag_seconds = (
        unix_micros("ingestion_timestamp") - unix_micros("observation_time")
    ) / MICROS_PER_SECOND
    staging = filter_timestamped(read_table(spark, data_dir, STAGING))
    hourly = staging.groupBy(hour_start("ingestion_timestamp").alias("hour_start")).agg(
        count("*").alias("row_count"),
        F.max(lag_seconds).alias("max_lag_seconds"),
        percentile_approx(lag_seconds, [0.5, 0.95, 0.99], accuracy).alias("estimates"),
    )
    percentiles = [
        col("estimates")[index].alias(f"p{pct}_seconds")
        for index, pct in enumerate((50, 95, 99))
    ]
    return hourly.select("hour_start", "row_count", "max_lag_seconds", *percentiles)


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting cities per day and over a trailing 30-day window.

    The fact table is scanned once to build daily HyperLogLog sketches, which are merged for the 30-day counts.
    """
    daily = (
        filter_timestamped(read_table(spark, data_dir, FACT))
        .groupBy(utc_date("observation_time").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("city_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_window_end = col("age") == 0
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(29))))
    rolling_counts = exploded.groupBy(date_add("day", "age").alias("date")).agg(
        F.max(when(is_window_end, col("rows"))).alias("observation_count"),
        F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias("cities_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("cities_30_days"),
    )
    return rolling_counts.dropna(subset="observation_count")
