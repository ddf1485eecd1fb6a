"""Historical temperature trends per city.

All window functions here run over a city's daily or hourly aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    month,
    row_number,
    sequence,
    stddev_samp,
    struct,
    timestamp_seconds,
    unix_date,
    when,
    year,
)

from skyledger.functions.utc import HOUR_SECONDS, epoch_hour, month_start
from skyledger.operators.runs import streak_number
from skyledger.plans.marts import city_date_window, trend_direction
from skyledger.plans.series import (
    compute_daily_extremes,
    compute_daily_means,
    compute_daily_totals,
    filter_has_temperature,
)
from skyledger.schemas import FACT
from skyledger.sources.warehouse import read_table

# Minimum baseline standard deviation, in degrees, for a z-score to be meaningful.
MIN_STDDEV = 0.001


def _calendar_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-city range window between two calendar-day offsets from the current row, inclusive."""
    return (
        Window.partitionBy("city_id")
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def monthly_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per city and month, weighting all observations equally."""
    daily = compute_daily_totals(read_table(spark, data_dir, FACT))
    return daily.groupBy("city_id", month_start("date").alias("month")).agg(
        (F.sum("total") / F.sum("readings")).alias("avg_temperature"),
        F.sum("readings").alias("observation_count"),
        count("*").alias("days_observed"),
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly mean temperature with the same month of the prior year.

    Monthly values are averages of daily means, so changes in polling frequency don't bias them.
    """
    daily = compute_daily_means(read_table(spark, data_dir, FACT))
    monthly = daily.groupBy("city_id", month_start("date").alias("month")).agg(
        avg("avg_temperature").alias("avg_temperature"),
        count("*").alias("days_observed"),
    )
    prior_year = (
        Window.partitionBy("city_id")
        .orderBy(year("month") * 12 + month("month"))
        .rangeBetween(-12, -12)
    )
    return monthly.select(
        "*",
        F.max("avg_temperature").over(prior_year).alias("prior_year_temperature"),
        F.max("days_observed").over(prior_year).alias("prior_year_days"),
    ).withColumn(
        "temperature_difference", col("avg_temperature") - col("prior_year_temperature")
    )


def calendar_7day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean temperature over seven calendar days, and the day-over-day change.

    Unlike the seven-day mart, the result has a row for every date between a city's first and last observation.
    """
    daily = compute_daily_totals(read_table(spark, data_dir, FACT))
    span_end = coalesce(date_sub(lead("date").over(city_date_window()), 1), "date")
    day_range = sequence(unix_date("date"), unix_date("until"))
    exploded = daily.withColumn("until", span_end).withColumn("day", explode(day_range))
    is_observed = col("day") == unix_date("date")
    dense_daily = exploded.select(
        "city_id",
        date_from_unix_date("day").alias("date"),
        when(is_observed, col("total")).alias("total"),
        when(is_observed, col("readings")).alias("readings"),
    ).withColumn("avg_temperature", col("total") / col("readings"))
    week_window = city_date_window().rowsBetween(-6, 0)
    return dense_daily.select(
        "city_id",
        "date",
        "avg_temperature",
        coalesce(F.sum("readings").over(week_window), lit(0)).alias(
            "window_observations"
        ),
        count("readings").over(week_window).alias("window_days"),
        (F.sum("total").over(week_window) / F.sum("readings").over(week_window)).alias(
            "window_temperature"
        ),
        (
            col("avg_temperature") - lag("avg_temperature").over(city_date_window())
        ).alias("change_from_yesterday"),
    )


def temperature_anomalies(
    spark: SparkSession, data_dir: str, days: int = 30, least_days: int = 10
) -> DataFrame:
    """Compute the anomaly and z-score of each daily mean against the city's preceding ``days`` days.

    Both are null if the baseline has fewer than ``least_days`` observed days.
    """
    baseline_window = _calendar_day_window(-days, -1)
    with_baseline = compute_daily_means(read_table(spark, data_dir, FACT)).select(
        "*",
        count("avg_temperature").over(baseline_window).alias("baseline_days"),
        avg("avg_temperature").over(baseline_window).alias("mean"),
        stddev_samp("avg_temperature").over(baseline_window).alias("deviation"),
    )
    baseline_mean = when(col("baseline_days") >= least_days, col("mean"))
    anomaly = col("avg_temperature") - baseline_mean
    z_score = when(col("deviation") >= MIN_STDDEV, anomaly / col("deviation"))
    scored = with_baseline.withColumns(
        {"baseline_temperature": baseline_mean, "anomaly": anomaly, "z_score": z_score}
    )
    return scored.drop("mean", "deviation")


def trend_streaks(spark: SparkSession, data_dir: str, least_days: int = 3) -> DataFrame:
    """Find each city's streaks of warming or cooling days. Missing days do not break a streak."""
    window = city_date_window()
    daily = compute_daily_means(read_table(spark, data_dir, FACT)).withColumn(
        "previous", lag("avg_temperature").over(window)
    )
    labelled = daily.withColumn(
        "direction", trend_direction(col("previous"), col("avg_temperature"))
    )
    with_change_flag = labelled.withColumn(
        "turns", ~col("direction").eqNullSafe(lag("direction").over(window))
    )
    with_streak_id = with_change_flag.withColumn(
        "streak", count_if("turns").over(window)
    ).dropna(subset="direction")
    streaks = with_streak_id.groupBy("city_id", "streak", "direction").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("days"),
        (max_by("avg_temperature", "date") - min_by("previous", "date")).alias(
            "total_change"
        ),
    )
    return streaks.filter(col("days") >= least_days).select(
        "city_id", "start_date", "end_date", "direction", "days", "total_change"
    )


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city set a new record high or low, along with the previous record."""
    extremes = compute_daily_extremes(read_table(spark, data_dir, FACT)).selectExpr(
        "city_id",
        "date",
        "stack(2, 'high', high, -high, 'low', low, low) AS (kind, temperature, mildness)",
    )
    prior_days = (
        Window.partitionBy("city_id", "kind")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record = F.min(struct("mildness", "date", "temperature")).over(prior_days)
    with_record = extremes.dropna(subset="temperature").withColumn(
        "record", previous_record
    )
    return with_record.filter(col("mildness") < col("record.mildness")).selectExpr(
        "city_id",
        "date",
        "kind",
        "temperature",
        "record.temperature AS previous_record",
        "record.date AS previous_date",
    )


def heat_waves(spark: SparkSession, data_dir: str, least_days: int = 3) -> DataFrame:
    """Find streaks of consecutive days whose high exceeds the 90th percentile of the city's daily highs."""
    highs = (
        compute_daily_extremes(read_table(spark, data_dir, FACT))
        .select("city_id", "date", "high")
        .dropna(subset="high")
    )
    by_city = Window.partitionBy("city_id")
    ranked = highs.withColumns(
        {
            "rank": row_number().over(by_city.orderBy("high")),
            "highs": count("*").over(by_city),
        }
    )
    threshold = F.min(when(col("rank") * 10 >= col("highs") * 9, col("high"))).over(
        by_city
    )
    hot_days = ranked.withColumn("threshold", threshold).filter(
        col("high") > col("threshold")
    )
    wave_id = streak_number(unix_date("date"), city_date_window())
    waves = (
        hot_days.withColumn("wave", wave_id)
        .groupBy("city_id", "wave")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            F.min("threshold").alias("threshold"),
            F.max("high").alias("peak_temperature"),
        )
    )
    return waves.filter(col("days") >= least_days).drop("wave")


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, longest_gap: int = 6
) -> DataFrame:
    """Resample each city's temperature to hourly means, linearly interpolating gaps of up to ``longest_gap`` hours."""
    facts = filter_has_temperature(read_table(spark, data_dir, FACT))
    hourly = facts.groupBy("city_id", epoch_hour("observation_time").alias("hour")).agg(
        avg("temperature").alias("mean"), count("*").alias("readings")
    )
    window = Window.partitionBy("city_id").orderBy("hour")
    spans = hourly.select(
        "*",
        (lead("hour").over(window) - col("hour")).alias("span"),
        lead("mean").over(window).alias("next_mean"),
    )
    hours_to_fill = when(col("span") <= longest_gap + 1, col("span") - 1).otherwise(0)
    step = col("step")
    is_observed = col("step") == 0
    interpolated = col("mean") + (col("next_mean") - col("mean")) * step / col("span")
    return spans.withColumn("step", explode(sequence(lit(0), hours_to_fill))).select(
        "city_id",
        timestamp_seconds((col("hour") + step) * HOUR_SECONDS).alias("hour_start"),
        when(is_observed, col("mean")).otherwise(interpolated).alias("temperature"),
        when(is_observed, col("readings")).otherwise(0).alias("observation_count"),
    )


def smoothed_temperature(
    spark: SparkSession, data_dir: str, weight: float = 0.25
) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of daily means, with smoothing factor ``weight``.

    The recurrence unrolls into a cumulative sum of terms that grow by 1 / (1 - weight) per row. To avoid
    overflow, the sum is computed in blocks, each adding the decayed final value of the previous block.
    Older blocks are ignored because they have decayed by a factor of 1e-150, far below double precision.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = 1 - weight
    block_size = max(1, int(-150 / math.log10(decay)))
    window = city_date_window().rowsBetween(Window.unboundedPreceding, 0)
    daily = compute_daily_means(read_table(spark, data_dir, FACT)).withColumn(
        "row", row_number().over(window) - 1
    )
    position = col("row") % block_size
    term = (
        when(col("row") == 0, 1.0).otherwise(weight)
        * col("avg_temperature")
        * F.pow(decay, -position)
    )
    block_window = Window.partitionBy("city_id", col("row") - position).orderBy("date")
    daily = daily.withColumn(
        "own_part", F.sum(term).over(block_window) * F.pow(decay, position)
    )
    block_end_value = when(position == block_size - 1, col("own_part"))
    carryover = last(block_end_value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = col("own_part") + coalesce(carryover, lit(0.0)) * F.pow(
        decay, position + 1
    )
    return daily.select(
        "city_id", "date", "avg_temperature", smoothed.alias("smoothed_temperature")
    )
