"""Reports on rain, wind, weather condition and diurnal patterns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lead,
    max_by,
    pmod,
    struct,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from skyledger.functions.documents import json_field_sql
from skyledger.functions.utc import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    epoch_seconds_to_date,
    epoch_hour,
    month_start,
    utc_date,
)
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.runs import collapse_runs, streak_number, is_within_gap
from skyledger.plans.marts import city_date_window
from skyledger.plans.polls import validate_polls, filter_loadable_polls
from skyledger.plans.series import aggregate_daily, filter_timestamped
from skyledger.plans.star import build_rain_labels
from skyledger.schemas import BRIDGE, CITY_KEY, DIM_CITY, DIM_CONDITION, FACT, STAGING
from skyledger.sources.warehouse import read_polls, read_table

# Valid UTC offsets never exceed 18 hours in either direction.
MAX_UTC_OFFSET_SECONDS = 18 * HOUR_SECONDS
CALM_SECTOR = -1


def _count_daily_rain_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations with any weather condition (``observed``) and with rain (``rainy``) per city and date."""
    labels = build_rain_labels(
        read_table(spark, data_dir, BRIDGE), read_table(spark, data_dir, DIM_CONDITION)
    )
    labelled = read_table(spark, data_dir, FACT).join(labels, "observation_id")
    return aggregate_daily(
        labelled, count("*").alias("observed"), count_if("is_rainy").alias("rainy")
    )


def rain_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain frequency per city and month, excluding observations without a weather condition."""
    return (
        _count_daily_rain_observations(spark, data_dir)
        .groupBy("city_id", month_start("date").alias("month"))
        .agg(
            F.sum("observed").alias("observations"),
            F.sum("rainy").alias("rainy_observations"),
            (F.sum("rainy") / F.sum("observed")).alias("rain_share"),
            count_if(col("rainy") > 0).alias("rainy_days"),
        )
    )


def dry_spells(spark: SparkSession, data_dir: str, least_days: int = 3) -> DataFrame:
    """Find each city's streaks of consecutive days with observed conditions and no rain.

    A day with no condition data also ends a spell; ``ended_by_rain`` distinguishes the two cases.
    """
    window = city_date_window()
    has_next_day = datediff(lead("date").over(window), "date").eqNullSafe(1)
    dry_days = (
        _count_daily_rain_observations(spark, data_dir)
        .withColumn("followed", has_next_day)
        .filter(col("rainy") == 0)
    )
    spells = (
        dry_days.withColumn("spell", streak_number(unix_date("date"), window))
        .groupBy("city_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            max_by("followed", "date").alias("ended_by_rain"),
        )
    )
    return spells.filter(col("days") >= least_days).drop("spell")


def rainfall_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall in millimetres per city from the raw ``rain.1h`` field, which staging drops.

    The field covers the preceding hour, so only the latest observation in each hour is summed.
    """
    validated = validate_polls(read_polls(spark, data_dir), keep_document=True)
    polls = filter_loadable_polls(validated).dropna(
        subset=[*CITY_KEY, "observation_time"]
    )
    rain_mm = expr(
        f"coalesce(try_cast(to_json({json_field_sql('rain.1h')}) AS double), 0)"
    )
    hourly = polls.groupBy(*CITY_KEY, epoch_hour("observation_time").alias("hour")).agg(
        max_by(rain_mm, struct("observation_time", "fetched_at", "poll_id")).alias(
            "rain"
        )
    )
    return hourly.groupBy(
        *CITY_KEY, epoch_seconds_to_date(col("hour") * HOUR_SECONDS).alias("date")
    ).agg(
        count("*").alias("hours_observed"),
        count_if(col("rain") > 0).alias("wet_hours"),
        F.sum("rain").alias("rain_mm"),
        F.max("rain").alias("max_hourly_mm"),
    )


def _read_facts_with_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fact rows for cities with a valid UTC offset, adding ``local_seconds`` (epoch seconds plus the offset)."""
    offsets = read_table(spark, data_dir, DIM_CITY).filter(
        col("timezone").between(-MAX_UTC_OFFSET_SECONDS, MAX_UTC_OFFSET_SECONDS)
    )
    facts = skew_aware_join(
        filter_timestamped(read_table(spark, data_dir, FACT)),
        offsets.select("city_id", "timezone"),
        ["city_id"],
    )
    return facts.withColumn(
        "local_seconds", unix_seconds("observation_time") + col("timezone")
    )


def local_day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart by local date, applying each city's current UTC offset to its entire history."""
    local_date = epoch_seconds_to_date(col("local_seconds")).alias("local_date")
    return (
        _read_facts_with_local_time(spark, data_dir)
        .groupBy("city_id", local_date)
        .agg(
            avg("temperature").alias("avg_temperature"),
            F.min("temp_min").alias("min_temperature"),
            F.max("temp_max").alias("max_temperature"),
            avg("humidity").alias("avg_humidity"),
            count("*").alias("observation_count"),
        )
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages per city and local hour, with each hour's temperature offset from the mean across hours."""
    local_hour = (
        pmod(floor(col("local_seconds") / HOUR_SECONDS), 24)
        .cast("int")
        .alias("local_hour")
    )
    hourly = (
        _read_facts_with_local_time(spark, data_dir)
        .groupBy("city_id", local_hour)
        .agg(
            count("*").alias("observation_count"),
            *[
                avg(name).alias(f"avg_{name}")
                for name in ("temperature", "humidity", "wind_speed")
            ],
        )
    )
    city_mean = avg("avg_temperature").over(Window.partitionBy("city_id"))
    return hourly.withColumn("temperature_offset", col("avg_temperature") - city_mean)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per city across 16 compass sectors. Sector 0 is north and -1 is calm."""
    facts = read_table(spark, data_dir, FACT).dropna(subset="wind_speed")
    compass_sector = floor(pmod("wind_degree", 360) / 22.5 + 0.5) % 16
    sector = (
        when(col("wind_speed") <= 0, CALM_SECTOR)
        .otherwise(compass_sector)
        .cast("int")
        .alias("sector")
    )
    sectors = facts.groupBy("city_id", sector).agg(
        count("*").alias("observations"),
        avg("wind_speed").alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
    )
    share = col("observations") / F.sum("observations").over(
        Window.partitionBy("city_id")
    )
    return sectors.select(
        "city_id",
        "sector",
        "observations",
        share.alias("share"),
        "avg_wind_speed",
        "max_wind_speed",
    )


def day_night_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daylight hours and mean day and night temperatures per city and date, excluding polar days."""
    staging = read_table(spark, data_dir, STAGING).dropna(
        subset=[*CITY_KEY, "observation_time"]
    )
    daylight_hours = (unix_micros("sunset") - unix_micros("sunrise")) / (
        HOUR_SECONDS * MICROS_PER_SECOND
    )
    is_day = (col("observation_time") >= col("sunrise")) & (
        col("observation_time") < col("sunset")
    )
    valid_rows = staging.filter(col("sunrise") < col("sunset"))
    return valid_rows.groupBy(
        *CITY_KEY, utc_date("observation_time").alias("date")
    ).agg(
        avg(daylight_hours).alias("daylight_hours"),
        count_if(is_day).alias("day_rows"),
        count_if(~is_day).alias("night_rows"),
        avg(when(is_day, col("temperature"))).alias("day_temperature"),
        avg(when(~is_day, col("temperature"))).alias("night_temperature"),
    )


def condition_spells(
    spark: SparkSession, data_dir: str, gap_hours: float = 3.0
) -> DataFrame:
    """Collapse each city's consecutive observations with the same weather condition into spells.

    ``next_main`` is the condition that followed. A gap longer than ``gap_hours`` ends a spell and leaves it null.
    """
    max_gap = timedelta(hours=gap_hours)
    staging = read_table(spark, data_dir, STAGING).dropna(
        subset=[*CITY_KEY, "observation_time", "weather_main"]
    )
    observations = staging.groupBy(*CITY_KEY, "observation_time").agg(
        F.max(struct("ingestion_timestamp", "weather_main"))["weather_main"].alias(
            "weather_main"
        )
    )
    return collapse_runs(
        observations, CITY_KEY, "observation_time", "weather_main", max_gap
    ).select(
        *CITY_KEY,
        col("start").alias("start_time"),
        col("end").alias("end_time"),
        col("value").alias("weather_main"),
        col("rows").alias("observations"),
        when(
            is_within_gap(col("end"), col("next_start"), max_gap), col("next_value")
        ).alias("next_main"),
    )
