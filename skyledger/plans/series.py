"""Per-city temperature time series used as input to reports and models.

Each series uses partial aggregation on the fact table, so a city with many observations is reduced to
one row per day or month before any shuffle, join or sort.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
)

from skyledger.functions.utc import in_period, utc_date, utc_month

# Minimum and maximum plausible air temperatures, in degrees Celsius.
COLDEST, HOTTEST = -90, 60


def filter_timestamped(facts: DataFrame) -> DataFrame:
    return facts.filter(col("observation_time").isNotNull())


def filter_has_temperature(facts: DataFrame) -> DataFrame:
    return filter_timestamped(facts).filter(col("temperature").isNotNull())


def filter_plausible_temperatures(facts: DataFrame) -> DataFrame:
    """Keep observations with a timestamp and a temperature within the plausible range."""
    return filter_timestamped(facts).filter(
        col("temperature").between(COLDEST, HOTTEST)
    )


def filter_by_year(facts: DataFrame, year: int) -> DataFrame:
    return facts.filter(
        in_period("observation_time", date(year, 1, 1), date(year + 1, 1, 1))
    )


def aggregate_daily(facts: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        filter_timestamped(facts)
        .groupBy("city_id", utc_date("observation_time").alias("date"))
        .agg(*aggregates)
    )


def compute_daily_means(facts: DataFrame) -> DataFrame:
    """Compute ``avg_temperature`` for each city and date with at least one temperature reading."""
    return aggregate_daily(
        filter_has_temperature(facts), avg("temperature").alias("avg_temperature")
    )


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute the temperature sum (``total``) and count (``readings``) per city and date."""
    return aggregate_daily(
        filter_has_temperature(facts),
        F.sum("temperature").alias("total"),
        count("*").alias("readings"),
    )


def compute_daily_extremes(facts: DataFrame) -> DataFrame:
    """Compute the ``high`` and ``low`` temperatures per city and date; either may be null."""
    return aggregate_daily(
        facts, F.max("temp_max").alias("high"), F.min("temp_min").alias("low")
    )


def compute_monthly_means(facts: DataFrame) -> DataFrame:
    """Compute ``avg_temperature`` per city and month, weighting all observations equally."""
    by_city_month = filter_has_temperature(facts).groupBy(
        "city_id", utc_month("observation_time").alias("month")
    )
    return by_city_month.agg(avg("temperature").alias("avg_temperature"))


def build_climate_profiles(facts: DataFrame, year: int) -> DataFrame:
    """Build a ``profile`` array of monthly means for each city with data for all twelve months of ``year``."""
    monthly_means = compute_monthly_means(
        filter_by_year(filter_plausible_temperatures(facts), year)
    )
    monthly_series = sort_array(collect_list(struct("month", "avg_temperature")))
    return (
        monthly_means.groupBy("city_id")
        .agg(monthly_series["avg_temperature"].alias("profile"))
        .filter(size("profile") == 12)
    )
