"""Build the daily mart and the seven-day and trend marts derived from it.

Window functions run over a city's daily aggregates, never its raw observations, so window partition size
is bounded by the number of calendar days regardless of how often the city reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions.utc import utc_date
from skyledger.operators.joins import skew_aware_join
from skyledger.schemas import DAILY_MART, ROLLING_MART, TREND_MART

MART_KEY = ["city_id", "date"]
# Combined columns of the three marts.
MART_COLUMNS = [
    *{**DAILY_MART.columns, **ROLLING_MART.columns},
    "previous_day_temperature",
    "temperature_trend",
]
# Maps each measure to the count column that weights its daily mean. Only temperature and wind speed are nullable.
MEAN_WEIGHTS = {
    "temperature": "temperature_readings",
    "pressure": "observation_count",
    "humidity": "observation_count",
    "wind_speed": "wind_speed_readings",
    "cloud_percentage": "observation_count",
    "visibility": "observation_count",
}
ROLLING_MEASURES = ("temperature", "humidity", "pressure")
# A rolling mean covers the current row and this many preceding rows. No mart column has a longer lookback.
PRECEDING_ROWS = 6
# Means within this tolerance are treated as equal, since summation order introduces floating-point error.
TOLERANCE = 1e-9

_MIN_DAY_SENTINEL = -(2**31)


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date, nulls first."""
    return Window.partitionBy("city_id").orderBy("date")


def daily_summary(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per city and UTC day. Null timestamps are grouped under a null date."""
    return facts.groupBy("city_id", utc_date("observation_time").alias("date")).agg(
        *[avg(name).alias(f"avg_{name}") for name in MEAN_WEIGHTS],
        F.min("temp_min").alias("min_temperature"),
        F.max("temp_max").alias("max_temperature"),
        count("*").alias("observation_count"),
        count("temperature").alias("temperature_readings"),
        count("wind_speed").alias("wind_speed_readings"),
    )


def merge_daily_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two daily summaries into the summary of their combined facts, weighting means by count."""
    weighted_means = [
        try_divide(F.sum(col(f"avg_{name}") * col(weight)), F.sum(weight)).alias(
            f"avg_{name}"
        )
        for name, weight in MEAN_WEIGHTS.items()
    ]
    counts = [
        F.sum(weight).alias(weight) for weight in dict.fromkeys(MEAN_WEIGHTS.values())
    ]
    extremes = [
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]
    return (
        left.unionByName(right)
        .groupBy(*MART_KEY)
        .agg(*weighted_means, *extremes, *counts)
    )


def trend_direction(previous: Column, current: Column) -> Column:
    """Return 'INCREASING' or 'DECREASING', or null if the value is unchanged or either input is null."""
    change = current - previous
    return when(change > TOLERANCE, "INCREASING").when(
        change < -TOLERANCE, "DECREASING"
    )


def with_window_metrics(daily: DataFrame) -> DataFrame:
    """Add the seven-day and trend mart columns to daily rows, using a single sort per city.

    The seven-day and previous-day windows are row-based, so missing dates are skipped. ``average_temp``
    and ``temperature_change`` are aliases for the current and previous temperatures, because dashboards
    depend on those names.
    """
    rolling_window = city_date_window().rowsBetween(-PRECEDING_ROWS, 0)
    current = col("avg_temperature")
    previous = col("previous_day_temperature")
    return daily.select(
        "*",
        *[
            avg(f"avg_{name}").over(rolling_window).alias(f"rolling_avg_7day_{name}")
            for name in ROLLING_MEASURES
        ],
        lag("avg_temperature")
        .over(city_date_window())
        .alias("previous_day_temperature"),
    ).withColumns(
        {
            "average_temp": current,
            "temperature_change": previous,
            "temperature_trend": when(
                previous.isNotNull(),
                coalesce(trend_direction(previous, current), lit("STABLE")),
            ),
        }
    )


def rolling_means(daily: DataFrame) -> DataFrame:
    return with_window_metrics(daily).select(*ROLLING_MART.columns)


def trends(daily: DataFrame) -> DataFrame:
    return with_window_metrics(daily).select(*TREND_MART.columns)


def with_revision_flag(daily: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Add a ``revised`` flag for rows whose windows include any of ``changed_keys``, which must be distinct."""
    flagged = skew_aware_join(
        daily,
        changed_keys.withColumn("changed", lit(1)),
        MART_KEY,
        "left",
        nulls_match=True,
    )
    changes_in_window = count("changed").over(
        city_date_window().rowsBetween(-PRECEDING_ROWS, 0)
    )
    return flagged.withColumn("revised", changes_in_window > 0).drop("changed")


def join_marts(base_mart: DataFrame, *other_marts: DataFrame) -> DataFrame:
    """Join marts into one row per city and date, using null-safe matching on the date."""
    date_key = coalesce(unix_date("date"), lit(_MIN_DAY_SENTINEL))
    joined = base_mart.withColumn("day", date_key)
    for mart in other_marts:
        joined = joined.join(
            mart.withColumn("day", date_key).drop("date"), ["city_id", "day"]
        )
    return joined.drop("day")
