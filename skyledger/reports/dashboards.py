"""Dashboard queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    max_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_micros,
)

from skyledger.functions.utc import MICROS_PER_SECOND, utc_month
from skyledger.operators.joins import (
    skew_aware_join,
    broadcast_if_small,
    never_broadcast,
)
from skyledger.plans.marts import daily_summary, with_window_metrics
from skyledger.plans.series import compute_daily_extremes, filter_timestamped
from skyledger.plans.star import join_city_attributes
from skyledger.schemas import BRIDGE, CITY_KEY, DIM_CITY, FACT, STAGING
from skyledger.session import materialize
from skyledger.sources.warehouse import read_period, read_table

# Maximum number of city ids to push down to the fact table scan as an IN filter.
MAX_LISTED_IDS = 1000


def dashboard_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest staged observation and its lag behind the latest observation overall.

    Ties are broken by latest ingestion time and then by greatest values, so duplicates don't affect the result.
    """
    staging = read_table(spark, data_dir, STAGING).dropna(
        subset=[*CITY_KEY, "observation_time"]
    )
    observation_struct = struct(
        "observation_time",
        "ingestion_timestamp",
        "temperature",
        "humidity",
        "wind_speed",
        "weather_id",
        "weather_main",
    )
    latest = (
        staging.groupBy(*CITY_KEY)
        .agg(F.max(observation_struct).alias("latest"))
        .select(*CITY_KEY, "latest.*")
    )
    max_observation_micros = staging.agg(
        F.max(unix_micros("observation_time"))
    ).scalar()
    age_seconds = call_function(
        "div",
        max_observation_micros - unix_micros("observation_time"),
        lit(MICROS_PER_SECOND),
    )
    return latest.withColumn("age_seconds", age_seconds)


def dashboard_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city in the dimension with its latest daily mean, rolling mean, trend and record temperatures."""
    daily_metrics = with_window_metrics(
        daily_summary(filter_timestamped(read_table(spark, data_dir, FACT)))
    )
    metric_columns = (
        "avg_temperature",
        "rolling_avg_7day_temperature",
        "temperature_trend",
    )
    summaries = daily_metrics.groupBy("city_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("days_observed"),
        *[max_by(name, "date").alias(name) for name in metric_columns],
        F.min("min_temperature").alias("record_low"),
        F.max("max_temperature").alias("record_high"),
    )
    cities = read_table(spark, data_dir, DIM_CITY).select("city_id", *CITY_KEY)
    return cities.join(summaries, "city_id", "left").fillna(0, "days_observed")


def country_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observation statistics by country and month, with subtotals for each and a grand total.

    The fact table is pre-aggregated by city and month to reduce the input to the dimension join and the cube.
    """
    facts = filter_timestamped(read_table(spark, data_dir, FACT))
    city_months = facts.groupBy(
        "city_id", utc_month("observation_time").alias("month")
    ).agg(
        count("*").alias("rows"),
        F.sum("temperature").alias("total"),
        count("temperature").alias("readings"),
        F.min("temp_min").alias("low"),
        F.max("temp_max").alias("high"),
    )
    levels = array(*map(lit, ("country_month", "country", "month", "total")))
    totals = (
        join_city_attributes(
            city_months, read_table(spark, data_dir, DIM_CITY), "country"
        )
        .cube("country", "month")
        .agg(
            get(levels, grouping_id("country", "month").cast("int")).alias("level"),
            F.sum("rows").alias("observation_count"),
            count_distinct("city_id").alias("cities"),
            try_divide(F.sum("total"), F.sum("readings")).alias("avg_temperature"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def city_history_lookup(
    spark: SparkSession,
    data_dir: str,
    city_name: str,
    start: date | datetime,
    end: date | datetime,
) -> DataFrame:
    """Return observations and their conditions in ``[start, end)`` for all cities named ``city_name``.

    Arguments are bound as typed values and never interpolated into SQL. The name is resolved to ids first
    to enable data skipping, since the fact table's files are sorted by city. The bridge table's files are
    sorted by observation, so they are pruned using the range of matching observation ids.
    """
    cities = spark.sql(
        "SELECT city_id, country FROM {cities} WHERE city_name = :city_name",
        args={"city_name": city_name},
        cities=read_table(spark, data_dir, DIM_CITY),
    )
    facts = filter_timestamped(read_period(spark, data_dir, FACT, start, end))
    city_ids = [city.city_id for city in cities.take(MAX_LISTED_IDS + 1)]
    if len(city_ids) <= MAX_LISTED_IDS:
        facts = facts.filter(col("city_id").isin(city_ids))
    output_columns = (
        "city_id",
        "country",
        "observation_time",
        "temperature",
        "humidity",
        "pressure",
        "wind_speed",
    )
    observations = materialize(
        skew_aware_join(facts, cities, ["city_id"]).select(
            "observation_id", *output_columns
        )
    )

    row_count, min_id, max_id = observations.selectExpr(
        "count(*)", "min(observation_id)", "max(observation_id)"
    ).first()
    bridge = read_table(spark, data_dir, BRIDGE).filter(
        col("observation_id").between(min_id, max_id)
    )
    bridge = bridge.join(
        broadcast_if_small(observations.select("observation_id"), row_count),
        "observation_id",
        "semi",
    )
    weather_ids = array_join(
        sort_array(collect_set("weather_id")).cast("array<string>"), ","
    )
    conditions = bridge.groupBy("observation_id").agg(weather_ids.alias("weather_ids"))
    return observations.join(never_broadcast(conditions), "observation_id", "left")


def extreme_cities_by_day(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the hottest and coldest cities for each day, breaking ties by lowest ``city_id``.

    Spark applies the limit within each task before the shuffle, which avoids a full sort of each day's rows.
    """
    extremes = compute_daily_extremes(read_table(spark, data_dir, FACT)).selectExpr(
        "date",
        "city_id",
        "stack(2, 'hottest', high, -high, 'coldest', low, low) AS (kind, temperature, rank_by)",
    )
    rank_window = Window.partitionBy("date", "kind").orderBy("rank_by", "city_id")
    ranked = extremes.dropna(subset="temperature").withColumn(
        "place", row_number().over(rank_window)
    )
    top_cities = join_city_attributes(
        ranked.filter(col("place") <= places),
        read_table(spark, data_dir, DIM_CITY),
        *CITY_KEY,
    )
    return top_cities.select(
        "date", "kind", "place", "city_id", *CITY_KEY, "temperature"
    )


def approx_temperature_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate p05, p50 and p95 temperatures per country and month, with relative rank error at most 1 / ``accuracy``.

    The sketches are mergeable, so aggregation for a large country is distributed across all tasks that read it.
    """
    facts = read_table(spark, data_dir, FACT).dropna(
        subset=["observation_time", "temperature"]
    )
    readings = facts.select(
        "city_id", utc_month("observation_time").alias("month"), "temperature"
    )
    countries = read_table(spark, data_dir, DIM_CITY).select("city_id", "country")
    percentiles = (
        skew_aware_join(readings, countries, ["city_id"], "left")
        .groupBy("country", "month")
        .agg(
            count("*").alias("observation_count"),
            percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy).alias(
                "estimates"
            ),
        )
    )
    return percentiles.selectExpr(
        "country",
        "month",
        "observation_count",
        "estimates[0] AS p05",
        "estimates[1] AS p50",
        "estimates[2] AS p95",
    )
