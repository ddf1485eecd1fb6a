"""Compare each city's climate with all cities, nearby cities and cities with similar climates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, try_divide

from skyledger.functions.geo import has_position, position
from skyledger.functions.utc import last_year
from skyledger.operators.components import with_components
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.proximity import find_neighbourhoods
from skyledger.plans.marts import TOLERANCE
from skyledger.plans.series import (
    build_climate_profiles,
    filter_by_year,
    compute_monthly_means,
    filter_plausible_temperatures,
)
from skyledger.plans.star import join_city_attributes
from skyledger.schemas import CITY_KEY, DIM_CITY, FACT
from skyledger.session import materialize
from skyledger.sources.warehouse import read_table

NEIGHBOUR_RADIUS_KM = 50.0


def city_climate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly mean temperature with the global mean and its country's mean.

    All cities are weighted equally. The group means are aggregated and joined back, because a window
    function would put all cities for a month into a single partition.
    """
    monthly_means = compute_monthly_means(read_table(spark, data_dir, FACT))
    monthly_means = materialize(
        join_city_attributes(
            monthly_means, read_table(spark, data_dir, DIM_CITY), *CITY_KEY
        )
    )
    global_means = monthly_means.groupBy("month").agg(
        avg("avg_temperature").alias("all_city_temperature")
    )
    country_means = monthly_means.groupBy("country", "month").agg(
        avg("avg_temperature").alias("country_temperature")
    )
    # One row per calendar month is always small enough to broadcast.
    joined = skew_aware_join(
        monthly_means.join(broadcast(global_means), "month"),
        country_means,
        ["country", "month"],
        "left",
    )
    return joined.selectExpr(
        "city_id",
        "month",
        *CITY_KEY,
        "avg_temperature",
        "all_city_temperature",
        "avg_temperature - all_city_temperature AS difference_to_all",
        "country_temperature",
        "avg_temperature - country_temperature AS difference_to_country",
    )


def neighbour_comparison(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compare each city's monthly mean temperature with the mean of the other cities within ``radius_km``.

    A city without valid coordinates has no neighbours and is never counted as a neighbour.
    """
    monthly_means = materialize(
        compute_monthly_means(read_table(spark, data_dir, FACT))
    )
    cities = read_table(spark, data_dir, DIM_CITY).filter(has_position())
    neighbourhoods = find_neighbourhoods(
        cities.withColumns({"id": col("city_id"), **position(radius_km)}),
        [("x", "y", "z")],
    )
    totals = neighbourhoods.totals(
        monthly_means.withColumnRenamed("city_id", "id"), ["month"], "avg_temperature"
    )
    city_mean = col("avg_temperature")
    neighbour_count = coalesce(col("count") - 1, lit(0))
    neighbour_mean = try_divide(col("total") - city_mean, neighbour_count)
    return monthly_means.join(
        totals.withColumnRenamed("id", "city_id"), ["city_id", "month"], "left"
    ).select(
        *monthly_means.columns,
        neighbour_count.alias("neighbours"),
        neighbour_mean.alias("neighbour_temperature"),
        (city_mean - neighbour_mean).alias("difference"),
    )


def climate_regions(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    degrees: float = 3.0,
) -> DataFrame:
    """Cluster cities into regions by linking pairs within ``radius_km`` and within ``degrees`` in mean temperature.

    Each region is a connected component, identified by its lowest ``city_id``.
    """
    facts = filter_by_year(
        filter_plausible_temperatures(read_table(spark, data_dir, FACT)),
        year or last_year(),
    )
    annual_means = facts.groupBy("city_id").agg(
        avg("temperature").alias("avg_temperature")
    )
    cities = materialize(
        read_table(spark, data_dir, DIM_CITY)
        .filter(has_position())
        .join(annual_means, "city_id")
    )
    scaled_temperature = col("avg_temperature") / (degrees + TOLERANCE)
    points = cities.withColumns(
        {"id": col("city_id"), "warmth": scaled_temperature, **position(radius_km)}
    )
    edges = find_neighbourhoods(points, [("x", "y", "z"), ("warmth",)]).spanning_edges()
    return with_components(cities, "city_id", edges).selectExpr(
        "city_id",
        "avg_temperature",
        "component AS region_id",
        "component_size AS region_size",
    )


def approx_similar_climates(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    matches: int = 5,
    reach: float = 0.6,
) -> DataFrame:
    """Find each city's approximate nearest neighbours by twelve-month temperature profile, regardless of location.

    A higher ``reach`` improves recall at the cost of more computation; 1 makes the search exact.
    """
    profiles = build_climate_profiles(
        read_table(spark, data_dir, FACT), year or last_year()
    ).toDF("id", "vector")
    return nearest_neighbours(profiles, matches, reach).toDF(
        "city_id", "place", "similar_city_id", "distance"
    )
