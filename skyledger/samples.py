"""Wrappers that run date-dependent jobs and reports with fixed dates for the sample data, which ends in March 2025.

Elsewhere, dates default to the current date. Use these wrappers to try out the library or as usage examples.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import marts, processing, star
from skyledger.models import clusters, forecast, rain, seasons
from skyledger.reports import comparisons, dashboards

# The latest ingestion date in the sample staging table, and the only complete year in the sample fact table.
RUN_DATE = date(2025, 3, 10)
CLIMATE_YEAR = 2024


def warehouse_processing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return processing.warehouse_processing(spark, data_dir, output_dir, RUN_DATE)


def processing_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return processing.processing_rerun(spark, data_dir, output_dir, RUN_DATE)


def dim_city_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return star.dim_city_upsert(spark, data_dir, output_dir, RUN_DATE)


def fact_observation_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return star.fact_observation_insert(spark, data_dir, output_dir, RUN_DATE)


def bridge_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return star.bridge_append(spark, data_dir, output_dir, RUN_DATE)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return marts.incremental_mart_refresh(spark, data_dir, output_dir, RUN_DATE)


def city_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.city_history_lookup(
        spark, data_dir, "Quorvenhithe", date(2024, 11, 15), RUN_DATE
    )


def approx_similar_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.approx_similar_climates(spark, data_dir, CLIMATE_YEAR)


def climate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.climate_regions(spark, data_dir, CLIMATE_YEAR)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.climate_clusters(spark, data_dir, CLIMATE_YEAR)


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.seasonal_trend_fit(spark, data_dir, CLIMATE_YEAR)


def next_day_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return forecast.next_day_forecast(spark, data_dir, output_dir, date(2025, 2, 1))


def rain_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return rain.rain_classifier(spark, data_dir, output_dir, date(2025, 3, 1))
