"""Ad hoc SQL queries over warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.warehouse import register_views


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Register the tables in ``data_dir`` as views and run a Spark SQL ``query`` against them."""
    register_views(spark, data_dir)
    return spark.sql(query)
