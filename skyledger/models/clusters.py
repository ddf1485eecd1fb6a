"""Cluster cities into climate types by their monthly temperature profiles."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    expr,
    lit,
    sqrt,
    transform,
    when,
)

from skyledger.functions.utc import last_year
from skyledger.operators.joins import skew_aware_join
from skyledger.plans.series import build_climate_profiles
from skyledger.schemas import FACT
from skyledger.session import cached, materialize, run_together
from skyledger.sources.warehouse import read_table

MONTHS = 12
# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)
_PROFILES_PER_TASK = 200_000


def climate_clusters(
    spark: SparkSession, data_dir: str, year: int | None = None, clusters: int = 8
) -> DataFrame:
    """Group cities into ``clusters`` climate types using k-means on their twelve monthly temperatures.

    Returns each city's cluster, annual mean temperature and distance to the cluster centroid. There are
    fewer clusters only if there are fewer distinct profiles. The result is deterministic.
    """
    profiles = build_climate_profiles(
        read_table(spark, data_dir, FACT), year or last_year()
    )
    # Round away floating-point noise caused by summation order.
    profiles = materialize(
        profiles.withColumn(
            "shape", transform("profile", lambda mean: F.round(mean, 9))
        )
    )
    distinct_profiles = profiles.groupBy("shape").agg(
        F.min("city_id").alias("first_city"), F.count("*").alias("cities")
    )
    assignments = _assign_clusters(materialize(distinct_profiles), clusters)
    clustered = skew_aware_join(
        profiles, assignments.select("shape", "cluster"), ["shape"]
    ).withColumn("cities", lit(1))
    annual_mean = aggregate("profile", lit(0.0), lambda acc, x: acc + x) / MONTHS
    return _with_centroid_distance(clustered, "profile").select(
        "city_id", annual_mean.alias("annual_temperature"), "cluster", "distance"
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column to distinct profiles, weighting each by its ``cities`` count."""
    count = profiles.count()
    assignments = (
        _fit_best_k_means(profiles, count, clusters)
        if count > clusters
        else profiles.withColumn("cluster", lit(0))
    )
    return _fill_empty_clusters(assignments, min(count, clusters))


def _fit_best_k_means(profiles: DataFrame, count: int, clusters: int) -> DataFrame:
    # Random initialization depends on partitioning and row order, so make both deterministic.
    partitioned = profiles.repartition(
        math.ceil(count / _PROFILES_PER_TASK), "first_city"
    ).sortWithinPartitions("first_city")
    estimators = [
        KMeans(
            k=clusters,
            seed=seed,
            maxIter=100,
            solver="row",
            weightCol="cities",
            predictionCol="cluster",
        )
        for seed in SEEDS
    ]
    with cached(
        partitioned.withColumn("features", array_to_vector("shape"))
    ) as train_df:
        models = run_together(
            profiles.sparkSession,
            *[partial(estimator.fit, train_df) for estimator in estimators],
        )
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        return materialize(best_model.transform(train_df).drop("features"))


def _fill_empty_clusters(assignments: DataFrame, clusters: int) -> DataFrame:
    """Fill each empty cluster with the profile farthest from its current centroid."""
    used_clusters = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(clusters)) - used_clusters):
        outlier = (
            _with_centroid_distance(assignments, "shape")
            .orderBy(desc(F.round("distance", 9)), "first_city")
            .first()
        )
        new_cluster = when(
            col("first_city") == outlier.first_city, empty_cluster
        ).otherwise(col("cluster"))
        assignments = assignments.withColumn("cluster", new_cluster)
    return assignments


def _with_centroid_distance(rows: DataFrame, profile_col: str) -> DataFrame:
    """Add each profile's Euclidean ``distance`` to its cluster's ``cities``-weighted centroid."""
    means_sql = ", ".join(
        f"sum({profile_col}[{month}] * cities) / sum(cities)" for month in range(MONTHS)
    )
    centroids = rows.groupBy("cluster").agg(expr(f"array({means_sql})").alias("centre"))
    sq_distance_sql = " + ".join(
        f"pow({profile_col}[{month}] - centre[{month}], 2)" for month in range(MONTHS)
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return rows.join(broadcast(centroids), "cluster").withColumn(
        "distance", sqrt(expr(sq_distance_sql))
    )
