"""Tests that validate approximate aggregates and models against exact results or held-out data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from skyledger.reports.dashboards import (
    approx_temperature_percentiles,
    city_history_lookup,
)
from skyledger.reports.feed import approx_ingestion_lag, approx_reporting_cities
from skyledger.reports.history import smoothed_temperature
from skyledger.samples import (
    approx_similar_climates,
    climate_clusters,
    next_day_forecast,
    rain_classifier,
)
from skyledger.schemas import BRIDGE, DIM_CONDITION, FACT, MODEL_SCORES
from skyledger.sources.warehouse import read_table
from tests.support import (
    ALL_DATASETS,
    assert_same_rows,
    at,
    make_city,
    make_fact,
    read_rows,
    collect_rows,
    query_duckdb,
    write_tables,
)

PLAUSIBLE_FACTS_SQL = "FROM fact_weather_observation WHERE observation_time IS NOT NULL AND temperature BETWEEN -90 AND 60"
PROFILES_SQL = f"""
    SELECT city_id, list(mean ORDER BY month) AS profile
    FROM (SELECT city_id, month(observation_time) AS month, avg(temperature) AS mean {PLAUSIBLE_FACTS_SQL}
          AND year(observation_time) = 2024 GROUP BY ALL)
    GROUP BY city_id HAVING count(*) = 12
"""
DAILY_MEANS_SQL = f"SELECT city_id, observation_time::DATE AS date, avg(temperature) AS mean {PLAUSIBLE_FACTS_SQL} GROUP BY ALL"


def assert_quantile(
    values: list[float], estimate: float, quantile: float, rank_error: float
) -> None:
    values = np.array(values)
    assert (values < estimate).mean() <= quantile + rank_error and (
        values <= estimate
    ).mean() >= quantile - rank_error


def read_model_scores(spark, output_dir: str) -> dict[str, float]:
    return {
        row["metric"]: row["value"]
        for row in collect_rows(read_table(spark, output_dir, MODEL_SCORES))
    }


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_approx_temperature_percentiles_within_tolerance(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT country, date_trunc('month', observation_time)::DATE AS month, list(temperature) AS values
           FROM fact_weather_observation LEFT JOIN dim_city USING (city_id)
           WHERE observation_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (row["country"], row["month"]): row
        for row in collect_rows(approx_temperature_percentiles(spark, data_dir))
    }
    assert len(estimates) == len(groups)
    for group in groups:
        row = estimates[group["country"], group["month"]]
        assert row["observation_count"] == len(group["values"])
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_quantile(group["values"], row[column], quantile, 0.002)


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_approx_ingestion_lag_within_tolerance(spark, data_dir):
    hours = query_duckdb(
        data_dir,
        """SELECT date_trunc('hour', ingestion_timestamp) AS hour,
                  list((epoch_us(ingestion_timestamp) - epoch_us(observation_time)) / 1e6) AS lags
           FROM current_weather WHERE observation_time IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row["hour_start"]: row
        for row in collect_rows(approx_ingestion_lag(spark, data_dir))
    }
    assert len(estimates) == len(hours)
    for hour in hours:
        row = estimates[hour["hour"]]
        assert (row["row_count"], row["max_lag_seconds"]) == (
            len(hour["lags"]),
            max(hour["lags"]),
        )
        for percentile in (50, 95, 99):
            assert_quantile(
                hour["lags"], row[f"p{percentile}_seconds"], percentile / 100, 0.001
            )


@pytest.fixture(scope="module")
def many_cities_dir(tmp_path_factory) -> str:
    facts = [
        make_fact(i, i * 7 % 30_011, at("2025-01-01", days=i // 20_000 * 14))
        for i in range(80_000)
    ]
    return write_tables(tmp_path_factory.mktemp("many"), facts=facts)


@pytest.mark.parametrize("data_dir", [*ALL_DATASETS, "many_cities"], indirect=True)
def test_approx_reporting_cities_within_tolerance(spark, data_dir):
    days = query_duckdb(
        data_dir,
        """WITH seen AS (SELECT city_id, observation_time::DATE AS day FROM fact_weather_observation)
           SELECT date, count(*) FILTER (day = date) AS observation_count,
                  count(DISTINCT city_id) FILTER (day = date) AS cities_day, count(DISTINCT city_id) AS cities_30_days
           FROM (SELECT DISTINCT day AS date FROM seen) JOIN seen ON day BETWEEN date - 29 AND date GROUP BY date""",
    )
    estimates = {
        row["date"]: row
        for row in collect_rows(approx_reporting_cities(spark, data_dir))
    }
    assert len(estimates) == len(days)
    for day in days:
        assert estimates[day["date"]]["observation_count"] == day["observation_count"]
        for column in ("cities_day", "cities_30_days"):
            assert estimates[day["date"]][column] == pytest.approx(
                day[column], rel=0.03
            )


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_similar_climates_match_exact_distances(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""WITH profiles AS ({PROFILES_SQL})
            SELECT a.city_id, list_distance(a.profile, b.profile) AS distance,
                   row_number() OVER (PARTITION BY a.city_id ORDER BY distance) AS place
            FROM profiles a JOIN profiles b ON a.city_id <> b.city_id QUALIFY place <= 5""",
    )
    assert_same_rows(
        approx_similar_climates(spark, data_dir).drop("similar_city_id"), expected
    )


@pytest.mark.parametrize("weight", [0.25, 0.99, 0.001])
def test_smoothed_temperature_matches_pandas_ewm_across_blocks(spark, tmp_path, weight):
    means = np.random.default_rng(1).normal(10, 15, 4000)
    facts = [
        make_fact(day, 1, at("2010-01-01", days=day), temperature=mean)
        for day, mean in enumerate(means)
    ]
    smoothed_df = smoothed_temperature(
        spark, write_tables(tmp_path, facts=facts), weight
    ).orderBy("date")
    expected = pd.Series(means).ewm(alpha=weight, adjust=False).mean()
    np.testing.assert_allclose(
        [row["smoothed_temperature"] for row in collect_rows(smoothed_df)],
        expected,
        atol=1e-10,
    )


def test_city_history_lookup_prevents_sql_injection(spark, tmp_path):
    malicious_name = "O'Gamma' OR '1'='1 {facts} :end"
    facts = [make_fact(i, i % 2, at("2025-01-01", days=i)) for i in range(6)]
    data_dir = write_tables(
        tmp_path, cities=[make_city(0, malicious_name), make_city(1)], facts=facts
    )
    history_df = city_history_lookup(
        spark, data_dir, malicious_name, date(2025, 1, 1), date(2025, 1, 5)
    )
    assert sorted(row["observation_id"] for row in collect_rows(history_df)) == [0, 2]
    assert (
        city_history_lookup(
            spark, data_dir, "' OR ''='", date(2025, 1, 1), date(2025, 1, 5)
        ).count()
        == 0
    )


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_forecast_covers_all_days_with_previous_day_observations(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""WITH days AS ({DAILY_MEANS_SQL})
            SELECT a.city_id, a.date, a.mean AS actual_temperature, b.mean AS previous_temperature, true AS finite
            FROM days a JOIN days b ON b.city_id = a.city_id AND b.date = a.date - 1 WHERE a.date >= '2025-02-01'""",
    )
    forecasts_df = next_day_forecast(spark, data_dir).selectExpr(
        "*", "abs(predicted_temperature) < 1000 AS finite"
    )
    assert_same_rows(forecasts_df.drop("predicted_temperature"), expected)


def test_forecast_beats_persistence_baseline_without_data_leakage(
    spark, sample_dir, tmp_path, output_dir
):
    forecasts_pdf = pd.DataFrame(
        collect_rows(next_day_forecast(spark, sample_dir, output_dir))
    )
    rmse = {
        f"{name}_rmse": math.sqrt(
            (
                (
                    forecasts_pdf[f"{prefix}_temperature"]
                    - forecasts_pdf["actual_temperature"]
                )
                ** 2
            ).mean()
        )
        for name, prefix in (("model", "predicted"), ("persistence", "previous"))
    }
    assert rmse["model_rmse"] < 0.97 * rmse["persistence_rmse"]
    assert read_model_scores(spark, output_dir) == pytest.approx(
        rmse | {"test_rows": len(forecasts_pdf)}
    )

    turn = at("2025-02-10")
    perturbed_facts = [
        (
            row | {"temperature": row["temperature"] / 2}
            if row["temperature"] and (row["observation_time"] or turn) >= turn
            else row
        )
        for row in read_rows(sample_dir, FACT)
    ]
    rerun_pdf = pd.DataFrame(
        collect_rows(
            next_day_forecast(
                spark, write_tables(tmp_path / "altered", facts=perturbed_facts)
            )
        )
    )
    joined_pdf = forecasts_pdf.merge(rerun_pdf, on=["city_id", "date"]).query(
        "date <= @turn.date()"
    )
    assert len(joined_pdf) > 100
    np.testing.assert_allclose(
        joined_pdf["predicted_temperature_x"],
        joined_pdf["predicted_temperature_y"],
        atol=1e-9,
    )


@pytest.mark.parametrize("first_day", ["2025-01-29", "2025-02-01"])
def test_forecast_beats_persistence_baseline_with_minimal_history(
    spark, sample_dir, tmp_path, output_dir, first_day
):
    timestamped_facts = [
        row for row in read_rows(sample_dir, FACT) if row["observation_time"]
    ]
    recent_facts = [
        row for row in timestamped_facts if row["observation_time"] >= at(first_day)
    ]
    next_day_forecast(spark, write_tables(tmp_path, facts=recent_facts), output_dir)
    scores = read_model_scores(spark, output_dir)
    assert (
        scores["test_rows"] >= 1000
        and scores["model_rmse"] <= 0.99 * scores["persistence_rmse"]
    )


@pytest.mark.parametrize("data_dir", ALL_DATASETS, indirect=True)
def test_rain_classifier_assigns_labels_and_splits(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT observation_id, is_rainy, true AS valid,
                  CASE WHEN is_rainy IS NULL THEN 'unlabelled'
                       WHEN observation_time < '2025-03-01' THEN 'train' ELSE 'test' END AS split
           FROM fact_weather_observation LEFT JOIN (
               SELECT observation_id, bool_or(coalesce(main IN ('Rain', 'Drizzle', 'Thunderstorm'), false)) AS is_rainy
               FROM bridge_observation_weather LEFT JOIN dim_weather_condition USING (weather_id) GROUP BY 1
           ) USING (observation_id)""",
    )
    predictions_df = rain_classifier(spark, data_dir).selectExpr(
        "*", "rain_probability BETWEEN 0 AND 1 AS valid"
    )
    assert_same_rows(predictions_df.drop("rain_probability"), expected)


def test_rain_classifier_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, tmp_path, output_dir
):
    predictions_pdf = (
        pd.DataFrame(collect_rows(rain_classifier(spark, sample_dir, output_dir)))
        .set_index("observation_id")
        .sort_index()
    )
    test_pdf = predictions_pdf[predictions_pdf["split"] == "test"]
    rainy_scores, dry_scores = (
        test_pdf.loc[test_pdf["is_rainy"] == label, "rain_probability"].to_numpy()
        for label in (True, False)
    )
    auc = (
        (rainy_scores[:, None] > dry_scores).mean()
        + (rainy_scores[:, None] >= dry_scores).mean()
    ) / 2
    assert auc > 0.93
    assert read_model_scores(spark, output_dir) == pytest.approx(
        {"area_under_roc": auc, "test_rows": len(test_pdf)}
    )

    bridge = [
        row
        for row in read_rows(sample_dir, BRIDGE)
        if row["observation_id"] not in test_pdf.index
    ]
    tables = {
        "facts": read_rows(sample_dir, FACT)[::-1],
        "conditions": read_rows(sample_dir, DIM_CONDITION),
        "bridge": bridge * 2,
    }
    rerun_pdf = pd.DataFrame(
        collect_rows(
            rain_classifier(spark, write_tables(tmp_path / "unlabelled", **tables))
        )
    )
    assert (
        rerun_pdf.sort_values("observation_id")["rain_probability"].tolist()
        == predictions_pdf["rain_probability"].tolist()
    )


def evaluate_clusters(spark, data_dir: str) -> tuple[dict[int, int], float, float]:
    """Return each city's cluster, the fraction assigned to their nearest centroid, and the unexplained variance ratio."""
    profiles = {
        row["city_id"]: row["profile"] for row in query_duckdb(data_dir, PROFILES_SQL)
    }
    clusters_pdf = pd.DataFrame(collect_rows(climate_clusters(spark, data_dir)))
    assert sorted(clusters_pdf["city_id"]) == sorted(profiles)
    vectors = np.array([profiles[city_id] for city_id in clusters_pdf["city_id"]])
    labels = clusters_pdf["cluster"].to_numpy()
    assert set(labels) == set(range(min(8, len(np.unique(vectors, axis=0)))))
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(clusters_pdf["distance"], assigned_distances, atol=1e-9)
    np.testing.assert_allclose(
        clusters_pdf["annual_temperature"], vectors.mean(axis=1), atol=1e-9
    )
    unexplained_variance = (assigned_distances**2).sum() / (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    return (
        dict(zip(clusters_pdf["city_id"], labels)),
        (assigned_distances <= distances.min(axis=1) + 1e-9).mean(),
        unexplained_variance,
    )


def test_clusters_are_compact_and_deterministic(
    spark, sample_dir, tmp_path, with_settings
):
    clusters, nearest_centroid_fraction, unexplained_variance = evaluate_clusters(
        spark, sample_dir
    )
    assert nearest_centroid_fraction >= 0.95 and unexplained_variance <= 0.1
    with_settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        evaluate_clusters(
            spark, write_tables(tmp_path, facts=read_rows(sample_dir, FACT)[::-1])
        )[0]
        == clusters
    )


@pytest.mark.parametrize(
    "levels",
    [[1, 1, 5, 5, 5, 9], [0, 1e-4, 2e-4, 3e-4, 4e-4, 5e-4, 6e-4, 50, -50, -50]],
)
def test_no_empty_clusters_with_few_or_near_duplicate_profiles(spark, tmp_path, levels):
    facts = [
        make_fact(
            city_id * 12 + month,
            city_id,
            at(f"2024-{month + 1:02d}-15"),
            temperature=float(level),
        )
        for city_id, level in enumerate(levels)
        for month in range(12)
    ]
    assert evaluate_clusters(spark, write_tables(tmp_path, facts=facts))[2] < 1e-6
