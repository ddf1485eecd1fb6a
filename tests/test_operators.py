"""Tests that compare generic operators with brute-force results on skewed keys, dense clusters and long chains."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from skyledger.operators.components import with_components
from skyledger.operators.joins import skew_aware_join, without_match
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.proximity import find_neighbourhoods
from skyledger.operators.runs import collapse_runs, with_row_number
from tests.support import assert_same_rows, at, collect_rows


def test_anti_join_matches_null_keys_only_when_enabled(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (None, "a"), (2, "a"), (2, "a")], "x bigint, y string"
    )
    right_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "a")], "x bigint, y string"
    )
    assert Counter(
        row.x for row in without_match(left_df, right_df, ["x", "y"]).collect()
    ) == {None: 1, 2: 2}
    assert Counter(
        row.x
        for row in without_match(
            left_df, right_df, ["x", "y"], nulls_match=True
        ).collect()
    ) == {2: 2}


def test_skew_aware_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_aware_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=10)])
@pytest.mark.parametrize("blocks", ["9", "250"])
def test_collapse_runs_across_partitions(spark, with_settings, blocks, max_gap):
    with_settings(
        {
            "spark.sql.shuffle.partitions": blocks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    rows, expected = [], []
    for key, values in [
        ("busy", ["a", "b", None]),
        ("steady", ["a"] * 30 + ["b"]),
        ("flat", ["a"]),
        (None, ["a", "b"]),
    ]:
        time, session_id, series = at("1969-12-31 20:00"), 0, []
        for _ in range(300):
            gap = timedelta(minutes=rng.choice([1, 1, 3, 10, 11, 130]))
            time += gap
            session_id += bool(max_gap and gap > max_gap)
            series.append((time, rng.choice(values), session_id))
        rows += [(key, time, value) for time, value, _ in series]
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[1:])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, runs[1:] + [[(None, None)]]), start=1
        ):
            summary = {
                "start": run[0][0],
                "end": run[-1][0],
                "value": run[0][1],
                "rows": len(run),
            }
            expected.append(
                {
                    "key": key,
                    **summary,
                    "next_start": next_run[0][0],
                    "next_value": next_run[0][1],
                    "number": run_number,
                }
            )
    df = spark.createDataFrame(rows, "key string, time timestamp, value string")
    assert_same_rows(
        with_row_number(
            collapse_runs(df, ["key"], "time", "value", max_gap), ["key"], "start"
        ),
        expected,
    )


def flood_fill_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def run_connected_components(
    spark, nodes: list[int], edges_df
) -> dict[int, tuple[int, int]]:
    components_df = with_components(
        spark.createDataFrame([(node,) for node in nodes], "id bigint"), "id", edges_df
    )
    return {
        row.id: (row.component, row.component_size) for row in components_df.collect()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-5000, 5000), 1500)
    edges = list(zip(nodes[:599], nodes[1:600])) + [
        (nodes[600], node) for node in nodes[600:1000]
    ]
    edges += [(rng.choice(nodes[1000:]), rng.choice(nodes[1000:])) for _ in range(260)]
    assert run_connected_components(
        spark, nodes, spark.createDataFrame(edges, "a bigint, b bigint")
    ) == flood_fill_components(nodes, edges)


@pytest.fixture(scope="module")
def crowded_points() -> pd.DataFrame:
    rng = np.random.default_rng(6)
    sparse = rng.uniform(-9, 9, (300, 3))
    dense = rng.normal(0, 0.45, (500, 3))
    duplicates = np.full((400, 3), 0.25)
    boundary_points = [[30, 0, 0], [31, 0, 0], [32.000001, 0, 0]]
    return (
        pd.DataFrame(
            np.vstack([sparse, dense, duplicates, boundary_points]),
            columns=["x", "y", "t"],
        )
        .rename_axis("id")
        .reset_index()
    )


def test_neighbourhoods_count_each_pair_once_without_materializing_all_pairs(
    spark, crowded_points
):
    xy = crowded_points[["x", "y"]].to_numpy()
    t = crowded_points["t"].to_numpy()
    adjacency = (((xy[:, None] - xy) ** 2).sum(axis=2) <= 1) & (
        np.abs(t[:, None] - t) <= 1
    )
    points_df = spark.createDataFrame(crowded_points)
    neighbourhoods = find_neighbourhoods(points_df, [("x", "y"), ("t",)], small_pair=16)

    ids = crowded_points["id"].tolist()
    totals_df = neighbourhoods.totals(
        points_df.withColumn("square", col("id") * col("id")), [], "square"
    )
    expected = [
        {
            "id": i,
            "total": int((np.flatnonzero(adjacency[i]) ** 2).sum()),
            "count": int(adjacency[i].sum()),
        }
        for i in ids
    ]
    assert_same_rows(totals_df, expected)
    assert neighbourhoods.pairs.count() < adjacency.sum() / 4
    assert run_connected_components(
        spark, ids, neighbourhoods.spanning_edges()
    ) == flood_fill_components(ids, np.argwhere(adjacency).tolist())


def run_and_verify_neighbour_search(
    spark, vectors: np.ndarray, k: int, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Run and validate a k-NN search, returning its distances and the exact k-NN distances for each vector."""
    points_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    knn_pdf = pd.DataFrame(
        collect_rows(nearest_neighbours(points_df, k, **options))
    ).sort_values(["id", "place"])
    k = min(k, len(vectors) - 1)
    assert knn_pdf["place"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert (knn_pdf["id"] != knn_pdf["neighbour"]).all() and not knn_pdf.duplicated(
        ["id", "neighbour"]
    ).any()
    distance_matrix = np.stack(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.testing.assert_allclose(
        knn_pdf["distance"],
        distance_matrix[knn_pdf["id"], knn_pdf["neighbour"]],
        atol=1e-9,
    )
    return (
        knn_pdf["distance"].to_numpy().reshape(-1, k),
        np.sort(distance_matrix, axis=1)[:, 1 : k + 1],
    )


@pytest.mark.parametrize("cell_size", [2, 60])
def test_knn_is_exact_with_full_search_radius(spark, cell_size):
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [
            rng.normal(0, 5, (400, 4)),
            rng.normal(20, 0.01, (300, 4)),
            np.ones((350, 4)),
            np.zeros((3, 4)),
        ]
    )
    np.testing.assert_allclose(
        *run_and_verify_neighbour_search(spark, vectors, 5, cell_size=cell_size),
        atol=1e-9,
    )


@pytest.mark.parametrize("dimensions", [1, 3, 12])
def test_knn_has_high_recall_with_reduced_search_radius(spark, dimensions):
    vectors = np.random.default_rng(8).normal(size=(3000, dimensions))
    approx_distances, exact_distances = run_and_verify_neighbour_search(
        spark, vectors, 5, reach=0.6, cell_size=100
    )
    assert (approx_distances <= exact_distances[:, -1:] + 1e-9).mean() > 0.98


def test_knn_handles_fewer_than_k_points(spark):
    np.testing.assert_allclose(
        *run_and_verify_neighbour_search(spark, np.array([[0.0], [0.0], [4.0]]), 5)
    )
