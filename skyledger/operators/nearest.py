"""k-nearest-neighbour (kNN) search using Voronoi partitioning.

Pivots are sampled randomly from the vectors, so dense regions get more cells and cell sizes are roughly
balanced. A vector's own cell gives an upper bound on the distance to its k-th neighbour. The search then
probes every other cell whose boundary is within range, with no limit on the number of probes. See Lu
et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)

from skyledger.operators.joins import skew_aware_join
from skyledger.session import materialize

# Limits the pivot broadcast to a few megabytes. Beyond this limit, cell size grows instead.
MAX_PIVOTS = 65_536
# Maximum entries per distance matrix. Tasks process their rows in chunks to stay within it.
_MATRIX_ENTRIES = 4_000_000


def nearest_neighbours(
    points: DataFrame, k: int, reach: float = 1.0, cell_size: int = 256
) -> DataFrame:
    """Return (id, place, neighbour, distance) for the ``k`` nearest other points of each (id, vector).

    A cell is probed if its boundary is within ``reach`` times the distance bound. A ``reach`` of 1 gives
    exact results. Lower values probe far fewer cells with little loss of recall, since a neighbour rarely
    lies directly across a boundary. Distances are always exact, and every point gets ``k`` neighbours if
    enough points exist.
    """
    points = materialize(points.select("id", "vector"))
    distinct_vectors = materialize(_deduplicate_vectors(points, keep=k + 1))
    pivots = points.sparkSession.sparkContext.broadcast(
        _choose_pivots(distinct_vectors, cell_size)
    )
    assign_cells, plan_probes, search_cell = _make_cell_functions(pivots, k + 1, reach)

    assignments = materialize(
        distinct_vectors.mapInPandas(
            assign_cells, "vector array<double>, ids array<bigint>, cell int"
        )
    )
    probes = assignments.groupBy("cell").applyInPandas(
        plan_probes, "query array<double>, visited int"
    )
    cell_matches = (
        probes.groupBy("visited")
        .cogroup(assignments.groupBy("cell"))
        .applyInPandas(
            search_cell,
            "vector array<double>, distances array<double>, neighbours array<bigint>",
        )
    )
    candidates = flatten(collect_list(arrays_zip("distances", "neighbours")))
    top_matches = cell_matches.groupBy("vector").agg(
        F.slice(sort_array(candidates), 1, k + 1).alias("best")
    )
    neighbours = F.slice(
        F.filter("best", lambda match: match["neighbours"] != col("id")), 1, k
    )
    ranked = skew_aware_join(points, top_matches, ["vector"]).select(
        "id", posexplode(neighbours).alias("position", "match")
    )
    return ranked.selectExpr(
        "id",
        "position + 1 AS place",
        "match.neighbours AS neighbour",
        "match.distances AS distance",
    )


def _deduplicate_vectors(points: DataFrame, keep: int) -> DataFrame:
    """Return one row per vector with its lowest ``keep`` ids; further duplicates would only tie with these."""
    ranked = points.withColumn(
        "copy", row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    return (
        ranked.where(col("copy") <= keep)
        .groupBy("vector")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )


def _choose_pivots(distinct_vectors: DataFrame, cell_size: int) -> np.ndarray:
    num_vectors = max(1, distinct_vectors.count())
    num_pivots = min(MAX_PIVOTS, math.ceil(num_vectors / cell_size))
    sample_key = pmod(xxhash64("ids"), lit(num_vectors))
    sampled = (
        distinct_vectors.where(sample_key < 2 * num_pivots + 64)
        .orderBy(sample_key, "ids")
        .limit(num_pivots)
    )
    return np.array([row.vector for row in sampled.collect()])


def _make_cell_functions(pivots, num_neighbours: int, reach: float):
    """Build the three NumPy steps as closures, so executors can run them without importing this package."""

    def iter_sq_distances(queries: np.ndarray, targets: np.ndarray):
        """Yield chunks of ``queries`` with their squared distances to all ``targets``."""
        chunk_size = max(1, _MATRIX_ENTRIES // len(targets))
        for start in range(0, len(queries), chunk_size):
            chunk = queries[start : start + chunk_size]
            query_offsets = chunk - chunk[0]
            target_offsets = targets - chunk[0]
            sq_distances = (
                (query_offsets * query_offsets).sum(axis=1)[:, None]
                + (target_offsets * target_offsets).sum(axis=1)
                - 2 * query_offsets @ target_offsets.T
            )
            yield chunk, np.maximum(sq_distances, 0)

    def kth_distance(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        if len(targets) < num_neighbours:
            return np.full(len(queries), np.inf)
        kth_sq_distances = [
            np.partition(sq_distances, num_neighbours - 1)[:, num_neighbours - 1]
            for _, sq_distances in iter_sq_distances(queries, targets)
        ]
        return np.sqrt(np.concatenate(kth_sq_distances))

    def assign_cells(batches):
        for batch in batches:
            if len(batch):
                nearest_pivots = [
                    sq_distances.argmin(axis=1)
                    for _, sq_distances in iter_sq_distances(
                        np.stack(batch["vector"]), pivots.value
                    )
                ]
                yield batch.assign(cell=np.concatenate(nearest_pivots).astype("int32"))

    def plan_probes(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(cell_pdf["vector"])
        cell_id = cell_pdf["cell"].iloc[0]
        pivot_distances = np.linalg.norm(pivots.value - pivots.value[cell_id], axis=1)
        probes = []
        for chunk, sq_distances in iter_sq_distances(vectors, pivots.value):
            # If the cell is too small to bound the distance, fall back to the pivots, which are also data points.
            search_radius = (
                reach * kth_distance(chunk, vectors)
                if len(vectors) >= num_neighbours
                else kth_distance(chunk, pivots.value)
            )
            boundary_distances = (sq_distances - sq_distances[:, [cell_id]]) / np.where(
                pivot_distances > 0, 2 * pivot_distances, np.inf
            )
            query_indices, probed_cells = np.nonzero(
                boundary_distances <= search_radius[:, None] * (1 + 1e-9)
            )
            probes.append(
                pd.DataFrame(
                    {
                        "query": list(chunk[query_indices]),
                        "visited": probed_cells.astype("int32"),
                    }
                )
            )
        return pd.concat(probes)

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        matches = {"vector": [], "distances": [], "neighbours": []}
        if len(queries_pdf) and len(cell_pdf):
            ids = np.concatenate(cell_pdf["ids"].to_list())
            targets = np.repeat(
                np.stack(cell_pdf["vector"]), cell_pdf["ids"].map(len), axis=0
            )
            num_matches = min(num_neighbours, len(ids))
            for chunk, sq_distances in iter_sq_distances(
                np.stack(queries_pdf["query"]), targets
            ):
                nearest_indices = np.argpartition(sq_distances, num_matches - 1)[
                    :, :num_matches
                ]
                matches["vector"] += list(chunk)
                matches["distances"] += list(
                    np.linalg.norm(targets[nearest_indices] - chunk[:, None], axis=2)
                )
                matches["neighbours"] += list(ids[nearest_indices])
        return pd.DataFrame(matches, dtype=object)

    return assign_cells, plan_probes, search_cell
