"""Exact radius search that avoids enumerating all pairs in a dense cluster.

Points are assigned to grid cells, and adjacent cells are compared by bounding box. Two cells entirely
within the radius of each other are emitted as a single pair of groups. Cells partially within the radius
are compared point by point if they are small, and subdivided otherwise. A million co-located points
therefore produce one pair, and only the boundary of the search radius needs fine-grained comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct, when

from skyledger.operators.joins import skew_aware_join, semi_join
from skyledger.session import materialize

# Each level divides the cell width by 2**_BITS_PER_LEVEL. The last level reaches the limit of double precision.
_BITS_PER_LEVEL, _LAST_LEVEL = 2, 22
_SINGLE_POINT = -1


@dataclass(frozen=True)
class Neighbourhoods:
    """Radius search results, stored as pairs of point groups.

    A row in ``pairs`` (group, other) means that every point in one group is within the radius of every
    point in the other. ``members`` (group, id) maps groups to points. Each ordered pair of neighbours,
    including self-pairs, is covered exactly once.
    """

    pairs: DataFrame
    members: DataFrame

    def totals(
        self, values: DataFrame, group_by: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return the ``total`` and ``count`` of ``value_col`` over each neighbourhood, by ``id`` and ``group_by``."""

        def sum_by_key(df: DataFrame, key: str) -> DataFrame:
            return df.groupBy(key, *group_by).agg(
                F.sum("total").alias("total"), F.sum("count").alias("count")
            )

        point_totals = values.select(
            "id",
            *group_by,
            col(value_col).alias("total"),
            col(value_col).isNotNull().cast("int").alias("count"),
        )
        group_totals = sum_by_key(
            skew_aware_join(self.members, point_totals, ["id"]), "group"
        ).withColumnRenamed("group", "other")
        neighbour_totals = sum_by_key(
            skew_aware_join(self.pairs, group_totals, ["other"]), "group"
        )
        return sum_by_key(
            skew_aware_join(self.members, neighbour_totals, ["group"]), "id"
        )

    def spanning_edges(self) -> DataFrame:
        """Return a sparse set of edges between ids with the same connected components as the full neighbour graph."""
        centres = self.members.groupBy("group").agg(F.min("id").alias("centre"))
        intra_group_edges = skew_aware_join(self.members, centres, ["group"]).select(
            "id", "centre"
        )
        other_centres = centres.select(
            col("group").alias("other"), col("centre").alias("id")
        )
        inter_group_edges = skew_aware_join(
            skew_aware_join(self.pairs, centres, ["group"]), other_centres, ["other"]
        )
        return intra_group_edges.unionByName(inter_group_edges.select("id", "centre"))


def find_neighbourhoods(
    points: DataFrame, spaces: Sequence[Sequence[str]], small_pair: int = 1024
) -> Neighbourhoods:
    """Find points within distance 1 of each other in all ``spaces``, each a list of coordinate columns.

    ``points`` must have a unique bigint ``id`` and finite coordinates. Two cells are compared point by
    point if that takes at most ``small_pair`` comparisons.
    """
    axes = [axis for space in spaces for axis in space]
    points = materialize(points.select("id", *axes))
    pairs, members = [], [points.select(_singleton_group("id").alias("group"), "id")]
    unresolved = None
    for level in range(_LAST_LEVEL + 1):
        cell_index_sql = ", ".join(
            f"floor({axis} * {2 ** (_BITS_PER_LEVEL * level)}d)" for axis in axes
        )
        indexed_points = points.selectExpr(
            "id", *axes, f"array({level}L, {cell_index_sql}) AS group"
        )
        bbox_exprs = [F.min(axis).alias(f"low_{axis}") for axis in axes] + [
            F.max(axis).alias(f"high_{axis}") for axis in axes
        ]
        cells = indexed_points.groupBy("group").agg(
            struct(count("*").alias("size"), *bbox_exprs).alias("box")
        )
        candidates = (
            _pair_adjacent_cells(cells, len(spaces[0]))
            if unresolved is None
            else _pair_child_cells(cells, unresolved)
        )
        max_comparisons = small_pair if level < _LAST_LEVEL else float("inf")
        classified = materialize(
            _classify_cell_pairs(candidates, spaces, max_comparisons)
        )

        full_matches = classified.filter(col("verdict") == "whole").select(
            "group", "other"
        )
        pairs += [
            full_matches,
            _find_close_point_pairs(
                classified.filter(col("verdict") == "small"), indexed_points, spaces
            ),
        ]
        members.append(
            semi_join(indexed_points, full_matches, ["group"]).select("group", "id")
        )
        unresolved = classified.filter(col("verdict") == "split").select(
            "group", "other"
        )
        if unresolved.isEmpty():
            break
        points = materialize(
            semi_join(indexed_points, unresolved, ["group"]).drop("group")
        )
    return Neighbourhoods(
        *[materialize(reduce(DataFrame.unionByName, dfs)) for dfs in (pairs, members)]
    )


def _singleton_group(id_col: str) -> Column:
    return array(lit(_SINGLE_POINT).cast("bigint"), id_col)


def _rename_as_other(cells: DataFrame) -> DataFrame:
    return cells.withColumnsRenamed({"group": "other", "box": "other_box"})


def _pair_adjacent_cells(cells: DataFrame, dimensions: int) -> DataFrame:
    """Pair top-level cells (width 1) that coincide or are adjacent in the first coordinate space."""
    offsets_sql = ", ".join(
        f"array{offset}".replace(",)", ")")
        for offset in product((-1, 0, 1), repeat=dimensions)
    )
    cell_index = F.slice("group", 2, dimensions)
    adjacent_index = array(
        *[cell_index[axis] + col("step")[axis] for axis in range(dimensions)]
    )
    exploded = cells.withColumn(
        "step", explode(expr(f"array({offsets_sql})"))
    ).withColumn("place", adjacent_index)
    return skew_aware_join(
        exploded, _rename_as_other(cells.withColumn("place", cell_index)), ["place"]
    )


def _pair_child_cells(cells: DataFrame, parent_pairs: DataFrame) -> DataFrame:
    """Expand each pair in ``parent_pairs`` into all pairs of their child cells."""
    parent = expr(
        f"transform(group, (index, axis) -> if(axis = 0, index - 1, shiftright(index, {_BITS_PER_LEVEL})))"
    )
    pairs = skew_aware_join(
        parent_pairs.toDF("parent", "other_parent"),
        cells.withColumn("parent", parent),
        ["parent"],
    )
    return skew_aware_join(
        pairs,
        _rename_as_other(cells.withColumn("other_parent", parent)),
        ["other_parent"],
    )


def _within_distance_sql(spaces: Sequence[Sequence[str]], offset_sql: str) -> str:
    """Build a SQL predicate for distance <= 1 in every space, given a template for the offset along ``{axis}``."""
    sq_distances = [
        " + ".join(f"({offset_sql} * {offset_sql})".format(axis=axis) for axis in space)
        for space in spaces
    ]
    return " AND ".join(f"{sq_distance} <= 1" for sq_distance in sq_distances)


def _classify_cell_pairs(
    candidates: DataFrame, spaces: Sequence[Sequence[str]], small_pair: float
) -> DataFrame:
    """Drop cell pairs outside the radius and classify the rest as 'whole', 'small' or 'split'."""
    min_offset_sql = "greatest(0, box.low_{axis} - other_box.high_{axis}, other_box.low_{axis} - box.high_{axis})"
    max_offset_sql = "greatest(box.high_{axis} - other_box.low_{axis}, other_box.high_{axis} - box.low_{axis})"
    classification = (
        when(expr(_within_distance_sql(spaces, max_offset_sql)), "whole")
        .when(
            col("box.size").cast("double") * col("other_box.size") <= small_pair,
            "small",
        )
        .otherwise("split")
    )
    return candidates.filter(_within_distance_sql(spaces, min_offset_sql)).select(
        "group", "other", classification.alias("verdict")
    )


def _find_close_point_pairs(
    cell_pairs: DataFrame, indexed_points: DataFrame, spaces: Sequence[Sequence[str]]
) -> DataFrame:
    other_points = indexed_points.select(
        col("group").alias("other"),
        struct(*indexed_points.drop("group").columns).alias("partner"),
    )
    candidates = skew_aware_join(
        skew_aware_join(cell_pairs, indexed_points, ["group"]), other_points, ["other"]
    )
    matches = candidates.filter(
        _within_distance_sql(spaces, "({axis} - partner.{axis})")
    )
    return matches.select(
        _singleton_group("id").alias("group"),
        _singleton_group("partner.id").alias("other"),
    )
