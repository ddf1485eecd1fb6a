"""Surrogate key generation without a sort or a central counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

_MAX_ID = 2**63 - 1
# monotonically_increasing_id reserves 2**33 ids per partition, so this allows about a million partitions.
_ID_RANGE_PER_WRITE = 2**53


def id_range(ids: DataFrame) -> list[int]:
    """Return the [min, max] range of a single-column DataFrame, extended to include 0."""
    id_col = ids.columns[0]
    return extend_id_range([0, 0], *ids.agg(F.min(id_col), F.max(id_col)).first())


def extend_id_range(
    used_range: list[int], min_id: int | None, max_id: int | None
) -> list[int]:
    return [min(used_range[0], min_id or 0), max(used_range[1], max_id or 0)]


def generate_unused_id(used_range: list[int]) -> Column:
    """Generate a unique id per row outside ``used_range``, allocating above it while capacity remains.

    A retried task may assign different ids. They remain unique as long as they are computed in the
    stage that writes them, because only one attempt of each task is committed.
    """
    min_id, max_id = used_range
    capacity_above = _MAX_ID - max_id
    capacity_below = _MAX_ID + min_id
    offset = monotonically_increasing_id() + 1
    if capacity_above >= min(_ID_RANGE_PER_WRITE, capacity_below):
        return lit(max_id).cast("bigint") + offset
    return lit(min_id).cast("bigint") - offset
