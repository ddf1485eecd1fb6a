"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

# Keeps a broadcast of ids and measures to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# The equivalent limit for 64-bit key digests.
MAX_BROADCAST_DIGESTS = 2_000_000

_HASH = "_join_hash"
_KEY = "_join_key"
_DIGEST = "_key_digest"


def skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an equi-join that lets Spark split a skewed key in ``rows`` across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A plain join adjacent to an
    aggregation on the same key violates this and sends the whole key to one task. Adding the key's hash
    to the join keys forces dedicated shuffles. Spark still broadcasts ``other`` if its estimated size is
    small enough.

    Only inner joins can split both sides, so for other join types ``other`` should have one row per key.
    """
    on = list(on)
    for name in on:
        if (
            rows.schema[name].dataType.simpleString()
            != other.schema[name].dataType.simpleString()
        ):
            raise TypeError(f"join column {name} must have the same type on both sides")
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Spark cannot split a hot key in a {how} join")
    temp_keys = {_HASH: F.hash(*on)}
    if nulls_match:
        temp_keys[_KEY] = struct(*on)
        joined = rows.withColumns(temp_keys).join(
            other.withColumns(temp_keys).drop(*on), [_HASH, _KEY], how
        )
    else:
        joined = rows.withColumns(temp_keys).join(
            other.withColumns(temp_keys), [_HASH, *on], how
        )
    return joined.drop(*temp_keys)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the number of observations.

    Spark estimates table size from file size. Ids and timestamps compress so well that it would
    otherwise broadcast tables with millions of rows.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join for fixed-width rows, based on their exact ``row_count``."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else never_broadcast(rows)


def semi_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key exists in ``other``, which may contain duplicate keys."""
    return skew_aware_join(rows, other.select(*on).distinct(), on, "semi", nulls_match)


def without_match(
    rows: DataFrame, other: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key is not in ``other`` (an anti join), as an insert-only merge would select."""
    return skew_aware_join(rows, other.select(*on).distinct(), on, "anti", nulls_match)


def common_key_digests(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct key digests present on both sides. Only digests are shuffled, and null keys match."""
    left_digests, right_digests = (
        df.select(xxhash64(*on).alias(_DIGEST)).distinct() for df in (rows, other)
    )
    return left_digests.join(never_broadcast(right_digests), _DIGEST, "semi")


def filter_by_key_digest(
    rows: DataFrame, digests: DataFrame, on: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Semi or anti join ``rows`` to a small set of key ``digests``, broadcasting it to avoid a shuffle.

    Hash collisions are possible, so semi join results are only candidates for an exact join.
    """
    return rows.join(broadcast(digests), xxhash64(*on) == col(_DIGEST), how)


def replace_rows(stored: DataFrame, fresh: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return ``stored`` with the ``fresh`` rows upserted, using null-safe key matching."""
    return without_match(stored, fresh, on, nulls_match=True).unionByName(
        fresh.select(*stored.columns)
    )
