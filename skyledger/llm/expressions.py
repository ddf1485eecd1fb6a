"""Spark SQL expression helpers for per-row logic that runs in near-linear time in the length of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at every use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def total(
    values: Column, term: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    """Sum ``term`` over the elements of an array."""
    return aggregate(
        values, lit(0).cast(data_type), lambda acc, value: acc + term(value)
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan (running sum or maximum) of an array of longs, starting from 0.

    Appending to an array copies it, so the scan runs over blocks first and then within each block.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(aggregate(items, array(initial), append_next), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        def get_block(block_index: Column) -> Column:
            start = block_index * _SCAN_BLOCK
            return transform(
                indices(least(lit(_SCAN_BLOCK), size(items) - start)),
                lambda i: items[start + i],
            )

        return transform(indices(ceil(size(items) / _SCAN_BLOCK)), get_block)

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        initial_values = scan(
            transform(blocks, lambda block: aggregate(block, zero, combine)), zero
        )
        return flatten(zip_with(blocks, initial_values, scan))

    return let(let(values, split_into_blocks), scan_blocks)
