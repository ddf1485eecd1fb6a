"""Arrays and priority queues that spill to disk to keep memory usage bounded.

Like Spark's own spill files, these files are private to one task attempt and live in Spark's local directories.
They are anonymous temporary files, so they are deleted when the attempt ends, and nothing depends on them later.
"""

from __future__ import annotations

import mmap
import os
import tempfile

import numpy as np


class SpilledArray:
    """An array that is written to disk incrementally and then memory-mapped."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._file = tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def append(self, values: np.ndarray) -> None:
        self._file.write(
            np.ascontiguousarray(values, self._dtype).reshape(-1).view(np.uint8)
        )

    def finish(self) -> np.ndarray:
        """Return all values as a flat memory-mapped array, paged in and out by the operating system."""
        with self._file as file:
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0) if file.tell() else bytearray(), self._dtype
            )


class DiskPriorityQueue:
    """A disk-backed priority queue of int64 tuples that are pushed and popped in blocks.

    A block has one row per field, and the first row holds the keys, which must be unique. The queue is stored as
    sorted runs. When the in-memory runs exceed ``capacity`` tuples, they are merged and spilled to disk as one run.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._held = 0

    def __bool__(self) -> bool:
        return bool(self._in_memory or self._on_disk)

    def push(self, block: np.ndarray) -> None:
        """Add a block of tuples, which must already be sorted by key."""
        if block.size:
            self._in_memory.append(block)
            self._held += block.shape[1]
        if self._held > self._capacity:
            run = _merge_sorted_runs(self._in_memory)
            self._in_memory, self._held = [run], run.shape[1]
            if 2 * self._held > self._capacity:
                spill = SpilledArray(np.int64)
                spill.append(run)
                self._on_disk.append(spill.finish().reshape(run.shape))
                self._in_memory, self._held = [], 0

    def pop(self, count: int) -> np.ndarray:
        """Remove and return between 1 and ``2 * count`` of the smallest tuples, sorted by key."""
        runs = self._in_memory + self._on_disk
        stride = max(1, count // len(runs))
        sampled_keys = np.concatenate(
            [run[0, stride - 1 : count : stride] for run in runs]
        )
        kth = count // stride - 1
        max_key = (
            np.partition(sampled_keys, kth)[kth]
            if kth < len(sampled_keys)
            else np.iinfo(np.int64).max
        )
        popped_runs = []
        for run_list in (self._on_disk, self._in_memory):
            splits = [
                run[0, : count + stride].searchsorted(max_key, "right")
                for run in run_list
            ]
            popped_runs += [
                run[:, :split] for run, split in zip(run_list, splits) if split
            ]
            run_list[:] = [
                run[:, split:]
                for run, split in zip(run_list, splits)
                if split < run.shape[1]
            ]
        return _merge_sorted_runs(popped_runs)


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    tuples = np.concatenate(runs, axis=1)
    return (
        tuples.take(tuples[0].argsort(kind="stable"), axis=1)
        if len(runs) > 1
        else tuples
    )
