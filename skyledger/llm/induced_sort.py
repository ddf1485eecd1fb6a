"""External-memory suffix array and longest common prefix (LCP) array construction by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), driven by priority queues as in Bingmann, Fischer and Osipov,
"Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is *L-type* if it is larger than the next
one in the text and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix after an L-type one.
Given the sorted LMS suffixes, an ascending scan induces the order of all L-type suffixes, each from its successor,
and a descending scan that of all S-type suffixes. The LMS suffixes themselves are sorted by naming (ranking) the
LMS substrings and recursing on the reduced text of names, which is at most half as long.

The queues hold tuples of (bucket and rank of the successor, position, value), and are processed one block at a
time. Only a few blocks and the queue buffers are held in memory; symbols are read from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skyledger.llm.arrays import change_mask
from skyledger.llm.spill import DiskPriorityQueue, SpilledArray

MAX_SYMBOLS = (1 << 31) - 2
QUEUE_TUPLES = 1 << 19

# A key packs a bucket into the high bits and a rank into the low bits. A bucket is twice the first symbol, plus
# one for the seeds of a scan, which sort after the induced suffixes with the same symbol. Flipping the symbol's
# bits turns an ascending scan into a descending one.
_RANK_BITS = 32
_LAST_RANK = (1 << _RANK_BITS) - 1
_UP, _DOWN = 0, (1 << 30) - 1
_NO_BUCKET = (1 << 31) - 1
_UNKNOWN = -1

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    text: np.ndarray, lcp_limit: int, queue_tuples: int = QUEUE_TUPLES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (positions, LCPs) for all suffixes, in descending lexicographic order.

    Each LCP is relative to the previous suffix and capped at ``lcp_limit``. No queue keeps more than about
    ``queue_tuples`` tuples in memory, regardless of the text length.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a shard may have at most {MAX_SYMBOLS} symbols")
    if len(text):
        for _, positions, lcps in _RecursionLevel(text, lcp_limit, queue_tuples).sort():
            yield positions, lcps


class _RecursionLevel:
    """One level of the SA-IS recursion."""

    def __init__(self, text: np.ndarray, lcp_limit: int, queue_tuples: int):
        self.text = text
        self.lcp_limit = lcp_limit
        self.queue_tuples = queue_tuples
        self.block = max(1, min(queue_tuples // 16, max(len(text) // 16, 2048)))

    def sort(self) -> Iterator[Block]:
        lms_positions = self._find_valleys()
        reduced_text = self._name_stretches(lms_positions)
        seeds = DiskPriorityQueue(self.queue_tuples)
        rank = _LAST_RANK
        for order, reduced_lcps in iter_sorted_suffixes(
            reduced_text, self.lcp_limit // 2 + 1, self.queue_tuples
        ):
            positions = lms_positions[order].astype(np.int64)
            lcps = lms_positions[order + reduced_lcps] - positions
            lcps[1:] = self._common_prefix(
                positions[1:], positions[:-1], lcps[1:], self.lcp_limit
            )
            rank -= len(positions)
            seeds.push(
                _reversed_seeds(self._symbols(positions), rank, positions, lcps, True)
            )
        return self._scan_up_and_down(seeds, _UNKNOWN, with_lcps=True)

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        return self.text.take(positions).astype(np.int64)

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length as a sentinel."""
        lms_positions = SpilledArray(np.int32)
        last_change = np.empty(0, np.int64)
        for start in range(0, len(self.text), self.queue_tuples):
            chunk = self.text[start : start + self.queue_tuples + 1]
            changes = np.concatenate(
                [last_change, start + np.flatnonzero(chunk[:-1] != chunk[1:])]
            )
            is_s_type = self.text[changes] < self.text[changes + 1]
            lms_positions.append(changes[:-1][is_s_type[1:] & ~is_s_type[:-1]] + 1)
            last_change = changes[-1:]
        lms_positions.append(np.array([len(self.text)]))
        return lms_positions.finish()

    def _name_stretches(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return the reduced text: the dense rank of each LMS substring, in text order.

        Inducing from unsorted LMS suffixes sorts the LMS substrings. Each tuple carries the index of the LMS
        suffix it was induced from.
        """
        count = len(lms_positions) - 1
        seeds = DiskPriorityQueue(self.queue_tuples)
        name_queue = DiskPriorityQueue(self.queue_tuples)
        for start in range(0, count, self.block):
            lms_indices = np.arange(start, min(start + self.block, count))
            keys = np.sort(
                (2 * self._symbols(lms_positions[lms_indices]) + 1) << _RANK_BITS
                | lms_indices
            )
            seeds.push(
                np.stack([keys, lms_positions[keys & _LAST_RANK], keys & _LAST_RANK])
            )

        n_distinct, last_start, last_length = 0, 0, 0
        for buckets, positions, ends in self._scan_up_and_down(
            seeds, count, with_lcps=False
        ):
            prev_is_larger = (positions > 0) & (
                self.text.take(positions - 1) > ((buckets >> 1) ^ _DOWN)
            )
            lms_entries = np.flatnonzero(prev_is_larger & (buckets & 1 == 0))
            if not len(lms_entries):
                continue
            starts = positions[lms_entries]
            ends = ends[lms_entries]
            lengths = lms_positions[ends] - starts + 1
            compare_lengths = np.where(
                lengths == _shift_right(lengths, last_length), lengths, 0
            )
            lcps = self._common_prefix(
                starts, _shift_right(starts, last_start), 0, compare_lengths
            )
            names = n_distinct + np.cumsum(lcps < lengths)
            name_queue.push(np.sort(ends << _RANK_BITS | names)[None])
            n_distinct = names[-1]
            last_start = starts[-1]
            last_length = lengths[-1]

        reduced_text = SpilledArray(np.int32)
        while name_queue:
            reduced_text.append(
                n_distinct - (name_queue.pop(self.block)[0] & _LAST_RANK)
            )
        return reduced_text.finish()

    def _scan_up_and_down(
        self, ascending_queue: DiskPriorityQueue, end_value: int, with_lcps: bool
    ) -> Iterator[Block]:
        """Induce all suffixes in descending order from the LMS seeds in ``ascending_queue`` and the end of the text."""
        ascending_queue.push(
            np.array(
                [
                    [2 * int(self.text[-1]) << _RANK_BITS],
                    [len(self.text) - 1],
                    [end_value],
                ]
            )
        )
        descending_queue = DiskPriorityQueue(self.queue_tuples)
        rank = _LAST_RANK
        for buckets, positions, values in self._scan(ascending_queue, _UP, with_lcps):
            l_entries = np.flatnonzero(buckets & 1 == 0)
            rank -= len(l_entries)
            symbols = (buckets[l_entries] >> 1) ^ _DOWN
            descending_queue.push(
                _reversed_seeds(
                    symbols, rank, positions[l_entries], values[l_entries], with_lcps
                )
            )
        return self._scan(descending_queue, _DOWN, with_lcps)

    def _scan(
        self, queue: DiskPriorityQueue, flip_mask: int, with_lcps: bool
    ) -> Iterator[Block]:
        """Drain the queue in order, pushing each suffix's predecessor if it comes later in the scan."""
        rank, last_bucket, last_position = 1, -2, 0
        while queue:
            buckets, positions, values, targets = self._next_block(
                queue, flip_mask, with_lcps
            )
            if with_lcps:
                prev_buckets = _shift_right(buckets, last_bucket)
                heads = np.flatnonzero(buckets != prev_buckets)
                values[heads] = np.where(
                    buckets[heads] >> 1 == prev_buckets[heads] >> 1, _UNKNOWN, 0
                )
                unknown = np.flatnonzero(values == _UNKNOWN)
                prev_positions = np.where(
                    unknown > 0, positions[unknown - 1], last_position
                )
                values[unknown] = self._common_prefix(
                    positions[unknown], prev_positions, 1, self.lcp_limit
                )
            sources = np.flatnonzero((targets >= buckets[-1]) & (targets != _NO_BUCKET))
            keys = np.sort(targets[sources] << _RANK_BITS | sources)
            sources = keys & _LAST_RANK
            induced_values = (
                self._induced_lcps(keys, values) if with_lcps else values[sources]
            )
            queue.push(np.stack([keys + rank, positions[sources] - 1, induced_values]))
            rank = rank + len(buckets)
            last_bucket = buckets[-1]
            last_position = positions[-1]
            yield buckets, positions, values

    def _targets(
        self, buckets: np.ndarray, positions: np.ndarray, flip_mask: int
    ) -> np.ndarray:
        """Return the bucket of each suffix's predecessor, or ``_NO_BUCKET`` if this scan does not induce it."""
        targets = 2 * (self._symbols(positions - 1) ^ flip_mask)
        return targets | ((targets < buckets) | (positions == 0)) * _NO_BUCKET

    def _next_block(
        self, queue: DiskPriorityQueue, flip_mask: int, with_lcps: bool
    ) -> np.ndarray:
        """Pop the next block of suffixes and merge in those they induce within the block's bucket range."""
        popped = queue.pop(self.block)
        while True:
            buckets = popped[0] >> _RANK_BITS
            block = np.stack(
                [
                    buckets,
                    popped[1],
                    popped[2],
                    self._targets(buckets, popped[1], flip_mask),
                ]
            )
            induced = self._induce_within(block, flip_mask)
            if induced is not None:
                break
            popped, deferred = np.array_split(popped, 2, axis=1)
            queue.push(deferred)
        if not induced.size:
            return block
        if with_lcps:
            induced[2] = _UNKNOWN
        block = np.concatenate([block, induced], axis=1)
        return block.take(block[0].argsort(kind="stable"), axis=1)

    def _induce_within(self, block: np.ndarray, flip_mask: int) -> np.ndarray | None:
        """Return the sorted suffixes induced before the block's last bucket, or None if over the memory limit."""
        last_bucket = block[0, -1]
        levels = [block.take(np.flatnonzero(block[3] < last_bucket), axis=1)]
        n_roots = size = levels[0].shape[1]
        successors = [np.arange(n_roots)]
        while len(sources := np.flatnonzero(levels[-1][3] < last_bucket)):
            _, positions, values, targets = levels[-1].take(sources, axis=1)
            successors.append(size - levels[-1].shape[1] + sources)
            levels.append(
                np.stack(
                    [
                        targets,
                        positions - 1,
                        values,
                        self._targets(targets, positions - 1, flip_mask),
                    ]
                )
            )
            size += len(sources)
            if size > 8 * self.block:
                return None

        # Suffixes in the same bucket are ordered by their successors, so break ties by prefix doubling.
        suffixes = np.concatenate(levels, axis=1)
        successor = np.concatenate(successors)
        order = np.arange(size)
        ranks = np.empty(size, np.int64)
        keys = suffixes[0] << _RANK_BITS | np.minimum(order, n_roots)
        while True:
            order = order[keys[order].argsort(kind="stable")]
            is_new_key = change_mask(keys[order])
            if is_new_key.all():
                return suffixes.take(order[order >= n_roots], axis=1)
            ranks[order] = np.cumsum(is_new_key)
            keys = ranks << _RANK_BITS | ranks[successor]
            successor = successor[successor]

    def _induced_lcps(self, keys: np.ndarray, lcps: np.ndarray) -> np.ndarray:
        """Compute the LCP of adjacent suffixes in a bucket as one plus the minimum LCP between their successors."""
        sources = keys & _LAST_RANK
        induced_lcps = np.full(len(keys), _UNKNOWN)
        non_heads = np.flatnonzero(~change_mask(keys >> _RANK_BITS))
        extended_lcps = np.minimum(lcps + 1, self.lcp_limit).astype(
            np.min_scalar_type(self.lcp_limit)
        )
        induced_lcps[non_heads] = _range_minima(
            extended_lcps, sources[non_heads - 1] + 1, sources[non_heads] + 1
        )
        return induced_lcps

    def _common_prefix(
        self,
        left_starts: np.ndarray,
        right_starts: np.ndarray,
        known_lcps: np.ndarray | int,
        limit: np.ndarray | int,
    ) -> np.ndarray:
        """Extend ``known_lcps`` for pairs of suffixes up to ``limit``, comparing progressively larger chunks."""
        limit = np.minimum(
            limit, len(self.text) - np.maximum(left_starts, right_starts)
        )
        lcps = np.minimum(known_lcps, limit)
        n_compared = 0
        active = np.flatnonzero(lcps < limit)
        while len(active):
            width = max(1, min(n_compared, 4 * self.block // len(active)))
            offsets = lcps[active] + np.arange(width)[:, None]
            left, right = (
                self.text.take(side[active] + offsets, mode="clip")
                for side in (left_starts, right_starts)
            )
            equal = left == right
            n_matched = (
                np.logical_and.accumulate(equal).sum(axis=0) if width > 1 else equal[0]
            )
            lcps[active] = offsets[0] + n_matched
            active = active[(n_matched == width) & (offsets[-1] + 1 < limit[active])]
            n_compared += width
        return np.minimum(lcps, limit)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])


def _reversed_seeds(
    symbols: np.ndarray,
    first_rank: int,
    positions: np.ndarray,
    values: np.ndarray,
    with_lcps: bool,
) -> np.ndarray:
    """Build seed tuples for a scan in the opposite direction, moving each LCP to the other suffix of its pair."""
    if with_lcps:
        values = np.append(values, _UNKNOWN)[1:]
    keys = (2 * symbols[::-1] + 1) << _RANK_BITS | np.arange(
        first_rank, first_rank + len(symbols)
    )
    return np.stack([keys, positions[::-1], values[::-1]])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over half-open ranges using a sparse table."""
    levels = np.frexp((ends - starts).astype(np.float64))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
