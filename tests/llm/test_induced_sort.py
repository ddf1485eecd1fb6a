from __future__ import annotations

import tracemalloc
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.induced_sort import iter_sorted_suffixes
from skyledger.llm.spill import DiskPriorityQueue

RUNS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=6), st.integers(1, 12)
    ),
    max_size=6,
)


@settings(max_examples=60, deadline=None, database=None)
@given(RUNS, st.sampled_from([2, 7, 300]), st.sampled_from([32, 200, 10_000]))
def test_suffix_order_and_lcps_match_naive_sort(runs, limit, queue_tuples):
    text = b"".join(bytes(symbols) * repeats for symbols, repeats in runs)
    blocks = list(
        iter_sorted_suffixes(np.frombuffer(text, np.uint8), limit, queue_tuples)
    )
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    lcps = [
        min(limit, len(commonprefix([text[a:], text[b:]])))
        for a, b in zip([len(text), *order], order)
    ]
    assert [pair for block in blocks for pair in zip(*block)] == list(zip(order, lcps))


def test_external_sort_of_large_text_stays_within_memory_budget():
    text = np.tile(np.random.default_rng(1).integers(0, 4, 100_000, np.uint8), 3)
    data, count, previous = text.tobytes(), 0, b"\xff"
    tracemalloc.start()
    for positions, _ in iter_sorted_suffixes(text, 20, queue_tuples=1 << 14):
        assert previous >= data[positions[0] : positions[0] + 50]
        count = count + len(positions)
        previous = data[positions[-1] : positions[-1] + 50]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 24 * len(text) / 3


def test_priority_queue_pops_all_tuples_in_order_in_bounded_blocks():
    keys = np.random.default_rng(2).permutation(5000)
    queue = DiskPriorityQueue(capacity=100)
    popped = []
    for batch in np.array_split(keys, 70):
        queue.push(np.stack([np.sort(batch), -np.sort(batch)]))
    while queue:
        popped.append(queue.pop(64))
    assert max(block.shape[1] for block in popped) <= 128
    np.testing.assert_array_equal(
        np.concatenate(popped, axis=1), [np.arange(5000), -np.arange(5000)]
    )
