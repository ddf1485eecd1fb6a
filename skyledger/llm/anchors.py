"""Content-defined anchors for matching identical byte windows across a corpus.

A window's anchor is its n-gram with the minimum hash, taking the leftmost on ties. It depends only on the
window's bytes, and adjacent windows usually share the same anchor (Schleimer et al., "Winnowing", 2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import change_mask, mix_hashes

MIN_WINDOW = 8

# Windows are hashed in chunks that fit in the CPU cache. Runs are yielded in blocks of ``_STRETCH`` windows.
_CHUNK, _STRETCH = 1 << 15, 1 << 20
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share the same anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    anchor_starts: np.ndarray


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs covering all windows of the concatenated texts. Positions are offsets into ``data``."""
    boundaries = np.concatenate([offsets, offsets - window + 1])
    for start in range(0, len(data) - window + 1, _STRETCH):
        end = min(start + _STRETCH, len(data) - window + 1)
        chunks = [
            _find_anchors(data, pos, min(pos + _CHUNK, end), window)
            for pos in range(start, end, _CHUNK)
        ]
        candidates = np.concatenate(chunks, axis=1)
        run_starts, anchor_starts, anchors = candidates[:, change_mask(candidates[1])]
        starts = np.sort(
            np.concatenate(
                [run_starts, boundaries[(boundaries > start) & (boundaries < end)]]
            )
        )
        lengths = np.diff(starts, append=end)
        rows = offsets.searchsorted(starts, "right") - 1
        runs = run_starts.searchsorted(starts, "right") - 1
        valid = np.flatnonzero((lengths > 0) & (starts + window <= offsets[rows + 1]))
        yield AnchorRuns(
            rows[valid],
            starts[valid],
            lengths[valid],
            anchors[runs[valid]],
            anchor_starts[runs[valid]],
        )


def _find_anchors(data: np.ndarray, start: int, end: int, window: int) -> np.ndarray:
    """Return stacked run starts, anchor positions and anchor hashes for windows starting in ``[start, end)``."""
    ngram_size = 8 * max(1, window // 24)
    ngrams_per_window = window - ngram_size + 1
    ngram_count = end - start + ngrams_per_window - 1
    word_hashes = mix_hashes(
        np.ndarray(ngram_count + ngram_size - 8, "<u8", data, start, strides=(1,))
    )
    hashes = word_hashes[:ngram_count]
    for shift in range(8, ngram_size, 8):
        hashes = (
            hashes * np.uint64(0xD6E8FEB86659FD93)
            + word_hashes[shift : shift + ngram_count]
        )

    rolling_min = hashes & ~_POSITION_MASK | np.arange(ngram_count, dtype=np.uint64)
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    run_starts = np.flatnonzero(change_mask(rolling_min))
    anchor_starts = (rolling_min[run_starts] & _POSITION_MASK).astype(np.int64)
    return np.stack(
        [
            start + run_starts,
            start + anchor_starts,
            hashes[anchor_starts].view(np.int64),
        ]
    )
