"""A Bloom filter over a benchmark's word n-grams, which rules out most texts with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, least, lit, regexp_count

from skyledger.llm.arrays import (
    Batches,
    Words,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    hash_words,
)

BLOOM_FILTER_BYTES = 64 << 20

# These give a false positive rate of about six per million n-grams.
_BITS_PER_WINDOW, _PROBES = 32, 8
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter stored as 64-bit ``cells``. ``sizes`` holds the lengths, in words, of the indexed n-grams."""

    cells: np.ndarray
    sizes: frozenset[int]

    def may_match(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the normalised texts that may contain an indexed n-gram."""
        words = split_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        row_indices = np.repeat(np.arange(len(texts)), words.per_text)
        for _, hashes in _ngram_hashes(words, self.sizes):
            rows = row_indices
            for probe in range(_PROBES):
                cell_indices, bit_masks = _locate_bits(hashes, probe, len(self.cells))
                is_set = self.cells[cell_indices] & bit_masks != 0
                hashes, rows = hashes[is_set], rows[is_set]
            is_candidate[rows] = True
        return is_candidate


def build_bloom_filter(
    passages: DataFrame, window_words: int, max_bytes: int = BLOOM_FILTER_BYTES
) -> WindowBloomFilter:
    """Build a Bloom filter over the word n-grams of every normalised ``passage``.

    A passage shorter than ``window_words`` is indexed as a single n-gram. The filter size is capped at
    ``max_bytes``; exceeding its capacity only raises the false positive rate.
    """
    n_words = regexp_count("passage", lit(" ")) + 1
    ngram_size = least(n_words, lit(window_words))
    counts = dict(
        passages.groupBy(ngram_size).agg(F.sum(n_words - ngram_size + 1)).collect()
    )
    sizes = frozenset(counts)
    n_cells = max(1, min(sum(counts.values()) * _BITS_PER_WINDOW // 64, max_bytes // 8))

    def set_bits(batches: Batches) -> Batches:
        cells = np.zeros(n_cells, np.int64)
        for batch in batches:
            words = split_words(batch["passage"])
            for size, hashes in _ngram_hashes(words, sizes):
                ngrams_per_text = (words.per_text - size + 1) * (
                    words.per_text.clip(max=window_words) == size
                )
                valid_hashes = hashes[
                    concat_ranges(
                        lengths_to_offsets(words.per_text)[:-1], ngrams_per_text
                    )
                ]
                for probe in range(_PROBES):
                    np.bitwise_or.at(cells, *_locate_bits(valid_hashes, probe, n_cells))
        for start in range(0, n_cells, _CELLS_PER_BATCH):
            nonzero_indices = start + np.flatnonzero(
                cells[start : start + _CELLS_PER_BATCH]
            )
            yield pa.record_batch(
                {"cell": nonzero_indices, "bits": cells[nonzero_indices]}
            )

    partial_cells = passages.select("passage").mapInArrow(
        set_bits, "cell long, bits long"
    )
    merged = partial_cells.groupBy("cell").agg(bit_or("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[merged[0].to_numpy()] = merged[1].to_numpy()
    return WindowBloomFilter(cells, sizes)


def _ngram_hashes(
    words: Words, sizes: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the hashes of the n-grams starting at every word. N-grams can cross text boundaries."""
    max_size = max(sizes, default=0)
    hashes = np.zeros(len(words.codes), np.uint64)
    padded = np.append(hash_words(words), np.zeros(max_size, np.uint64))
    for shift in range(max_size):
        hashes = mix_hashes(hashes + padded[shift : shift + len(hashes)])
        if shift + 1 in sizes:
            yield shift + 1, hashes


def _locate_bits(
    hashes: np.ndarray, probe: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bit mask for the given probe."""
    bit_positions = (
        mix_hashes(hashes + np.uint64(probe)) % np.uint64(64 * n_cells)
    ).view(np.int64)
    return bit_positions >> 6, 1 << (bit_positions & 63)
