"""Compute word shingles for blocks of texts, and their prefixes ordered by corpus-wide document frequency.

Each block requests the frequencies of its distinct shingles once, in one packed row per hash bucket, and receives
one byte per shingle. The counts therefore cover all documents without a broadcast, and even a shingle that occurs
in every document adds only one shuffle entry per block.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from skyledger.llm.arrays import (
    binary_column,
    flatten_binary_column,
    change_mask,
    list_column,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    hash_words,
)
from skyledger.llm.corpus import shuffle_partitions
from skyledger.operators.joins import skew_aware_join, never_broadcast

BITMAP_WORDS = 8

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64


class _Shingles(NamedTuple):
    """Distinct (64-bit shingle hash, row index) pairs, sorted by hash."""

    hashes: np.ndarray
    rows: np.ndarray


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``shingle_words`` words, with ASCII letters lowercased.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))))


def build_prefix_profiles(
    texts: DataFrame, shingle_words: int, similarity: Fraction, block_bytes: int
) -> DataFrame:
    """Compute the shingle set ``size``, ``prefix``, ``group`` and ``bitmap`` for each ``key`` and ``text``.

    Two sets that meet the similarity threshold must share one of their rarest shingles, which form the prefix.
    Shingles unique to one document can't be shared and are dropped, so most prefixes are empty. ``group`` is a hash
    of the size and prefix. Each shingle flips one bit of ``bitmap``, so the Hamming distance between two bitmaps
    is a lower bound on the number of shingles in which the sets differ.

    Rows with the same key go to the same block. If duplicates of an id could overflow it, the rows are
    deduplicated by key and the profiles are joined back.
    """
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    id_sizes = texts.groupBy("key.doc_id").agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("largest")
    )
    total_bytes, max_dup_bytes = (
        id_sizes.agg(F.sum("bytes"), F.max(col("bytes") - col("largest")))
        .fillna(0)
        .first()
    )
    blocks = max(
        2 * shuffle_partitions(texts.sparkSession), -(-total_bytes // block_bytes)
    )
    if max_dup_bytes <= block_bytes:
        return _profiles_by_block(texts, shingle_words, similarity, blocks)
    profiles = _profiles_by_block(
        texts.dropDuplicates(["key"]), shingle_words, similarity, blocks
    )
    return skew_aware_join(texts.select("key"), never_broadcast(profiles), ["key"])


def _profiles_by_block(
    texts: DataFrame, shingle_words: int, similarity: Fraction, blocks: int
) -> DataFrame:
    bucket_bits = (blocks - 1).bit_length()
    by_block = texts.withColumn("block", pmod(xxhash64("key"), lit(blocks))).groupBy(
        "block"
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, shingle_words, bucket_bits)

    def build_profiles(block: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        return _build_block_profiles(block, doc_freqs, shingle_words, similarity)

    requests = by_block.applyInArrow(
        build_requests, "block long, bucket long, hashes binary, counts binary"
    )
    doc_freqs = requests.groupBy("bucket").applyInArrow(
        _compute_document_frequencies, "asker long, bucket long, levels binary"
    )
    fields = f"key {texts.schema['key'].dataType.simpleString()}, size long, group long"
    return by_block.cogroup(doc_freqs.groupBy("asker")).applyInArrow(
        build_profiles, f"{fields}, prefix array<long>, bitmap array<long>"
    )


def _hash_shingles(texts: pa.ChunkedArray, shingle_words: int) -> _Shingles:
    words = split_words(texts.combine_chunks())
    offsets = lengths_to_offsets(words.per_text + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = hash_words(words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = mix_hashes(hashes + padded[shift : shift + offsets[-1]])

    counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    hashes = hashes[concat_ranges(offsets[:-1], counts)]
    order = hashes.argsort(kind="stable")
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    distinct = change_mask(hashes) | change_mask(rows)
    return _Shingles(hashes[distinct], rows[distinct])


def _build_frequency_requests(
    block: pa.Table, shingle_words: int, bucket_bits: int
) -> pa.Table:
    """Pack the block's distinct shingles and their document counts into one row per hash bucket.

    Each shingle is identified by the 32 hash bits after its bucket bits. Colliding shingles are counted together,
    which can only overestimate a frequency.
    """
    hashes = _hash_shingles(block["text"], shingle_words).hashes
    run_starts = np.flatnonzero(change_mask(hashes))
    counts = (
        np.diff(run_starts, append=len(hashes))
        .clip(max=np.iinfo(np.uint16).max)
        .astype(np.uint16)
    )
    high_bits = (hashes[run_starts] >> np.uint64(32 - bucket_bits)).astype(np.int64)
    bucket_offsets = np.append(
        np.flatnonzero(change_mask(high_bits >> 32)), len(high_bits)
    )
    return pa.table(
        {
            "block": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
            "bucket": high_bits[bucket_offsets[:-1]] >> 32,
            "hashes": binary_column(high_bits.astype(np.uint32), 4 * bucket_offsets),
            "counts": binary_column(counts, 2 * bucket_offsets),
        }
    )


def _compute_document_frequencies(questions: pa.Table) -> pa.Table:
    """Return each requested shingle's log-scaled document frequency, where 0 means exactly one document."""
    hashes, offsets = flatten_binary_column(questions["hashes"].combine_chunks())
    counts, _ = flatten_binary_column(questions["counts"].combine_chunks())
    _, shingle_ids = np.unique(hashes.view(np.uint32), return_inverse=True)
    levels = (
        np.ceil(6 * np.log2(np.bincount(shingle_ids, counts.view(np.uint16))))
        .clip(max=255)
        .astype(np.uint8)
    )
    packed_levels = binary_column(levels[shingle_ids], offsets // 4)
    return pa.table(
        {
            "asker": questions["block"],
            "bucket": questions["bucket"],
            "levels": packed_levels,
        }
    )


def _build_block_profiles(
    block: pa.Table, doc_freqs: pa.Table, shingle_words: int, similarity: Fraction
) -> pa.Table:
    hashes, rows = _hash_shingles(block["text"], shingle_words)
    levels, _ = flatten_binary_column(
        doc_freqs.sort_by("bucket")["levels"].combine_chunks()
    )
    levels = levels[np.cumsum(change_mask(hashes)) - 1]
    sizes, n_shared = (
        np.bincount(row_indices, minlength=len(block))
        for row_indices in (rows, rows[levels > 0])
    )
    min_overlap = -(-sizes * similarity.numerator // similarity.denominator)
    prefix_lengths = np.where(sizes > 0, n_shared - min_overlap + 1, 0).clip(min=0)

    has_prefix = prefix_lengths > 0
    selected = np.flatnonzero(has_prefix[rows])
    hashes, levels, dense_row_ids = (
        hashes[selected].view(np.int64),
        levels[selected],
        lengths_to_offsets(has_prefix)[rows[selected]],
    )
    by_frequency = hashes[(dense_row_ids << 8 | levels).argsort(kind="stable")]
    prefixes = by_frequency[
        concat_ranges(
            lengths_to_offsets(sizes * has_prefix)[:-1] + sizes - n_shared,
            prefix_lengths,
        )
    ]
    bitmaps = np.zeros(has_prefix.sum() * BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        dense_row_ids * BITMAP_WORDS + (hashes >> 6) % BITMAP_WORDS,
        1 << (hashes & 63),
    )

    offsets = lengths_to_offsets(prefix_lengths)
    group_hashes = np.zeros(len(block), np.uint64)
    for row in np.flatnonzero(has_prefix):
        group_hashes[row] = xxh3_64_intdigest(
            prefixes[offsets[row] : offsets[row + 1]].tobytes(), int(sizes[row])
        )
    return pa.table(
        {
            "key": block["key"],
            "size": sizes,
            "group": group_hashes.view(np.int64),
            "prefix": list_column(prefixes, prefix_lengths),
            "bitmap": list_column(bitmaps, has_prefix * BITMAP_WORDS),
        }
    )
