"""Exact substring deduplication: remove long byte strings seen earlier in the corpus, using sharded suffix sorting.

Sharding by document would miss duplicates across shards, so the corpus is sharded by content:

1. Equal windows have equal anchors. Windows whose anchor occurs once are unique; the rest form candidate *passages*.
2. Passages are split into *segments*, one per anchor. Duplicate texts and segments are pre-aggregated to their
   earliest occurrence, and hot anchors (those with very many segments) are split to reduce skew.
3. The segments in each shard of anchors are suffix-sorted in external memory. Suffixes that share a full window
   are adjacent in sort order, and the earliest of them is that window's first occurrence.
4. All other windows in the candidate passages are duplicates.

Hashes are only used to co-locate data. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger.llm.anchors import MIN_WINDOW, iter_anchor_runs
from skyledger.llm.arrays import (
    Batches,
    binary_column,
    flatten_binary_column,
    change_mask,
    flatten_list_column,
    list_column,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from skyledger.llm.corpus import (
    prepare_python_tasks,
    row_key,
    settle,
    shuffle_partitions,
    text_or_empty,
)
from skyledger.llm.induced_sort import QUEUE_TUPLES, iter_sorted_suffixes
from skyledger.llm.spill import SpilledArray
from skyledger.operators.joins import skew_aware_join, never_broadcast

# Windows per piece when splitting a hot anchor's segments. A piece's windows share all but a few of their bytes.
_HOT_PIECE_WINDOWS = 4
_ROWS_PER_BATCH = 1 << 13

# ``place`` is a text's rank in corpus order, and ``start`` is a byte offset within that text.
_RUN_SCHEMA = "anchor long, place long, start int, windows int, known boolean"
_SEGMENT_SCHEMA = "anchor long, lead long, data binary, place long, start long"


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = 128 << 20,
    queue_tuples: int = QUEUE_TUPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` UTF-8 byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``window`` bytes that also starts earlier, in the same document
    or one with a smaller id. Substrings never cross documents and are matched against the original input. ``kept``
    is binary because a span may end inside a character. A shard may be far larger than the ``queue_tuples`` that
    its sort holds in memory.

    Null text is treated as empty. Null ids sort last, different texts with the same id are ordered by digest,
    and rows with the same id and text count as one document and get the same result.
    """
    if not MIN_WINDOW <= window <= 4096:
        raise ValueError(f"window must be from {MIN_WINDOW} to 4096 bytes")
    prepare_python_tasks(docs.sparkSession)
    keyed_docs = docs.select(row_key(), text_or_empty().cast("binary").alias("data"))
    eligible_docs = keyed_docs.filter(length("data") >= window).withColumn(
        "digest", col("key.digest")
    )

    earliest_keys = (
        eligible_docs.groupBy("digest").agg(F.min("key").alias("key")).orderBy("key")
    )
    originals = settle(earliest_keys.withColumn("place", monotonically_increasing_id()))
    texts = eligible_docs.select("digest", "data").dropDuplicates(["digest"])
    passages = settle(_find_candidate_passages(texts, originals.drop("key"), window))
    segments = settle(
        _deduplicate_segments(
            passages.mapInArrow(
                partial(_extract_segments, window=window), _SEGMENT_SCHEMA
            )
        )
    )
    first_occurrences = _partition_segments(segments, window, shard_bytes).mapInArrow(
        partial(_find_first_occurrences, window=window, queue_tuples=queue_tuples),
        "place long, start long, end long",
    )

    # A duplicate run starts where a passage starts or a first-occurrence run ends, and vice versa for its end.
    passage_runs = passages.select("place", "start", "end")
    bounds = passage_runs.union(first_occurrences.select("place", "end", "start"))
    duplicates = bounds.groupBy("place").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    joined = skew_aware_join(
        keyed_docs,
        never_broadcast(originals.join(duplicates, "place", "left")),
        ["key"],
        "left",
    )
    last_window = (length("data") - window).cast("long")
    is_duplicate_doc = col("place").isNull() & (last_window >= 0)
    starts = when(is_duplicate_doc, array(lit(0).cast("long"))).otherwise(col("starts"))
    ends = when(is_duplicate_doc, array(last_window + 1)).otherwise(col("ends"))
    result = joined.select(
        "key.doc_id", _remove_windows(col("data"), starts, ends, window).alias("result")
    )
    return result.select("doc_id", "result.*")


def _find_candidate_passages(
    texts: DataFrame, text_ranks: DataFrame, window: int
) -> DataFrame:
    """Return the ``start``, ``end`` and bytes of each maximal run of windows whose anchors occur more than once."""
    runs = (
        texts.join(never_broadcast(text_ranks), "digest")
        .sortWithinPartitions("digest")
        .mapInArrow(partial(_list_runs, window=window), _RUN_SCHEMA)
    )
    shared_runs = (
        runs.withColumn("uses", count("*").over(Window.partitionBy("anchor")))
        .filter((col("known") | (col("uses") > 1)) & (col("windows") > 0))
        .groupBy("place")
        .agg(
            collect_list("start").alias("starts"),
            collect_list(col("start") + col("windows")).alias("ends"),
        )
    )
    candidates = texts.join(
        never_broadcast(text_ranks.join(shared_runs, "place")), "digest"
    )
    return candidates.mapInArrow(
        partial(_extract_passages, window=window),
        "place long, start long, end long, data binary",
    )


def _list_runs(batches: Batches, window: int) -> Batches:
    """Yield one row per run of windows, pre-aggregated so that each anchor is shuffled only once per text chunk.

    Runs whose anchor repeats within the chunk are flagged as ``known`` to be shared, and get synthetic keys.
    """
    for batch in batches:
        (data, offsets), text_ranks = (
            flatten_binary_column(batch["data"]),
            batch["place"].to_numpy(),
        )

        def build_batch(
            keys: np.ndarray,
            starts: np.ndarray,
            windows: np.ndarray,
            known_shared: bool,
        ) -> pa.RecordBatch:
            rows = offsets.searchsorted(starts, "right") - 1
            columns = [
                keys,
                text_ranks[rows],
                (starts - offsets[rows]).astype(np.int32),
                windows.astype(np.int32),
            ]
            names = ["anchor", "place", "start", "windows", "known"]
            return pa.record_batch([*columns, np.full(len(keys), known_shared)], names)

        for runs in iter_anchor_runs(data, offsets, window):
            _, first_idx, inverse, counts = np.unique_all(runs.anchors)
            is_repeated = counts[inverse] > 1
            first_idx = np.sort(first_idx)
            yield build_batch(
                runs.anchors[first_idx],
                runs.starts[first_idx],
                (runs.windows * ~is_repeated)[first_idx],
                False,
            )
            starts, ends = merge_spans(
                runs.starts[is_repeated], (runs.starts + runs.windows)[is_repeated]
            )
            yield build_batch(text_ranks[0] + starts, starts, ends - starts, True)


def _extract_passages(batches: Batches, window: int) -> Batches:
    for batch in batches:
        data, offsets = flatten_binary_column(batch["data"])
        starts, ends = merge_spans(
            *(_to_batch_positions(batch[name], offsets) for name in ("starts", "ends"))
        )
        rows = offsets.searchsorted(starts, "right") - 1
        passages = pa.array(
            [
                data[start : end + window - 1].tobytes()
                for start, end in zip(starts, ends)
            ],
            pa.binary(),
        )
        columns = [
            batch["place"].take(rows),
            starts - offsets[rows],
            ends - offsets[rows],
            passages,
        ]
        yield pa.record_batch(columns, ["place", "start", "end", "data"])


def _to_batch_positions(positions: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert lists of per-text positions to positions in the concatenated texts."""
    values, counts = flatten_list_column(positions)
    return values + np.repeat(offsets[:-1], counts)


def _extract_segments(batches: Batches, window: int) -> Batches:
    """Yield the bytes of each run of windows. ``lead`` is the number of bytes before its anchor."""
    for batch in batches:
        data, offsets = flatten_binary_column(batch["data"])
        text_ranks = batch["place"].to_numpy()
        shifts = batch["start"].to_numpy() - offsets[:-1]
        for runs in iter_anchor_runs(data, offsets, window):
            for first in range(0, len(runs.rows), _ROWS_PER_BATCH):
                rows, starts, windows, anchors, anchor_starts = (
                    field[first : first + _ROWS_PER_BATCH] for field in runs
                )
                sizes = windows + window - 1
                segments = binary_column(
                    data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                )
                columns = [
                    anchors,
                    anchor_starts - starts,
                    segments,
                    text_ranks[rows],
                    starts + shifts[rows],
                ]
                yield pa.record_batch(
                    columns, ["anchor", "lead", "data", "place", "start"]
                )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("anchor", "lead", "data").agg(
        F.min(struct("place", "start")).alias("at")
    )
    return earliest.select("anchor", "lead", "data", "at.*")


def _partition_segments(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Partition segments by anchor and sort them in corpus order. ``alone`` marks those with nothing to compare against.

    An anchor is hot if it would fill half a shard, so there are at most twice as many hot anchors as shards.
    """
    total_bytes = segments.agg(F.sum(length("data"))).first()[0] or 0
    num_shards = max(
        shuffle_partitions(segments.sparkSession), -(-total_bytes // shard_bytes)
    )
    anchor_sizes = segments.groupBy("anchor").agg(F.sum(length("data")).alias("size"))
    hot_anchors = [
        row["anchor"]
        for row in anchor_sizes.filter(
            col("size") > total_bytes / num_shards / 2
        ).collect()
    ]
    if hot_anchors:
        is_hot = col("anchor").isin(hot_anchors)
        segments = segments.filter(~is_hot).unionByName(
            _deduplicate_segments(_split_hot_segments(segments.filter(is_hot), window))
        )
    is_singleton = count("*").over(Window.partitionBy("anchor")) == 1
    partitioned = segments.repartition(num_shards, "anchor").select(
        "place", "start", "data", is_singleton.alias("alone")
    )
    return partitioned.sortWithinPartitions("place", "start")


def _split_hot_segments(segments: DataFrame, window: int) -> DataFrame:
    """Split segments by window offset from the anchor, and re-key each piece on the bytes all its windows share."""
    step = _HOT_PIECE_WINDOWS
    lead = col("lead").cast("int")
    last_window = length("data") - window
    piece_ids = sequence(floor((lead - last_window) / step), floor(lead / step))
    overlap_start = lead - step * col("piece").cast("int")
    first = greatest(lit(0), overlap_start - step + 1)
    last = least(last_window, overlap_start)
    return segments.withColumn("piece", explode(piece_ids)).select(
        xxhash64(substring("data", overlap_start + 1, lit(window - step + 1))).alias(
            "anchor"
        ),
        (overlap_start - first).cast("long").alias("lead"),
        substring("data", first + 1, last - first + window).alias("data"),
        "place",
        (col("start") + first).alias("start"),
    )


def _find_first_occurrences(
    batches: Batches, window: int, queue_tuples: int
) -> Batches:
    """Yield the runs of windows in a shard that are the first occurrence of their bytes."""
    names = ["place", "start", "end"]
    text = SpilledArray(np.uint8)
    flags = SpilledArray(bool)
    segment_table = SpilledArray(np.int64)
    for batch in batches:
        singletons = batch.filter(batch["alone"])
        candidates = batch.filter(pc.invert(batch["alone"]))
        ends = (
            singletons["start"].to_numpy()
            + pc.binary_length(singletons["data"]).to_numpy()
            - window
            + 1
        )
        yield pa.record_batch([singletons["place"], singletons["start"], ends], names)
        data, offsets = flatten_binary_column(candidates["data"])
        sizes = np.diff(offsets)
        text.append(data)
        flags.append(
            np.arange(len(data), dtype=np.int32)
            <= np.repeat((offsets[1:] - window).astype(np.int32), sizes)
        )
        segment_table.append(
            np.column_stack(
                [candidates["place"].to_numpy(), candidates["start"].to_numpy(), sizes]
            )
        )

    is_first = flags.finish()
    segments = segment_table.finish().reshape(-1, 3)
    byte_offset = 0
    _unflag_duplicates(text.finish(), is_first, window, queue_tuples)
    for first in range(0, len(segments), _ROWS_PER_BATCH):
        text_ranks, starts, sizes = segments[first : first + _ROWS_PER_BATCH].T
        offsets = lengths_to_offsets(sizes)
        edges = np.flatnonzero(
            np.diff(is_first[byte_offset : byte_offset + offsets[-1]], prepend=False)
        )
        rows = offsets.searchsorted(edges[::2], "right") - 1
        shifts = starts[rows] - offsets[rows]
        yield pa.record_batch(
            [text_ranks[rows], edges[::2] + shifts, edges[1::2] + shifts], names
        )
        byte_offset += offsets[-1]


def _unflag_duplicates(
    text: np.ndarray, is_first: np.ndarray, window: int, queue_tuples: int
) -> None:
    """In each group of flagged suffixes that share a full window, clear ``is_first`` for all but the leftmost."""
    carryover = np.empty(0, np.int64)
    for positions, lcps in iter_sorted_suffixes(text, window, queue_tuples):
        group_ids = np.cumsum(lcps < window)
        flagged = np.flatnonzero(is_first[positions])
        flagged_groups = np.concatenate([np.zeros_like(carryover), group_ids[flagged]])
        positions = np.concatenate([carryover, positions[flagged]])
        group_starts = np.flatnonzero(change_mask(flagged_groups))
        leftmost = np.minimum.reduceat(positions, group_starts)
        is_first[positions], is_first[leftmost] = False, True
        carryover = leftmost[flagged_groups[group_starts] == group_ids[-1]]


def _remove_windows(data: Column, starts: Column, ends: Column, window: int) -> Column:
    """Remove runs of windows from texts. The runs must be disjoint, but their starts and ends may be unsorted."""

    @arrow_udf(
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    def remove_spans(
        texts: pa.Array, run_starts: pa.Array, run_ends: pa.Array
    ) -> pa.Array:
        content, offsets = flatten_binary_column(texts)
        padded_offsets = offsets + np.arange(len(offsets))
        lo = np.sort(_to_batch_positions(run_starts, padded_offsets))
        hi = np.sort(_to_batch_positions(run_ends, padded_offsets))
        lo, hi = merge_spans(lo[lo < hi], hi[lo < hi] + window - 1)
        rows = padded_offsets.searchsorted(lo, "right") - 1
        spans = pa.StructArray.from_arrays(
            [lo - padded_offsets[rows], hi - padded_offsets[rows]], ["start", "end"]
        )
        span_counts = np.bincount(rows, minlength=len(texts))

        run_lengths = np.diff(
            np.column_stack([lo - rows, hi - rows]).ravel(),
            prepend=0,
            append=len(content),
        )
        kept_bytes = content[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        kept_offsets = (
            offsets - lengths_to_offsets(hi - lo)[lengths_to_offsets(span_counts)]
        )
        columns = [
            np.diff(offsets),
            list_column(spans, span_counts),
            binary_column(kept_bytes, kept_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "removed", "kept"])

    return remove_spans.asNondeterministic()(data, starts, ends)
