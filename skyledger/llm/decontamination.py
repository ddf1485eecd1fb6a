"""Detect and remove benchmark contamination in training documents.

Benchmark items are normalised and compiled into a suffix automaton, which is broadcast and matched against each
document map-side. A benchmark too large for one automaton is split into blocks. The corpus is then scanned twice,
regardless of the number of blocks: all but the last block only process the distinct texts that pass a Bloom filter.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.arrays import binary_column, flatten_binary_column, merge_spans
from skyledger.llm.automaton import WindowAutomaton
from skyledger.llm.corpus import (
    sha256_digest,
    transform_texts,
    prepare_python_tasks,
    settle,
    text_or_empty,
    with_struct_fields,
)
from skyledger.llm.expressions import indices, let
from skyledger.llm.screen import build_bloom_filter
from skyledger.operators.joins import skew_aware_join

WINDOW_WORDS = 13
MAX_COVERAGE = Fraction(1, 20)

# In every Python worker, an automaton uses about 100 times the size of its items in memory.
BLOCK_BYTES = 2 << 20

# After lowercasing A-Z, a word is a sequence of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 32
    for byte in bytes(range(256)).lower()
)

_PASSAGE_WINDOWS = 1024

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "n_words")]
)
_OVERLAP_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_hit", "longest_match")]
    + [("item_ids", pa.list_(pa.string())), ("hit_spans", pa.list_(_SPAN_TYPE))]
)


def with_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add metrics for the overlap between each row's ``text`` and the benchmark ``items`` (``item_id``, ``text``).

    A word is a hit if it is part of a matching window: ``window_words`` consecutive words of an item, or the whole
    of a shorter item. ASCII case and punctuation are ignored. The new columns are:

    - ``n_words`` and ``n_hit``: the number of words and of hits;
    - ``contaminated``: whether there are hits and they make up at least ``max_coverage`` of the words;
    - ``longest_match``: the most consecutive words shared with one item, or 0 if there are no hits;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``hit_spans``: the maximal spans of consecutive hits, with ``start`` and ``end`` as UTF-8 byte offsets.

    Null and empty texts have no words, in both inputs. An item with a null id produces hits but is omitted from
    ``item_ids``. Rows are scored independently, so duplicate rows get identical results.
    """
    prepare_python_tasks(docs.sparkSession)
    passages = settle(_build_passages(items, window_words))
    *prior_blocks, last_block = _split_into_blocks(passages, block_bytes)
    df = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    prior_overlaps = array().cast(
        f"array<{from_arrow_type(_OVERLAP_TYPE).simpleString()}>"
    )
    if prior_blocks:
        candidates = _find_candidate_texts(df, passages, window_words)
        hits = reduce(
            DataFrame.union,
            (
                _match_block(candidates, block, window_words, prior_overlaps)
                for block in prior_blocks
            ),
        )
        overlaps_by_digest = hits.groupBy("digest").agg(
            collect_list("overlap").alias("earlier")
        )
        keyed = df.select("row", sha256_digest(col("text")).alias("digest"))
        df = skew_aware_join(keyed, overlaps_by_digest, ["digest"], "left").withColumn(
            "text", text_or_empty("row.text")
        )
        prior_overlaps = coalesce("earlier", prior_overlaps)
    scored = df.select(
        "row",
        _overlap_column(
            _broadcast_automaton(last_block, window_words), prior_overlaps
        ).alias("overlap"),
    )
    n_hit = col("overlap.n_hit")
    n_words = col("overlap.n_words")
    is_contaminated = (n_hit > 0) & (
        n_hit * max_coverage.denominator >= n_words * max_coverage.numerator
    )
    return with_struct_fields(
        scored,
        col("overlap").withField("contaminated", is_contaminated),
        packed_in="row",
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    min_span_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated documents, and remove hit spans of at least ``min_span_words`` words from the rest.

    Spans are detected on the input text only. Rows without such spans are unchanged, including those with null or
    empty text. The result has the columns of ``docs``, with ``n_chars`` recomputed if present.
    """

    def remove_spans(data: Column, spans: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            end = coalesce(get(spans, i)["start"], length(data))
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return array_join(transform(indices(F.size(spans) + 1), extract_gap), "")

    def clean_text(spans: Column) -> Column:
        cleaned = let(
            text_or_empty().cast("binary"), lambda data: remove_spans(data, spans)
        )
        return when(F.size(spans) > 0, cleaned).otherwise(col("text"))

    def filter_and_clean(df: DataFrame) -> DataFrame:
        filtered = with_benchmark_overlap(df, items, window_words, max_coverage).where(
            ~col("contaminated")
        )
        return filtered.withColumn(
            "text",
            let(
                F.filter("hit_spans", lambda s: s["n_words"] >= min_span_words),
                clean_text,
            ),
        )

    return transform_texts(docs, filter_and_clean)


def _build_passages(items: DataFrame, window_words: int) -> DataFrame:
    """Normalise the items, and split long ones into passages that overlap so that no window is lost."""
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenised = items.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    )

    def split_into_passages(words: Column) -> Column:
        starts = sequence(
            lit(1),
            greatest(lit(1), F.size(words) - window_words + 1),
            lit(_PASSAGE_WINDOWS),
        )
        return transform(
            starts,
            lambda i: array_join(
                F.slice(words, i, _PASSAGE_WINDOWS + window_words - 1), " "
            ),
        )

    exploded = tokenised.select(
        "item_id", explode(let(col("words"), split_into_passages)).alias("passage")
    )
    return exploded.where(col("passage") != "").distinct()


def _split_into_blocks(passages: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the passages into blocks that each hold at most ``block_bytes`` or a single passage."""
    num_blocks, row_bytes = 1, octet_length(concat_ws(" ", "item_id", "passage"))
    while True:
        block_id = pmod(xxhash64("item_id", "passage"), lit(num_blocks))
        block_sizes = passages.groupBy(block_id).agg(
            F.sum(row_bytes).alias("size"), count("*").alias("rows")
        )
        max_size = block_sizes.where(col("rows") > 1).agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [passages.where(block_id == i) for i in range(num_blocks)]
        num_blocks = -(-num_blocks * max_size // block_bytes)


def _broadcast_automaton(block: DataFrame, window_words: int) -> Broadcast:
    passages = [
        (item_id, passage.encode().split()) for item_id, passage in block.collect()
    ]
    return block.sparkSession.sparkContext.broadcast(
        WindowAutomaton(passages, window_words)
    )


def _find_candidate_texts(
    docs: DataFrame, passages: DataFrame, window_words: int
) -> DataFrame:
    """Return each distinct ``text`` that the Bloom filter flags as a possible match, with its ``digest``."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(passages, window_words)
    )

    @arrow_udf("boolean")
    def may_match(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_column(texts)
        normalised = binary_column(
            np.frombuffer(_NORMALISATION_TABLE, np.uint8)[data], offsets
        )
        return pa.array(bloom_filter.value.may_match(normalised.view(pa.string())))

    filtered = docs.where(may_match("text")).select(
        sha256_digest(col("text")).alias("digest"), "text"
    )
    candidates = settle(filtered.dropDuplicates(["digest"]))
    bloom_filter.destroy()
    return candidates


def _match_block(
    candidates: DataFrame, block: DataFrame, window_words: int, empty_overlaps: Column
) -> DataFrame:
    """Return the ``digest`` and ``overlap`` of each candidate text with at least one hit in ``block``."""
    automaton = _broadcast_automaton(block, window_words)
    overlaps = candidates.select(
        "digest", _overlap_column(automaton, empty_overlaps).alias("overlap")
    )
    hits = settle(overlaps.where(col("overlap.n_hit") > 0))
    automaton.destroy()
    return hits


def _overlap_column(automaton: Broadcast, prior_overlaps: Column) -> Column:
    """Compute the overlap of ``text`` with the automaton's items, merged with ``prior_overlaps`` from other blocks."""

    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def compute_overlaps(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()).to_pylist(), prior_results.to_pylist())
        return pa.array(
            [_measure_overlap(automaton.value, text, prior) for text, prior in rows],
            _OVERLAP_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it once for a filter and again for the result.
    return compute_overlaps.asNondeterministic()("text", prior_overlaps)


def _measure_overlap(
    automaton: WindowAutomaton, text: bytes, prior_overlaps: list[dict]
) -> dict:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    hits = [
        (s["first_word"], s["first_word"] + s["n_words"])
        for prior in prior_overlaps
        for s in prior["hit_spans"]
    ]
    item_ids = {item_id for prior in prior_overlaps for item_id in prior["item_ids"]}
    longest_match = max((prior["longest_match"] for prior in prior_overlaps), default=0)
    for end, state, match_length in automaton.matches(words):
        longest_match = max(longest_match, match_length)
        for size, window_item_ids in automaton.windows(state, match_length):
            hits.append((end - size, end))
            item_ids |= window_item_ids
    spans = list(_iter_hit_spans(normalised, hits)) if hits else []
    return {
        "n_words": len(words),
        "n_hit": sum(span["n_words"] for span in spans),
        "longest_match": longest_match,
        "item_ids": sorted(item_ids - {None}),
        "hit_spans": spans,
    }


def _iter_hit_spans(normalised: bytes, hits: list[tuple[int, int]]) -> Iterator[dict]:
    """Merge word ranges and map them to byte offsets in the original text, which normalisation preserves."""
    offsets = np.flatnonzero(
        np.diff(np.frombuffer(normalised, np.uint8) != 32, prepend=False, append=False)
    )
    for start, end in zip(*merge_spans(*np.array(hits).T)):
        yield {
            "start": offsets[2 * start],
            "end": offsets[2 * end - 1],
            "first_word": start,
            "n_words": end - start,
        }
