"""Byte-level BPE encoding in overlapping chunks, and decoding.

A long text is split into overlapping chunks, and each chunk is pre-tokenised independently. A chunk may start
in the middle of a pre-token, so its first boundaries can be wrong. However, the split pattern has no lookbehind,
so a chunk's boundaries match those of the previous chunk from their first common boundary onwards. The chunks
are stitched at those boundaries into pieces that can be encoded independently.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
)

from skyledger.llm.arrays import (
    Batches,
    binary_column,
    flatten_binary_column,
    flatten_list_column,
    list_column,
    lengths_to_offsets,
)
from skyledger.llm.corpus import (
    sha256_digest,
    prepare_python_tasks,
    shuffle_partitions,
    text_or_empty,
)
from skyledger.llm.vocabulary import BYTE_RANKS_FILE, Vocabulary, pre_tokens

# Lookahead of the split pattern, in characters. Boundaries this close to a chunk edge may be chunking artefacts.
_REACH = 3

_TEXT_KEY = ["doc_id", "digest", "copies"]


def encode(
    docs: DataFrame,
    ranks_file: str = BYTE_RANKS_FILE,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row of ``docs``, without special tokens.

    The token ids don't depend on the chunk sizes. A text that fits in one chunk is encoded in its input partition,
    without a shuffle. A null or empty text yields an empty array. Rows with a null or duplicate ``doc_id`` each
    produce their own output row.
    """
    if not 2 * _REACH < overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must be over {2 * _REACH} and at most chunk_chars"
        )
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(ranks_file))
    num_partitions = shuffle_partitions(spark)
    is_long = (
        coalesce(octet_length(col("text").cast("string")), lit(0))
        > chunk_chars + overlap_chars
    )

    chunks = (
        docs.filter(is_long)
        .select(
            "doc_id",
            sha256_digest(text_or_empty()).alias("digest"),
            text_or_empty().alias("text"),
        )
        .transform(
            partial(
                _split_into_chunks, chunk_chars=chunk_chars, overlap_chars=overlap_chars
            )
        )
        .groupBy("doc_id", "digest", "start", "text")
        .agg(count("*").alias("copies"))
        .withColumn("boundaries", _overlap_boundaries(chunk_chars, overlap_chars))
    )
    encoded_pieces = (
        _stitch_chunks(chunks, chunk_chars)
        .repartition(num_partitions, "doc_id", "digest", "piece")
        .select(
            *_TEXT_KEY,
            struct("piece", _token_ids(vocabulary, col("text")).alias("ids")).alias(
                "part"
            ),
        )
    )
    encoded_long_docs = (
        encoded_pieces.groupBy(*_TEXT_KEY)
        .agg(flatten(sort_array(collect_list("part"))["ids"]).alias("token_ids"))
        .select("doc_id", "token_ids", explode(sequence(lit(1), "copies")))
        .select("doc_id", "token_ids")
    )
    encoded_short_docs = docs.filter(~is_long).select(
        "doc_id", _token_ids(vocabulary, text_or_empty()).alias("token_ids")
    )
    return encoded_short_docs.unionByName(encoded_long_docs)


def decode(encoded: DataFrame, ranks_file: str = BYTE_RANKS_FILE) -> DataFrame:
    """Add a ``decoded`` column containing the concatenated bytes of each row's ``token_ids``.

    The column is binary because a slice of a document's ids may end inside a multi-byte character. A null array
    decodes to empty bytes, and an out-of-vocabulary id raises an error.
    """
    prepare_python_tasks(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary.load(ranks_file)
    )

    @arrow_udf("binary")
    def concatenate_tokens(token_ids: pa.Array) -> pa.Array:
        ids, counts = flatten_list_column(token_ids)
        data, offsets = flatten_binary_column(vocabulary.value.spell(ids))
        return binary_column(data, offsets[lengths_to_offsets(counts)])

    return encoded.withColumn("decoded", concatenate_tokens("token_ids"))


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per overlapping chunk, with its ``text`` and its ``start`` offset in the document."""

    def chunk_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            chunks = [
                (row_index, start, text[start : start + chunk_chars + overlap_chars])
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), chunk_chars)
            ]
            row_indices, starts, chunk_texts = zip(*chunks)
            keys = batch.drop_columns("text").take(list(row_indices))
            yield keys.append_column("text", pa.array(chunk_texts)).append_column(
                "start", pa.array(starts, pa.int32())
            )

    return texts.mapInArrow(chunk_batches, texts.withColumn("start", lit(0)).schema)


def _overlap_boundaries(chunk_chars: int, overlap_chars: int) -> Column:
    """Return the pre-token boundaries in a chunk's ``head`` and ``tail`` overlaps, relative to each overlap's start.

    Boundaries after whitespace are excluded from ``head``, because how whitespace splits depends on what follows it.
    """

    @arrow_udf("head array<int>, tail array<int>")
    def find_boundaries(texts: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in texts.to_pylist():
            ends = np.cumsum(list(map(len, pre_tokens(text))))
            ends = ends[(ends >= _REACH) & (ends <= len(text) - _REACH)]
            heads.append(
                [
                    end
                    for end in ends[ends < overlap_chars]
                    if not text[end - 1].isspace()
                ]
            )
            tails.append(ends[ends >= chunk_chars] - chunk_chars)
        boundary_arrays = [
            pa.array(offsets, pa.list_(pa.int32()))
            for offsets in (heads, map(list, tails))
        ]
        return pa.StructArray.from_arrays(boundary_arrays, ["head", "tail"])

    return find_boundaries("text")


def _stitch_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Stitch chunks into numbered, non-overlapping pieces aligned to the document's pre-token boundaries.

    Adjacent chunks with no common boundary, because one pre-token spans their whole overlap, stay in one piece.
    """
    chunk_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    common_boundaries = array_intersect(
        lag("boundaries.tail").over(chunk_window), "boundaries.head"
    )
    start_offset = coalesce("seam", lit(0))
    end_offset = chunk_chars + coalesce(lead("seam").over(chunk_window), lit(0))
    trimmed_chunks = chunks.withColumn("seam", array_min(common_boundaries)).select(
        *_TEXT_KEY,
        count("seam").over(chunk_window).alias("piece"),
        struct(
            "start",
            substring("text", start_offset + 1, end_offset - start_offset).alias(
                "text"
            ),
        ).alias("part"),
    )
    text = array_join(sort_array(collect_list("part"))["text"], "")
    return trimmed_chunks.groupBy(*_TEXT_KEY, "piece").agg(text.alias("text"))


def _token_ids(vocabulary: Broadcast, text: Column) -> Column:
    @arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        ids = [vocabulary.value.encode(text) for text in texts.to_pylist()]
        return list_column(
            np.concatenate([np.empty(0, np.int32), *ids]),
            np.fromiter(map(len, ids), np.int64),
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate it for every reference to its output.
    return encode_pieces.asNondeterministic()(text)
