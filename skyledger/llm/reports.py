"""Per-operator reports over a directory of corpus tables, with counts and digests for comparing runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm import bpe, chat, lm_scoring, warc
from skyledger.llm.arrays import (
    Batches,
    flatten_list_column,
    lengths_to_offsets,
    iter_rows,
)
from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.decontamination import with_benchmark_overlap
from skyledger.llm.expressions import total
from skyledger.llm.jaccard_join import find_jaccard_components
from skyledger.llm.pii import with_personal_data
from skyledger.llm.quality import with_quality
from skyledger.llm.substring_dedup import deduplicate_substrings
from skyledger.llm.token_counts import count_tokens
from skyledger.session import new_work_dir

CONTEXT_TOKENS = 4096

# PII types that are detected by pattern alone. Each gets its own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting digests of its token ids (little-endian uint32) and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        ids, counts = flatten_list_column(token_ids)
        ids_per_doc = np.split(ids.astype("<u4"), lengths_to_offsets(counts)[1:])[:-1]
        return pa.array(
            [hashlib.sha256(doc_tokens).hexdigest() for doc_tokens in ids_per_doc],
            pa.string(),
        )

    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, with a digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlap(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), cache_dir=cache_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 100-byte substring deduplication removes per document, with a digest of the remaining text."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total(col("removed"), lambda span: span["end"] - span["start"]).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with models trained on an 80% split, flagging the other 20% as ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = lm_scoring.train(documents.where(~held_out))
    return lm_scoring.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), 4, Fraction(85, 100)
    )


def chat_round_trip(turns: DataFrame, part_bytes: int = chat.PART_BYTES) -> DataFrame:
    """Format conversations and decode them from their tokens, reporting digests of the turns and the loss text.

    Hashing is order-dependent, so all parts of an oversized conversation are streamed through a single task.
    """
    parts = chat.decode_conversations(
        chat.format_conversations(turns, part_bytes=part_bytes)
    ).select(
        col("conv_id").cast("long"),
        "whole",
        "part",
        "turns",
        "loss_text",
        length("formatted").alias("chars"),
    )
    sorted_parts = (
        parts.where(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    return (
        parts.where("whole")
        .mapInArrow(_digest_chats, schema)
        .union(sorted_parts.mapInArrow(_digest_chats, schema))
    )


def _digest_chats(batches: Batches) -> Batches:
    def digest_chat(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            n_turns += len(part["turns"])
            loss_chars += len(part["loss_text"])
            formatted_chars += part["chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    digests = (
        digest_chat(conv_id, parts)
        for conv_id, parts in groupby(iter_rows(batches), lambda row: row["conv_id"])
    )
    while chunk := list(islice(digests, 4096)):
        yield pa.record_batch(list(zip(*chunk)), schema=_CHAT_DIGEST_SCHEMA)


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, in a scratch directory by default, and return the records read back."""
    archive_dir = archive_dir or new_work_dir(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest for ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and pass/fail flag, using references fitted on all documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_quality(documents.select("doc_id", "text", "lang")).drop("text", "lang")
