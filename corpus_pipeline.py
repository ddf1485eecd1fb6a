"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, decontamination, PII redaction and BPE.

Each stage is materialized as Parquet in shared scratch space and read by the next stage. Its input and intermediate
results are then deleted from scratch space, so at most two stages are stored at a time. Every stage except the last
preserves the columns of ``documents``, including extra ones, and keeps ``n_chars`` in sync with the text. Null or
empty texts are dropped by the first stage and passed through by the others. The second stage also deduplicates
repeated rows. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from skyledger.llm import bpe
from skyledger.llm.corpus import read_corpus_table, settle
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.pii import redact
from skyledger.llm.quality import filter_by_quality
from skyledger.session import ScratchScope, build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or do not resemble prose in their language."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity on five-word shingles and keep the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table and remove matching passages from the rest."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, phone numbers and account numbers with placeholders."""
    return redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the SHA-256 digest of the decoded bytes."""
    return bpe.decode(bpe.encode(docs)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchScope(keep_latest=True) as scratch:
        for _, stage in STAGES:
            docs = settle(stage(spark, docs, sf_dir))
            scratch.release_earlier()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    arguments = parser.parse_args()
    with ScratchScope():
        run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
            arguments.output_dir
        )
