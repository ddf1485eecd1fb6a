"""Tests for the corpus pipeline. All documents, and the email address in one of them, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from skyledger.llm import bpe
from tests.llm.support import (
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

BENCHMARK_ITEM = generate_text(500, 20)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)]


def write_corpus(spark, folder, docs) -> str:
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "source": lit("test"),
        "n_chars": length("text").cast("long"),
    }
    make_docs_df(spark, docs).withColumns(metadata_cols).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_docs_df(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_all_stages_and_keeps_only_last_intermediate_result(
    spark, tmp_path, scratch_results
):
    dirty_docs = [
        (100, generate_text(100, 300).replace(" ", "### ")),
        (101, CLEAN_DOCS[3][1]),
        (102, CLEAN_DOCS[4][1] + " and a few more words"),
        (103, f"{generate_text(103, 100)} {BENCHMARK_ITEM}"),
        (104, f"{generate_text(104, 600)} {BENCHMARK_ITEM}"),
        (105, f"{generate_text(105, 300)} jo@example.org"),
    ]
    tokens = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, CLEAN_DOCS + dirty_docs + make_edge_case_docs()),
    )
    redacted_docs = [
        (104, f"{generate_text(104, 600)} "),
        (105, f"{generate_text(105, 300)} [EMAIL]"),
    ]
    retained_edge_cases = [
        (905, generate_text(905, 30_000)),
        (906, generate_text(906, 80)),
        (906, generate_text(907, 80)),
        (None, generate_text(908, 80)),
    ]
    assert to_multiset(
        bpe.decode(tokens).select("doc_id", col("decoded").cast("string"))
    ) == to_multiset(CLEAN_DOCS + redacted_docs + retained_edge_cases)
    assert scratch_results() == 1 and (tmp_path / "documents.parquet").is_dir()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_clean_rows_with_edge_case_input(
    spark, tmp_path, name
):
    docs_df = spark.read.parquet(
        f"{write_corpus(spark, tmp_path, CLEAN_DOCS + make_edge_case_docs())}/documents.parquet"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert result.dtypes == docs_df.dtypes
    assert (
        to_multiset(docs_df.filter("doc_id BETWEEN 0 AND 29"))
        <= to_multiset(result)
        <= to_multiset(docs_df)
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
