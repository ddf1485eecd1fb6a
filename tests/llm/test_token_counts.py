from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.reports import cached_token_counts
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.vocabulary import SENTENCEPIECE_FILE, read_tokenizer_file
from tests.llm.support import to_multiset, make_docs_df, make_edge_case_docs, read_docs


@pytest.fixture(scope="module")
def counted():
    encode = SentencePieceProcessor(
        model_proto=read_tokenizer_file(SENTENCEPIECE_FILE)
    ).encode
    return lambda docs: [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_only_distinct_cache_misses_are_tokenized_and_appended(
    spark, counted, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "skyledger.llm.token_counts.MAX_BROADCAST_ROWS", broadcast_limit
    )
    extended_docs = [*make_edge_case_docs(), (1, "<s> new </s>"), (2, "<s> new </s>")]
    for docs in (make_edge_case_docs(), extended_docs, extended_docs):
        assert to_multiset(
            count_tokens(make_docs_df(spark, docs), cache_dir=str(tmp_path))
        ) == to_multiset(counted(docs))
        assert pq.read_table(tmp_path).num_rows == len({text or "" for _, text in docs})


def test_cached_counts_are_not_shared_between_tokenizers(spark, counted, tmp_path):
    docs = [(1, "Übermäßig long <|endoftext|>"), (2, "ÜBERMÄßIG LONG <|endoftext|>")]
    count_tokens(
        make_docs_df(spark, docs), cache_dir=str(tmp_path), normalise=lower
    ).collect()
    counts_df = count_tokens(
        make_docs_df(spark, docs), "byte_bpe_50k.json", str(tmp_path), lower
    )
    expected = len(
        Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json")).encode(
            docs[0][1].lower()
        )
    )
    assert [row.n_tokens for row in counts_df.collect()] == [expected] * 2
    assert (
        len(set(pq.read_table(tmp_path)["n_tokens"].to_pylist()))
        == pq.read_table(tmp_path).num_rows
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_docs_df(spark, [])).collect() == []


def test_report_flags_documents_over_token_limit(spark, counted, sample_dir):
    expected = [(*row, row[-1] > 4096) for row in counted(read_docs(sample_dir))]
    assert to_multiset(cached_token_counts(spark, sample_dir)) == to_multiset(expected)
