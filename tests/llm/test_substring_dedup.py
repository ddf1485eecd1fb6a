from __future__ import annotations

import hashlib
import random
import re

import pytest

from skyledger.llm.reports import repeated_substrings
from skyledger.llm.substring_dedup import deduplicate_substrings
from tests.llm.support import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
)


def brute_force_dedup(docs: list[Doc], window: int) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    seen = set()
    results = {}
    for doc_id, data in sorted(
        set(rows),
        key=lambda row: (row[0] is None, row[0], hashlib.sha256(row[1]).digest()),
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, data] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("window", "queue_tuples"), [(8, 1 << 19), (30, 4096), (100, 1 << 19)]
)
def test_deduplication_matches_brute_force(spark, window, queue_tuples):
    rng = random.Random(window)
    source = generate_text(1, 400)

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        shared = source[start : start + rng.choice([window - 1, window, 3 * window])]
        periodic = rng.choice(["ab", "é", "0 1 "]) * rng.randrange(90)
        return rng.choice([shared, shared, generate_text(rng.random(), 8), periodic])

    docs = [
        (1000 - n, "".join(generate_fragment() for _ in range(rng.randrange(6))))
        for n in range(80)
    ] + make_edge_case_docs()
    result_df = deduplicate_substrings(
        make_docs_df(spark, docs), window, queue_tuples=queue_tuples
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(docs, window))


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(2, 60).replace("ä", "a")[:150]
    docs = [(1, text[:75]), (2, text[75:]), (3, text), (4, text[:99]), (5, text[:100])]
    removed_bytes = {
        row.doc_id: row.n_bytes - len(row.kept)
        for row in deduplicate_substrings(make_docs_df(spark, docs)).collect()
    }
    assert removed_bytes == {1: 0, 2: 0, 3: 0, 4: 0, 5: 100}


def test_deduplicates_passage_shared_by_all_documents_across_shards(spark):
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {generate_text(-1, 17)} {generate_text(doc_id + 500, 20)}",
        )
        for doc_id in range(300)
    ]
    assert to_multiset(
        deduplicate_substrings(make_docs_df(spark, docs), shard_bytes=10_000)
    ) == to_multiset(brute_force_dedup(docs, 100))


def test_deduplicates_text_spanning_multiple_anchor_chunks(spark):
    text = generate_text(3, 200_000)
    docs = [(1, text), (2, text[990_000:1_060_000])]
    assert to_multiset(
        deduplicate_substrings(make_docs_df(spark, docs))
    ) == to_multiset(brute_force_dedup(docs, 100))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_docs_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(
            read_docs(sample_dir), 100
        )
    ]
    assert to_multiset(repeated_substrings(spark, sample_dir)) == to_multiset(expected)
