from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from skyledger.definitions import load_sql_definition
from skyledger.llm.automaton import WindowAutomaton
from skyledger.llm.decontamination import decontaminate, with_benchmark_overlap
from skyledger.llm.reports import benchmark_contamination
from skyledger.llm.screen import build_bloom_filter
from tests.llm.support import (
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=14)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_ngram_matches(words: list, items: list[tuple], ngram_size: int) -> set[tuple]:
    """Return (end, size, item ID) for every benchmark n-gram in ``words``, using brute-force search."""
    matches = set()
    for item_id, item_words in items:
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        ends = range(size, len(words) + 1) if size else ()
        matches |= {
            (end, size, item_id)
            for end in ends
            if tuple(words[end - size : end]) in ngrams
        }
    return matches


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORD_LISTS, max_size=5), WORD_LISTS, st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(items, words, width):
    automaton = WindowAutomaton(list(enumerate(items)), width)
    matches = {
        (end, size, item_id)
        for end, state, length in automaton.matches(words * 2)
        for size, item_ids in automaton.windows(state, length)
        for item_id in item_ids
    }
    assert matches == find_ngram_matches(words * 2, list(enumerate(items)), width)


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_overlap_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(2)
    long_item = generate_text(1, 2500)
    items = [
        (10, long_item),
        (9, generate_text(2, 30)),
        (9, generate_text(2, 30)),
        (11, "Short, ITEM"),
        (None, "nameless"),
        (12, None),
    ]
    passages = [
        " ".join(long_item.split()[start : start + rng.choice([12, 13, 40])])
        for start in range(1005, 1030)
    ]
    texts = [
        f"{generate_text(n + 50, 20 * n)} {passage.upper()};{items[n % 6][1]} {passage}"
        for n, passage in enumerate(passages)
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    item_words = [(item_id, split_words(text)) for item_id, text in items]

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        matches = find_ngram_matches(words := split_words(text), item_words, 13)
        num_matched = len(
            {
                position
                for end, size, _ in matches
                for position in range(end - size, end)
            }
        )
        item_ids = sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        return (
            doc_id,
            len(words),
            num_matched,
            item_ids,
            num_matched > 0 and 20 * num_matched >= len(words),
            "extra",
        )

    result = with_benchmark_overlap(
        make_docs_df(spark, docs),
        make_docs_df(spark, items, "item_id"),
        block_bytes=block_bytes,
    )
    actual = result.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "row"
    )
    assert to_multiset(actual) == to_multiset(expected_row(*doc) for doc in docs)


@pytest.mark.parametrize(
    ("screen_bytes", "most_suspects"), [(1 << 20, 2), (4000, 100), (0, 200)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, screen_bytes, most_suspects
):
    items = [
        split_words(generate_text(seed, num_words))
        for seed, num_words in enumerate([4, 12, 13, 2000], 1000)
    ]
    passages_df = spark.createDataFrame(
        [(" ".join(words),) for words in items], "passage string"
    ).repartition(3)
    bloom_filter = build_bloom_filter(passages_df, 13, screen_bytes)
    ngrams = [
        " ".join(words[start : start + 13])
        for words in items
        for start in range(max(1, len(words) - 12))
    ]
    assert bloom_filter.cells.nbytes <= max(screen_bytes, 8)
    assert bloom_filter.may_match(
        pa.array([*ngrams, *(f"before {ngram} after" for ngram in ngrams)])
    ).all()
    clean_texts = [
        " ".join(split_words(generate_text(seed, 100))) for seed in range(200)
    ]
    assert (
        bloom_filter.may_match(pa.array(["", " ", *clean_texts])).sum() <= most_suspects
    )


def test_corpus_is_scanned_twice_regardless_of_block_count(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(4)]
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = make_docs_df(spark, [*items, (9, generate_text(9, 50))]).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    result = with_benchmark_overlap(
        docs_df, make_docs_df(spark, items, "item_id"), block_bytes=150
    )
    assert to_multiset(result.select("doc_id", "item_ids")) == to_multiset(
        [(9, []), *((item_id, [str(item_id)]) for item_id, _ in items)]
    )
    assert read_count.value == 2 * 5


def test_drops_contaminated_docs_and_removes_long_spans_from_remaining_docs(spark):
    item = generate_text(3, 13)
    prefix = f"É {generate_text(4, 200)} ("
    suffix = f") {generate_text(5, 200)} tiny item"
    docs = [
        (1, prefix + item + suffix),
        (2, f"{item} {generate_text(6, 247)}"),
        (3, f"{item} {generate_text(6, 248)}"),
    ]
    docs_df = make_docs_df(spark, [*docs, (4, None), (5, "")]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    cleaned_df = decontaminate(
        docs_df, make_docs_df(spark, [(1, item), (2, "tiny item")], "item_id")
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    retained_docs = [(1, prefix + suffix), (3, f" {generate_text(6, 248)}"), (5, "")]
    expected = [
        (4, None, None),
        *((doc_id, text, len(text)) for doc_id, text in retained_docs),
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [(1, "some words")])
    items_df = make_docs_df(spark, [(1, "some words")], "item_id")
    assert to_multiset(decontaminate(docs_df, items_df.limit(0))) == to_multiset(
        docs_df
    )
    assert decontaminate(docs_df.limit(0), items_df).collect() == []


def test_report_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.execute(
            load_sql_definition("benchmark_contamination")
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_contamination(spark, sample_dir)) == to_multiset(
        expected
    )
