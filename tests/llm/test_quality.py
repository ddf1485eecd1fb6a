from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
    with_quality,
)
from skyledger.llm.reports import quality_verdicts
from tests.llm.support import (
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
    read_docs,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GERMAN_STOPWORDS = ("der", "die", "und", "von", "zu", "das")
ENGLISH_STOPWORDS = tuple(
    "the of and to a in is that it for was on with as be by are this at from or an not but".split()
)


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    docs = [("en", generate_text(n, 200)) for n in range(30)] + [
        (None, generate_text(n, 200, GERMAN_STOPWORDS)) for n in range(25)
    ]
    return fit_references(
        spark.createDataFrame(
            [*docs, ("xx", generate_text(0, 200))], "lang string, text string"
        )
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b#",
        "é🙂",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "<|>",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ] + make_edge_case_docs()
    assert to_multiset(
        with_quality(make_docs_df(spark, docs)).select(*BASE_COLUMNS)
    ) == to_multiset(expected_base_metrics(*doc) for doc in docs)


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([0.3, 0.7], [0.3, 0.7], 0),
        ([1.0, 0.0], [0.5, 0.5], 0.557923),
    ],
)
def test_jensen_shannon_distance(spark, first, second, distance):
    (actual,) = (
        spark.range(1).select(jensen_shannon_distance(lit(first), lit(second))).first()
    )
    assert actual == pytest.approx(distance, abs=1e-6)


@pytest.mark.parametrize("major_languages", [1, 8])
def test_accepts_clean_and_rejects_low_quality_documents(
    spark, references, monkeypatch, major_languages
):
    monkeypatch.setattr("skyledger.llm.quality._MAJOR_LANGUAGES", major_languages)
    clean_text = generate_text(99, 600)
    keyword_text = generate_text(
        99, 600, tuple(f"term{letter}" for letter in "abcdefgh")
    )
    cases = {
        "clean": ("en", clean_text, True),
        "no label": (None, generate_text(99, 600, GERMAN_STOPWORDS), True),
        "wrong label": (None, clean_text, True),
        "menu": ("en", clean_text.replace(" ", " | "), False),
        "shouting": ("en", clean_text.upper(), False),
        "keywords": ("en", keyword_text, False),
        "keywords in a rare language": ("xx", keyword_text, False),
        "keywords in an unseen language": ("yy", keyword_text, False),
        "clean in a rare language": ("xx", clean_text, True),
        "clean in an unseen language": ("yy", clean_text, True),
        "noise in an unknown language": ("xx", clean_text.replace(" ", "$$$ "), False),
        "short": ("en", generate_text(99, 49), False),
    }
    docs = [(name, lang, text) for name, (lang, text, _) in cases.items()]
    docs_df = spark.createDataFrame(docs, "name string, lang string, text string")
    results = {row.name: row for row in with_quality(docs_df, references).collect()}
    assert {name: row.kept for name, row in results.items()} == {
        name: case[2] for name, case in cases.items()
    }
    assert {name for name, row in results.items() if row.word_distance is None} == {
        "short"
    }


def generate_sparse_stopword_text(
    seed: int,
    n_words: int,
    interval: int,
    stopwords: tuple[str, ...] = ENGLISH_STOPWORDS,
) -> str:
    """Generate text of random seven-letter words, with one stopword every ``interval`` words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(n_words)
    )
    return " ".join(
        word if position % interval else rng.choice(stopwords)
        for position, word in enumerate(random_words, 1)
    )


def get_retained_names(spark, docs: list[tuple], references=None) -> set[str]:
    docs_df = spark.createDataFrame(docs, "name string, lang string, text string")
    return {row.name for row in filter_by_quality(docs_df, references).collect()}


@pytest.mark.parametrize("every", [5, 8])
def test_rejects_short_keyword_lists_and_retains_clean_text(spark, every):
    lengths = (50, 60, 150, 300, 2000)
    clean_docs = [
        (f"clean {seed} {n}", "en", generate_sparse_stopword_text(seed + n, n, every))
        for seed in range(8)
        for n in lengths
    ]
    keyword_docs = [
        (f"keywords {n}", "en", generate_sparse_stopword_text(n, n, n + 1))
        for n in lengths
    ]
    low_stopword_docs = [
        (
            f"keywords with stray common words {n}",
            "en",
            generate_sparse_stopword_text(n, n, 100),
        )
        for n in (150, 300)
    ]
    assert get_retained_names(spark, clean_docs + keyword_docs + low_stopword_docs) == {
        name for name, _, _ in clean_docs
    }


@pytest.mark.parametrize("largest", [10, 30])
def test_filter_applies_to_low_resource_languages(spark, largest):
    language_specs = {
        "en": (largest, ENGLISH_STOPWORDS),
        None: (6, GERMAN_STOPWORDS),
        "es": (1, ("el", "la", "que", "y", "los")),
    }
    clean_docs = [
        (
            f"clean {lang} {seed}",
            lang,
            generate_sparse_stopword_text(seed, 400, 5, stopwords),
        )
        for lang, (n_docs, stopwords) in language_specs.items()
        for seed in range(n_docs)
    ]
    keyword_docs = [
        (f"keywords {lang} {n}", lang, generate_sparse_stopword_text(n, n, n + 1))
        for lang in ("en", None, "xx")
        for n in (60, 600)
    ]
    uppercase_docs = [
        ("shouting", "yy", generate_sparse_stopword_text(0, 400, 5).upper())
    ]
    assert get_retained_names(spark, clean_docs + keyword_docs + uppercase_docs) == {
        name for name, _, _ in clean_docs
    }


def test_reference_without_stopwords_applies_only_to_its_own_language(spark):
    stopword_intervals = {"en": 5, "xx": 1000}
    clean_docs = [
        (f"{lang} {n}", lang, generate_sparse_stopword_text(n, 200, interval))
        for lang, interval in stopword_intervals.items()
        for n in range(20)
    ]
    assert get_retained_names(
        spark,
        [*clean_docs, ("keywords", "en", generate_sparse_stopword_text(0, 200, 1000))],
    ) == {name for name, _, _ in clean_docs}


def test_filter_preserves_columns_and_avoids_python_udfs(spark, references):
    docs_df = make_docs_df(spark, make_edge_case_docs()).withColumn("lang", lit("en"))
    filtered_df = filter_by_quality(docs_df, references)
    assert not re.search("Python|Arrow", get_physical_plan(filtered_df))
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.filter(col("text").contains(". "))
    )


def test_empty_input_returns_no_rows(spark):
    assert with_quality(make_docs_df(spark, [])).collect() == []


def test_report_agrees_with_held_out_labels(spark, sample_dir):
    report_rows = quality_verdicts(spark, sample_dir).collect()
    expected = [expected_base_metrics(*doc) for doc in read_docs(sample_dir)]
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in report_rows
    ) == to_multiset(expected)
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    for label in (0, 1):
        label_matches = [
            row.kept == label
            for row in report_rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert sum(label_matches) >= 0.95 * len(label_matches) > 0
