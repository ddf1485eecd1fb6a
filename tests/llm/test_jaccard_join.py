from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from skyledger.llm import shingles
from skyledger.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from skyledger.llm.reports import near_duplicate_classes
from tests.llm.support import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
)


def brute_force_jaccard_groups(
    docs: list[Doc], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text in docs:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                " ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(docs)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and set_b
            and 0.4 < len(set_a) / len(set_b) < 2.5
            and (intersection_size := len(set_a & set_b))
        ):
            if intersection_size >= threshold * (
                len(set_a) + len(set_b) - intersection_size
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids_by_label = {
        label: [
            doc_id
            for (doc_id, _), doc_label in zip(docs, labels)
            if doc_label == label and doc_id is not None
        ]
        for label in labels
    }
    return [
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None))
        for (doc_id, _), shingle_set, label in zip(docs, shingle_sets, labels)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "similarity"), [(4, Fraction(85, 100)), (1, Fraction(1, 2))]
)
def test_components_match_brute_force(spark, size, similarity):
    rng = random.Random(size)
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 3, 9, 30, 60, 60, 150])
    ]
    for _ in range(200):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2, 4]))
        )
    docs = [
        *zip(rng.sample(range(900), len(texts)), texts),
        (-5, "A\tB"),
        (-4, " a b\n"),
        (-3, "Ä b"),
        *make_edge_case_docs(),
    ]
    result = find_jaccard_components(
        make_docs_df(spark, docs), size, similarity, block_bytes=20_000
    )
    assert to_multiset(result) == to_multiset(
        brute_force_jaccard_groups(docs, size, similarity)
    )


def test_finds_sparse_matches_among_many_pairs_below_threshold(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(30)]
    docs = [(doc_id, " ".join(rng.sample(vocabulary, 15))) for doc_id in range(300)]
    expected = brute_force_jaccard_groups(docs, 1, Fraction(2, 3))
    assert 150 < len({component for *_, component in expected}) < 290
    assert to_multiset(
        find_jaccard_components(make_docs_df(spark, docs), 1, Fraction(2, 3))
    ) == to_multiset(expected)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = [f"w{i}" for i in range(104)]
    docs = [
        (3, " ".join(words)),
        (2, " ".join(words[:84])),
        (1, " ".join(words[21:])),
        *make_edge_case_docs(),
    ]
    docs_df = make_docs_df(spark, docs)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        set(docs) - {docs[0], (None, generate_text(906, 80))}
    )


def test_identical_rows_are_deduplicated_before_block_profiling(spark, monkeypatch):
    text = generate_text(1, 200)
    original_profiles_by_block = shingles._profiles_by_block
    input_counts = []

    def spy_profiles_by_block(texts, *args):
        input_counts.append(texts.count())
        return original_profiles_by_block(texts, *args)

    monkeypatch.setattr(shingles, "_profiles_by_block", spy_profiles_by_block)
    docs = [(None, text), (7, text)] * 100 + [
        (3, f"{text} more"),
        (7, generate_text(2, 50)),
        (8, None),
        (8, None),
    ]
    assert to_multiset(
        find_jaccard_components(make_docs_df(spark, docs), block_bytes=20_000)
    ) == to_multiset(brute_force_jaccard_groups(docs, 5, Fraction(4, 5)))
    assert input_counts == [len(set(docs))]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_texts_produce_no_matches(spark, docs):
    assert to_multiset(
        find_jaccard_components(make_docs_df(spark, docs))
    ) == to_multiset((doc_id, 0, doc_id) for doc_id, _ in docs)


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_jaccard_groups(read_docs(sample_dir), 4, Fraction(85, 100))
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == to_multiset(
        expected
    )
