from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import lm_scoring
from skyledger.llm.attention import (
    NO_TOKEN,
    AttentionModel,
    ModelShape,
    RMSPropOptimiser,
    build_windows,
)
from skyledger.llm.reports import language_model_scores
from skyledger.llm.subwords import SubwordTokenizer
from skyledger.llm.vocabulary import Vocabulary
from tests.llm.support import (
    Doc,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
)
from tests.support import assert_same_rows

MODEL_SHAPE = ModelShape(width=8, context=5, stride=3, branching=3, embeddings=16)


@pytest.fixture
def model() -> AttentionModel:
    """Return a model with a 20-token vocabulary and random double-precision parameters."""
    model = AttentionModel(np.arange(20), MODEL_SHAPE)
    model.parameters = np.random.default_rng(1).normal(0, 0.4, len(model.parameters))
    return model


def score_tokens(model: AttentionModel, *sequences: list[int]) -> np.ndarray:
    inputs, targets, _ = build_windows(
        np.concatenate(sequences), np.array(list(map(len, sequences))), model.shape
    )
    return model.log_probabilities(inputs, targets)[targets != NO_TOKEN]


def expected_baseline_rows(train_docs: list[Doc], docs: list[Doc]) -> list[dict]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokenize(text)
            ),
        }
        for doc_id, text in docs
    ]


def test_subword_tokenizer_uses_greedy_longest_match():
    ranks = Vocabulary.load().ranks
    words = [
        *generate_text(1, 300).split(),
        "internationalisation",
        "漢字🙂",
        "a\0\0",
        "\x7f",
    ]

    def encode_longest_match(remaining: bytes) -> list[int]:
        size = max(size for size in range(1, 9) if remaining[:size] in ranks)
        return [
            ranks[remaining[:size]],
            *(encode_longest_match(remaining[size:]) if remaining[size:] else []),
        ]

    assert SubwordTokenizer(ranks).spell(pa.array(words)).to_pylist() == [
        encode_longest_match(f" {word}".encode()) for word in words
    ]


def test_long_words_round_trip_without_truncation():
    vocabulary = Vocabulary.load()
    words = ["x" * 1024, "é漢" * 900, "end"]
    encoded_words = (
        SubwordTokenizer(vocabulary.ranks).spell(pa.array(words)).to_pylist()
    )
    assert [
        b"".join(vocabulary.spell(ids).to_pylist()).decode() for ids in encoded_words
    ] == [f" {word}" for word in words]


def test_windows_overlap_and_score_every_token_once():
    inputs, targets, sequence_indices = build_windows(
        np.arange(8), np.array([7, 1]), MODEL_SHAPE
    )
    assert targets[targets != NO_TOKEN].tolist() == list(
        range(8)
    ) and sequence_indices.tolist() == [0, 0, 0, 1]
    assert inputs.tolist() == [
        [-1, -1, -1, 0, 1],
        [0, 1, 2, 3, 4],
        [3, 4, 5, 6, -1],
        [-1, -1, -1, 7, -1],
    ]


def test_probabilities_sum_to_one_and_attention_is_causal(model):
    continuations = np.array(
        [score_tokens(model, [3, 9, 4, 1, token, token]) for token in range(20)]
    )
    assert np.exp(continuations[:, 4]).sum() == pytest.approx(1)
    np.testing.assert_allclose(continuations[:, :4], continuations[[0] * 20, :4])
    np.testing.assert_allclose(
        score_tokens(model, [5, 6], [3, 9, 4, 1])[2:], continuations[0, :4]
    )


def test_untrained_model_is_invariant_to_softmax_tree_order():
    counts = np.random.default_rng(5).integers(0, 50, 20) ** 2
    model = AttentionModel(
        counts, MODEL_SHAPE, np.random.default_rng(6).permutation(20)
    )
    np.testing.assert_allclose(
        np.exp(score_tokens(model, list(range(20)))),
        (counts + 0.5) / sum(counts + 0.5),
        1e-3,
    )


def test_gradient_matches_finite_differences(model):
    inputs, targets, _ = build_windows(
        np.random.default_rng(2).integers(0, 20, 30), np.array([17, 13]), MODEL_SHAPE
    )
    gradient = model.gradient(inputs, targets)
    initial_params = model.parameters
    numerical_gradient = []
    for step in np.eye(len(initial_params)) * 1e-3:
        scores = []
        for model.parameters in (initial_params - step, initial_params + step):
            scores.append(model.log_probabilities(inputs, targets).sum())
        numerical_gradient.append((scores[0] - scores[1]) / 2e-3)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-3)


@pytest.mark.parametrize(
    "sizes", [{"head_width": 18}, {"head_width": 3}, {"width": 7}, {"stride": 17}]
)
def test_rejects_invalid_model_shapes(sizes):
    with pytest.raises(ValueError):
        ModelShape(**sizes)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(3)
    model = AttentionModel(np.ones(9), MODEL_SHAPE)
    optimiser = RMSPropOptimiser(model.parameters, 0.02)
    for _ in range(300):
        sequences = np.tile(rng.integers(0, 9, (32, 3)), 2)
        optimiser.step(
            model.gradient(
                *build_windows(sequences.ravel(), np.full(32, 6), MODEL_SHAPE)[:2]
            )
        )
    assert np.exp(score_tokens(model, [1, 7, 4, 1, 7, 4])[3:]).min() > 0.5


@pytest.mark.parametrize("lexicon_bytes", [0, 2000, 1 << 24])
def test_baseline_is_exact_regardless_of_broadcast_lexicon_size(spark, lexicon_bytes):
    train_docs = make_edge_case_docs(3000)
    docs = [*make_edge_case_docs(), (1, generate_text(1, 50))]
    scores = lm_scoring.score(
        make_docs_df(spark, docs),
        lm_scoring.train(make_docs_df(spark, train_docs), lexicon_bytes=lexicon_bytes),
    )
    assert_same_rows(
        scores.drop("score", "n_subwords"),
        expected_baseline_rows(train_docs, docs),
        tolerance=1e-6,
    )
    assert all(-20 * row.n_subwords < row.score < 0 for row in scores.collect())


def test_held_out_text_in_training_word_order_scores_higher_than_shuffled(spark):
    rng = random.Random(4)
    cycle = "red cats often chase small mice near old barns".split() * 20
    model = lm_scoring.train(
        make_docs_df(
            spark, [(n, " ".join(cycle[rng.randrange(9) :])) for n in range(12_000)]
        )
    )
    held_out = [(1, " ".join(cycle[2:92])), (2, " ".join(rng.sample(cycle[2:92], 90)))]
    ordered, shuffled = (
        lm_scoring.score(make_docs_df(spark, held_out), model).sort("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_empty_tables(spark):
    model = lm_scoring.train(make_docs_df(spark, []))
    assert lm_scoring.score(make_docs_df(spark, []), model).collect() == []
    (row,) = lm_scoring.score(make_docs_df(spark, [(1, "the")]), model).collect()
    assert (row.n_known, row.base_score) == (0, 0) and row.score == pytest.approx(
        -2 * math.log10(50_257), abs=1e-3
    )


def test_report_excludes_held_out_docs_from_training(spark, sample_dir):
    docs = read_docs(sample_dir)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    num_train_tokens = sum(
        row["n_tokens"] for row in expected_baseline_rows([], train_docs)
    )
    train_ids = {doc_id for doc_id, _ in train_docs}
    baseline_rows = expected_baseline_rows(train_docs, docs)
    expected = [
        row
        | {"held_out": row["doc_id"] not in train_ids, "train_tokens": num_train_tokens}
        for row in baseline_rows
    ]
    assert_same_rows(
        language_model_scores(spark, sample_dir).drop("score", "n_subwords"),
        expected,
        tolerance=1e-7,
    )
