"""Train a causal self-attention model on a corpus, and score documents with it and with a unigram baseline.

Both models see the same sequence: a text's words, with A-Z lowercased, followed by an end-of-text token. Training
is one epoch of federated averaging, split into a few rounds. In each round, every task trains a local copy of the
model on its partition, and the copies are averaged, weighted by the number of windows each one processed.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from skyledger.llm.arrays import (
    Batches,
    Words,
    flatten_list_column,
    list_column,
    lengths_to_offsets,
    split_words,
)
from skyledger.llm.attention import (
    AttentionModel,
    ModelShape,
    RMSPropOptimiser,
    Windows,
    build_windows,
)
from skyledger.llm.corpus import prepare_python_tasks, settle, text_or_empty
from skyledger.llm.subwords import SubwordTokenizer
from skyledger.llm.vocabulary import BYTE_RANKS_FILE, Vocabulary
from skyledger.operators.joins import skew_aware_join, never_broadcast

LEARNING_RATES = (0.04, 0.02, 0.008)
LEXICON_BYTES = 8 << 20

# Minibatches start small, so that small partitions still get many updates, and grow to fit a core's cache.
_STEP_GROWTH, _STEP_WINDOWS = 8, 768
_ENTRY_BYTES = 12
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class UnigramBaseline:
    """Corpus totals for a unigram model with add-0.5 smoothing of every word, including the unknown word."""

    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    @property
    def log_total(self) -> float:
        return math.log10(
            self.tokens + 0.5 * (self.distinct_words + (self.documents > 0) + 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The counts of frequent words are in the ``lexicon``, and all others in ``rare_words``."""

    attention: AttentionModel
    speller: Broadcast
    lexicon: Broadcast
    rare_words: DataFrame
    baseline: UnigramBaseline


def train(
    docs: DataFrame,
    ranks_file: str = BYTE_RANKS_FILE,
    shape: ModelShape = ModelShape(),
    learning_rates: tuple[float, ...] = LEARNING_RATES,
    lexicon_bytes: int = LEXICON_BYTES,
) -> LanguageModel:
    """Train on every token of every ``text``, with one round per learning rate.

    ``lexicon_bytes`` limits the size of the broadcast lexicon and does not affect results. The weights depend on
    how ``docs`` is partitioned, but not on retries. A null text is treated as empty, and duplicate rows count each
    time. If ``docs`` is empty, all subwords are equally likely.
    """
    prepare_python_tasks(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    speller = broadcast(SubwordTokenizer(Vocabulary.load(ranks_file).ranks))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = settle(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # Fill the lexicon with whole log-frequency buckets, most frequent first, up to the size limit.
    bucket = floor(4 * log2("count"))
    entry_bytes = _ENTRY_BYTES + octet_length("word")
    bucket_stats = sorted(
        word_counts.groupBy(bucket)
        .agg(F.sum(entry_bytes), F.sum("count"), count("*"))
        .collect(),
        reverse=True,
    )
    bucket_ids, bucket_bytes, occurrences, distinct_counts = (
        np.array(bucket_stats, np.int64).reshape(-1, 4).T
    )
    is_frequent = bucket > int(
        bucket_ids[bucket_bytes.cumsum() > lexicon_bytes].max(initial=-1)
    )
    lexicon = broadcast(word_counts.filter(is_frequent).toArrow().combine_chunks())

    subword_counts = _count_subwords(word_counts, speller)
    subword_counts[speller.value.end_id] = n_docs = docs.count()
    # Subwords with a common prefix occur in similar contexts, so sharing softmax nodes costs little accuracy.
    model = AttentionModel(subword_counts, shape, speller.value.alphabetical_ids)
    for round_index, learning_rate in enumerate(learning_rates):
        round_texts = texts.filter(
            pmod(xxhash64("doc_id"), lit(len(learning_rates))) == round_index
        ).select("text")
        _train_round(model, round_texts, speller, learning_rate)
    baseline = UnigramBaseline(
        n_docs, int(occurrences.sum()), int(distinct_counts.sum())
    )
    return LanguageModel(
        model, speller, lexicon, word_counts.filter(~is_frequent), baseline
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and log10 probability under the model (``score``) and baseline (``base_score``).

    ``n_tokens`` counts the words plus the end-of-text token, ``n_known`` the tokens seen in training, and
    ``n_subwords`` the subwords the model predicted. A null or blank text has only the end-of-text token. Rows with
    a null or duplicate id are scored separately.
    """
    prepare_python_tasks(docs.sparkSession)
    attention = docs.sparkSession.sparkContext.broadcast(model.attention)
    speller, lexicon = model.speller, model.lexicon

    @arrow_udf(
        "n_words long, n_listed long, listed_sum double, rare array<string>, n_subwords long, score double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return _score_batch(texts, attention.value, speller.value, lexicon.value)

    scored = docs.select(
        "doc_id", score_texts.asNondeterministic()(text_or_empty()).alias("scores")
    )
    scored = settle(
        scored.select("doc_id", "scores.*", monotonically_increasing_id().alias("row"))
    )
    lexicon_misses = scored.select("row", explode("rare").alias("word"))
    rare_counts = skew_aware_join(
        lexicon_misses, never_broadcast(model.rare_words), ["word"]
    )
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 0.5)).alias("rare_sum")
    )

    baseline = model.baseline
    n_tokens = col("n_words") + 1
    n_known_words = col("n_listed") + col("n_rare")
    unknown_sum = (col("n_words") - n_known_words) * math.log10(0.5)
    log_counts = (
        col("listed_sum")
        + col("rare_sum")
        + unknown_sum
        + math.log10(baseline.documents + 0.5)
    )
    return (
        scored.join(never_broadcast(rare_totals), "row", "left")
        .fillna(0, ["n_rare", "rare_sum"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (n_known_words + int(baseline.documents > 0)).alias("n_known"),
            (log_counts - n_tokens * baseline.log_total).alias("base_score"),
            "score",
            "n_subwords",
        )
    )


def _windows(words: Words, speller: SubwordTokenizer, shape: ModelShape) -> Windows:
    """Tokenize each text into subword ids, append the end-of-text token, and build the model's context windows."""
    subword_ids = speller.spell(words.distinct)
    subword_ids = pa.concat_arrays(
        [subword_ids, pa.array([[speller.end_id]], subword_ids.type)]
    )
    word_codes = np.insert(
        words.codes, lengths_to_offsets(words.per_text)[1:], len(words.distinct)
    )
    tokens, lengths = flatten_list_column(subword_ids.take(word_codes))
    return build_windows(
        tokens,
        np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(words.per_text + 1)]),
        shape,
    )


def _count_subwords(word_counts: DataFrame, speller: Broadcast) -> np.ndarray:
    def count_subwords(batches: Batches) -> Batches:
        totals = np.zeros(speller.value.end_id + 1, np.int64)
        for batch in batches:
            ids, lengths = flatten_list_column(speller.value.spell(batch["word"]))
            np.add.at(totals, ids, np.repeat(batch["count"].to_numpy(), lengths))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    counts_by_id = (
        word_counts.mapInArrow(count_subwords, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        counts_by_id[0].to_numpy(), counts_by_id[1].to_numpy(), speller.value.end_id + 1
    )


def _count_words(batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        table = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return table.rename_columns({"count_sum": "count"}).to_batches()

    buffer: list[pa.Table] = []
    for batch in batches:
        words = split_words(batch["text"])
        buffer.append(
            pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _train_round(
    model: AttentionModel, texts: DataFrame, speller: Broadcast, learning_rate: float
) -> None:
    """Update the model in place with the weighted mean of the per-partition parameter deltas."""
    initial_model = texts.sparkSession.sparkContext.broadcast(model)
    train_partition = partial(
        _train_partition,
        start=initial_model,
        speller=speller,
        learning_rate=learning_rate,
    )
    deltas = texts.mapInArrow(
        train_partition, "parameter long, change float, windows long"
    )
    weighted_mean = F.sum(col("change").cast("double") * col("windows")) / F.sum(
        "windows"
    )
    mean_deltas = deltas.groupBy("parameter").agg(weighted_mean).toArrow()
    model.parameters[mean_deltas[0].to_numpy()] += mean_deltas[1].to_numpy()
    initial_model.destroy()


def _train_partition(
    batches: Batches, start: Broadcast, speller: Broadcast, learning_rate: float
) -> Batches:
    model = copy.deepcopy(start.value)
    rng = np.random.default_rng(0)
    n_windows = 0
    optimiser = RMSPropOptimiser(model.parameters, learning_rate)
    minibatch_size = 8 * _STEP_GROWTH
    for batch in filter(len, batches):
        inputs, targets, _ = _windows(
            split_words(batch["text"]), speller.value, model.shape
        )
        order = rng.permutation(len(inputs))
        while len(order):
            minibatch_size = min(minibatch_size + _STEP_GROWTH, _STEP_WINDOWS)
            minibatch, order = np.split(
                order,
                [minibatch_size if len(order) >= 2 * minibatch_size else len(order)],
            )
            optimiser.step(model.gradient(inputs[minibatch], targets[minibatch]))
        n_windows += len(inputs)
    if n_windows:
        delta = model.parameters - start.value.parameters
        columns = [np.arange(len(delta)), delta, np.full(len(delta), n_windows)]
        yield pa.record_batch(columns, ["parameter", "change", "windows"])


def _score_batch(
    texts: pa.Array, model: AttentionModel, speller: SubwordTokenizer, lexicon: pa.Table
) -> pa.Array:
    """Return each text's model score, its baseline sums over lexicon words, and its remaining words as ``rare``."""

    def sum_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None, dtype: type = np.int64
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)).astype(dtype)

    words = split_words(texts)
    inputs, targets, window_text_ids = _windows(words, speller, model.shape)
    window_scores = np.zeros(len(inputs))
    for offset in range(0, len(inputs), _STEP_WINDOWS):
        minibatch = slice(offset, offset + _STEP_WINDOWS)
        window_scores[minibatch] = model.log_probabilities(
            inputs[minibatch], targets[minibatch]
        ).sum(axis=1)

    word_codes = pc.index_in(lexicon["word"], words.distinct).fill_null(-1).to_numpy()
    counts = np.bincount(
        word_codes[word_codes >= 0],
        lexicon["count"].to_numpy()[word_codes >= 0],
        len(words.distinct),
    )
    log_counts = np.log10(counts + 0.5) * (counts > 0)
    word_text_ids = np.repeat(np.arange(len(texts)), words.per_text)
    is_rare = (counts == 0)[words.codes]
    n_rare = sum_by_text(word_text_ids[is_rare])
    fields = {
        "n_words": words.per_text,
        "n_listed": words.per_text - n_rare,
        "listed_sum": sum_by_text(word_text_ids, log_counts[words.codes], np.float64),
        "rare": list_column(words.distinct.take(words.codes[is_rare]), n_rare),
        "n_subwords": sum_by_text(
            window_text_ids, np.count_nonzero(targets >= 0, axis=1)
        ),
        "score": sum_by_text(window_text_ids, window_scores, np.float64) / math.log(10),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
