"""Filter out non-prose documents using only Spark SQL expressions, without shuffling document text.

In addition to fixed length and repetition thresholds, each document's character-class and common-word
distributions are compared with a language reference by Jensen-Shannon distance. The character check catches
menus, symbol noise and all-caps text, and the word check catches keyword lists.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    octet_length,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import settle, text_or_empty, with_struct_fields
from skyledger.llm.expressions import indices, let, total
from skyledger.operators.joins import skew_aware_join, broadcast_if_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Lowercase and caseless letters, whitespace, uppercase letters, and sentence punctuation plus digits.
# All other characters fall into an implicit fifth class.
_CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r"\p{Lu}\p{Lt}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。，、\p{N}""",
)

# Number of top languages that every document is also compared with, in case its language is mislabelled.
_MAJOR_LANGUAGES = 8

# The divergence of a single pooled share is noisier than a sum over many bins, so it gets a four-bin noise allowance.
_POOLED_BINS = 4


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Distribution checks are skipped below ``least_chars`` characters or ``least_words`` words. Otherwise, the
    distance thresholds are relaxed by ``noise_allowance`` times the divergence expected from sampling noise.

    A reference's ``reach`` is its distance from a text with no common words, so the word distance threshold is
    capped at ``max_share_of_reach`` of that value. By default such a text fails once five or six common words are
    expected in it: at 50 words if they make up a tenth of the language, and at greater lengths if they are rarer.
    """

    least_words: int = 50
    max_repeat_percent: int = 50
    least_chars: int = 200
    max_character_distance: float = 0.17
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0
    max_share_of_reach: float = 2 / 3


@dataclass(frozen=True)
class _References:
    """A row's language and the candidate references to compare it with."""

    lang: Column
    candidates: Column
    is_common: Callable[[Column], Column]


def fit_references(
    docs: DataFrame,
    n_common_words: int = 24,
    max_word_chars: int = 6,
    min_docs: int = 20,
    least_chars: int = 200,
) -> DataFrame:
    """Fit a reference for each ``lang``, including null, that has a text of at least ``least_chars`` characters.

    ``characters`` holds the median share of each character class, which is robust to low-quality documents.
    ``words`` are the language's most frequent short words (case-sensitive), and ``word_shares`` their relative
    frequencies. These sum to ``common_share``, and ``reach`` is the distance to a text with none of those words.

    A small sample could be entirely low quality. A language with fewer than ``min_docs`` documents, unless it is
    the largest, therefore gets a proportional ``weight`` below 1 and is shrunk towards the nearest major language
    by ``1 - weight``.
    """
    texts = docs.select(_language(docs).alias("lang"), text_or_empty().alias("text"))
    texts = texts.filter(length("text") >= least_chars)
    fitted = _median_shares(texts).join(
        _common_words(texts, n_common_words, max_word_chars), "lang", "left"
    )
    fitted = fitted.withColumns(
        {name: coalesce(name, array()) for name in ("words", "word_shares")}
    )
    shrunk = _apply_shrinkage(
        settle(fitted.withColumn("common_share", _sum_shares(col("word_shares")))),
        min_docs,
    )
    return settle(
        shrunk.withColumn("reach", _pooled_distance(lit(0.0), col("common_share")))
    )


def with_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics for each row's ``text`` and the pass/fail flag ``kept``.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by a
      repeated trigram); ``base_failed`` is true if the text is too short or too repetitive;
    - ``character_distance`` and ``word_distance``, from 0 to 1, to the nearest reference among the row's own
      ``lang`` and the major languages.

    ``references`` come from ``fit_references`` and are fitted on ``docs`` by default. If the text is too short or
    no reference applies, the distance is null and does not reject the row. A ``lang`` without a reference is
    checked against the major languages. A null text has no words and fails. A null or missing ``lang`` is treated
    as a separate language. Duplicate rows get identical results.
    """
    return with_struct_fields(
        _evaluate_documents(docs, references, rules), col("quality"), packed_in="row"
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, with only the input columns."""
    return (
        _evaluate_documents(docs, references, rules)
        .filter(col("quality.kept"))
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(greatest(total(terms, lambda term: term / 2, "double"), lit(0.0)))


def _sum_shares(shares: Column) -> Column:
    return total(shares, lambda share: share, "double")


def _append_remainder(shares: Column, total_share: Column) -> Column:
    return array_append(shares, greatest(1 - total_share, lit(0.0)))


def _pooled_distance(p: Column, q: Column) -> Column:
    """Compute the Jensen-Shannon distance between the two-bin distributions ``[p, 1 - p]`` and ``[q, 1 - q]``."""
    return jensen_shannon_distance(
        _append_remainder(array(p), p), _append_remainder(array(q), q)
    )


def _language(docs: DataFrame) -> Column:
    return (
        coalesce(col("lang").cast("string"), lit(""))
        if "lang" in docs.columns
        else lit("")
    )


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. Splitting on a single character is much cheaper than matching words by regex."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _character_shares(text: Column) -> Column:
    """Compute the share of each character class in a non-empty text.

    Each class is counted by removing it from the remaining text. The most common characters, a-z and spaces, are
    removed first, in long runs.
    """

    def count_classes(remaining: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"[{classes[0]}]+", ""),
            lambda rest: concat(
                array(length(remaining) - length(rest)),
                count_classes(rest, classes[1:]),
            ),
        )

    def compute_shares(stats: Column) -> Column:
        ascii_counts = array(
            stats["size"] - stats["spaces"] - length(stats["rest"]), stats["spaces"]
        )
        counts = count_classes(stats["rest"], _CHARACTER_CLASSES)
        return zip_with(
            counts,
            ascii_counts,
            lambda n, n_ascii: (n + coalesce(n_ascii, lit(0))) / stats["size"],
        )

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    rest = regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    return let(
        struct(
            length(text).alias("size"), n_spaces.alias("spaces"), rest.alias("rest")
        ),
        compute_shares,
    )


def _median_shares(texts: DataFrame) -> DataFrame:
    """Compute median character-class shares per language, exact to 0.1%, from counts pre-aggregated map-side."""
    shares = texts.select(
        "lang", posexplode(let(col("text"), _character_shares)).alias("class", "share")
    )
    counts = shares.groupBy(
        "lang", "class", (rint(col("share") * 1000) / 1000).alias("share")
    ).count()
    medians = counts.groupBy("lang", "class").agg(
        percentile("share", 0.5, col("count")).alias("share"),
        F.sum("count").alias("n_docs"),
    )
    shares_by_class = sort_array(collect_list(struct("class", "share")))["share"]
    languages = medians.groupBy("lang").agg(
        F.max("n_docs").alias("n_docs"),
        shares_by_class.alias("shares"),
        F.sum("share").alias("whole"),
    )
    characters = transform("shares", lambda share: share / col("whole"))
    return languages.filter(col("whole") > 0).select(
        "lang", "n_docs", characters.alias("characters")
    )


def _common_words(
    texts: DataFrame, n_common_words: int, max_word_chars: int
) -> DataFrame:
    """Find the most frequent short words per language.

    Spark applies the rank limit within each task first, so no task receives a language's entire vocabulary.
    """
    short_word = when(length("word") <= max_word_chars, col("word")).alias("word")
    words = texts.select("lang", explode(let(col("text"), _split_words)).alias("word"))
    counts = settle(words.groupBy("lang", short_word).count())
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    alphabetic = counts.filter(
        col("word").rlike(r"\A[\p{L}\p{M}]+\z") & (col("count") > 1)
    )
    ranked = alphabetic.withColumn("rank", rank).filter(col("rank") <= n_common_words)
    top = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("whole"))
    shares = transform("top.count", lambda count: count / col("whole"))
    return top.join(totals, "lang").select(
        "lang", col("top.word").alias("words"), shares.alias("word_shares")
    )


def _select_major_languages(references: DataFrame) -> DataFrame:
    return (
        references.filter(col("weight") == 1)
        .orderBy(desc("n_docs"), "lang")
        .limit(_MAJOR_LANGUAGES)
    )


def _apply_shrinkage(fitted: DataFrame, min_docs: int) -> DataFrame:
    """Blend each language's ``characters`` and ``common_share`` with the nearest major language's, by ``weight``.

    The nearest language has the largest common-word overlap, with ties broken by character distance. Languages
    differ far more in which words are common than in their frequencies, so the word list is only inherited by a
    language that has none.
    """

    def distance_key(other: Column) -> Column:
        overlap = size(array_intersect("words", other["words"]))
        return struct(
            -overlap,
            jensen_shannon_distance(col("characters"), other["characters"]),
            other.alias("reference"),
        )

    def blend(observed: Column, prior: Column) -> Column:
        return col("weight") * observed + (1 - col("weight")) * prior

    full_weight_docs = max(
        min(min_docs, fitted.agg(F.max("n_docs")).first()[0] or 0), 1
    )
    weighted = fitted.withColumn(
        "weight", least(col("n_docs") / full_weight_docs, lit(1.0))
    )
    major_refs = _select_major_languages(weighted).agg(
        collect_list(struct(*fitted.columns)).alias("major")
    )
    nearest = array_min(transform("major", distance_key))["reference"]
    with_nearest = weighted.crossJoin(broadcast(major_refs)).withColumn(
        "nearest", nearest
    )
    word_source = when(size("words") > 0, struct(*fitted.columns)).otherwise(
        col("nearest")
    )
    common_share = blend(col("common_share"), col("nearest.common_share"))
    scale = try_divide(common_share, word_source["common_share"])
    return with_nearest.select(
        "lang",
        "n_docs",
        "weight",
        zip_with("characters", "nearest.characters", blend).alias("characters"),
        word_source["words"].alias("words"),
        transform(word_source["word_shares"], lambda share: share * scale).alias(
            "word_shares"
        ),
        common_share.alias("common_share"),
    )


def _evaluate_documents(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its metrics in a ``quality`` struct."""
    if references is None:
        references = fit_references(docs, least_chars=rules.least_chars)
    fields = (
        "lang",
        "n_docs",
        "characters",
        "words",
        "word_shares",
        "common_share",
        "reach",
    )
    major_refs = _select_major_languages(references).collect()
    major_literals = [
        struct(*(lit(reference[name]).alias(name) for name in fields))
        for reference in major_refs
    ]
    major_words = sorted(
        {word for reference in major_refs for word in reference["words"]}
    )
    is_minor = ~col("lang").isin([reference["lang"] for reference in major_refs])
    minor_lookup = references.select(
        "lang", when(is_minor, struct(*fields)).alias("minor")
    )
    rows = docs.select(struct("*").alias("row"), _language(docs).alias("lang"))
    rows = skew_aware_join(
        rows, broadcast_if_small(minor_lookup, references.count()), ["lang"], "left"
    )
    row_refs = _References(
        lang=col("lang"),
        candidates=array_compact(array("minor", *major_literals)),
        is_common=lambda word: word.isin(major_words)
        | array_contains("minor.words", word),
    )
    quality = let(
        text_or_empty("row.text"), lambda text: _quality_struct(text, row_refs, rules)
    )
    return rows.select("row", quality.alias("quality"))


def _quality_struct(
    text: Column, references: _References, rules: QualityRules
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        base = metrics["base"]
        char_check = metrics["characters"]
        word_check = metrics["words"]
        is_repetitive = (
            100 * base["n_repeat_words"] > rules.max_repeat_percent * base["n_words"]
        )
        base_failed = (base["n_words"] < rules.least_words) | is_repetitive
        is_divergent = coalesce(
            char_check["too_far"] | word_check["too_far"], lit(False)
        )
        return (
            base.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & ~is_divergent)
            .withField("character_distance", char_check["distance"])
            .withField("word_distance", word_check["distance"])
        )

    def compute_metrics(words: Column) -> Column:
        long_enough = length(text) >= max(rules.least_chars, 1)
        return struct(
            _base_measures(text, words).alias("base"),
            when(
                long_enough,
                _check_character_distribution(text, references.candidates, rules),
            ).alias("characters"),
            _check_word_distribution(words, references, rules).alias("words"),
        )

    return let(let(_split_words(text), compute_metrics), apply_rules)


def _base_measures(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicates adjacent. Trigrams are first sorted as longs, with a hash in the high bits and the
    position in the low bits. The few with matching hashes are then sorted by text to rule out collisions.
    """
    position_mask = (1 << 31) - 1

    def find_duplicates(
        items: Column, is_equal: Callable[[Column, Column], Column]
    ) -> Column:
        pair_starts = F.filter(
            indices(size(items) - 1), lambda i: is_equal(items[i], items[i + 1])
        )
        return flatten(transform(pair_starts, lambda i: array(items[i], items[i + 1])))

    def encode_trigram(i: Column) -> Column:
        return shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 31).bitwiseOR(
            i
        )

    def decode_trigram(code: Column) -> Column:
        i = code.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("text"),
            i.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            indices(size(starts)),
            lambda i: least(lit(3), get(starts, i + 1) - starts[i]),
        )

    codes = sort_array(transform(indices(size(words) - 2), encode_trigram))
    candidates = let(
        codes,
        lambda items: find_duplicates(
            items, lambda a, b: shiftright(a.bitwiseXOR(b), 31) == 0
        ),
    )
    trigrams = sort_array(transform(array_distinct(candidates), decode_trigram))
    repeated = let(
        trigrams,
        lambda items: find_duplicates(items, lambda a, b: a["text"] == b["text"]),
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _check_character_distribution(
    text: Column, references: Column, rules: QualityRules
) -> Column:
    def min_distance(shares: Column) -> Column:
        return array_min(
            transform(
                references,
                lambda ref: jensen_shannon_distance(shares, ref["characters"]),
            )
        )

    def check_distance(distance: Column) -> Column:
        too_far = _significantly_exceeds(
            distance,
            rules.max_character_distance,
            len(_CHARACTER_CLASSES) / length(text),
            rules,
        )
        return struct(distance.alias("distance"), too_far.alias("too_far"))

    return let(let(_character_shares(text), min_distance), check_distance)


def _check_word_distribution(
    words: Column, references: _References, rules: QualityRules
) -> Column:
    """Compare word frequencies with each reference, using one bin per common word and one for all other words.

    A text matches a reference if it passes both per word and with the common words pooled into one bin. In short
    texts, sampling noise dominates the per-word check but not the pooled one. ``distance`` is the per-word distance.
    A reference is also a sample, so the noise allowance grows as its document count falls, doubling at one document.
    """

    def build_histogram(sorted_words: Column) -> Column:
        def runs_to_map(starts: Column) -> Column:
            def build_entry(start: Column, i: Column) -> Column:
                count = coalesce(get(starts, i + 1), size(sorted_words)) - start
                return struct(sorted_words[start], count / size(words))

            return map_from_entries(transform(starts, build_entry))

        run_starts = F.filter(
            indices(size(sorted_words)),
            lambda i: ~sorted_words[i].eqNullSafe(get(sorted_words, i - 1)),
        )
        return let(run_starts, runs_to_map)

    def exceeds_threshold(distance: Column, bins: Column | int, ref: Column) -> Column:
        threshold = least(
            lit(rules.max_word_distance), rules.max_share_of_reach * ref["reach"]
        )
        return _significantly_exceeds(
            distance, threshold, bins / size(words) * (1 + 1 / ref["n_docs"]), rules
        )

    def is_applicable(ref: Column) -> Column:
        """Use another language's reference only if it would reject a text of this length with no common words."""
        return ref["lang"].eqNullSafe(references.lang) | exceeds_threshold(
            ref["reach"], _POOLED_BINS, ref
        )

    def compare(share_by_word: Column, ref: Column) -> Column:
        def compute_distances(shares: Column, total_share: Column) -> Column:
            expected = _append_remainder(ref["word_shares"], ref["common_share"])
            per_word_distance = jensen_shannon_distance(
                _append_remainder(shares, total_share), expected
            )
            return array(
                per_word_distance, _pooled_distance(total_share, ref["common_share"])
            )

        def check_distances(distances: Column) -> Column:
            per_word_failed = exceeds_threshold(distances[0], size(ref["words"]), ref)
            pooled_failed = exceeds_threshold(distances[1], _POOLED_BINS, ref)
            return struct(
                distances[0].alias("distance"),
                (per_word_failed | pooled_failed).alias("too_far"),
            )

        observed = transform(
            ref["words"], lambda word: coalesce(share_by_word[word], lit(0.0))
        )
        return let(
            let(
                observed,
                lambda shares: let(
                    _sum_shares(shares),
                    lambda pooled: compute_distances(shares, pooled),
                ),
            ),
            check_distances,
        )

    def select_best(results: Column) -> Column:
        return struct(
            *(array_min(results[name]).alias(name) for name in ("distance", "too_far"))
        )

    histogram = let(sort_array(F.filter(words, references.is_common)), build_histogram)
    candidates = F.filter(references.candidates, is_applicable)
    results = let(
        histogram,
        lambda share_by_word: transform(
            candidates, lambda ref: compare(share_by_word, ref)
        ),
    )
    return when(size(words) >= max(rules.least_words, 1), let(results, select_best))


def _significantly_exceeds(
    distance: Column,
    threshold: Column | float,
    bins_per_draw: Column,
    rules: QualityRules,
) -> Column:
    """Check whether ``distance`` exceeds ``threshold`` after allowing for sampling noise.

    The expected divergence of n draws over k + 1 bins is k / (8 n ln 2).
    """
    return (
        distance * distance
        > threshold * threshold
        + rules.noise_allowance * bins_per_draw / (8 * math.log(2))
    )
