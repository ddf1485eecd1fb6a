"""Exact Jaccard self-join on word shingles that returns connected components of near-duplicate documents.

Implements a grouped prefix join (Bouros, Ge and Mamoulis, 2012). Texts of equal size and prefix form a group; pairs
of groups that share a prefix shingle go through length and positional filters; the remaining pairs are expanded
to their members, which are verified against their full shingle sets.

A component of n near duplicates has O(n^2) edges, of which n suffice to connect it, so the join runs in rounds.
The first round compares one hub per prefix shingle with all other texts that have that shingle. Later rounds use
progressively more pivots, sampled from the texts outside the shingle's largest component, until none remain. Texts
already in the same component are never compared.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.corpus import prepare_python_tasks, row_key, settle, text_or_empty
from skyledger.llm.shingles import BITMAP_WORDS, build_prefix_profiles, shingle_set
from skyledger.operators.components import with_components
from skyledger.operators.joins import skew_aware_join, never_broadcast, semi_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = Fraction(4, 5)
BLOCK_BYTES = 3 << 20

_PIVOT_GROWTH = 32


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold``. A null or
    blank text has no shingles and no edges. Every row is matched on its own text, even if its id is duplicated or
    null; ``component_id`` is null only if every id in the component is null.
    """
    components = _assign_components(docs, shingle_words, threshold, block_bytes)
    return components.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``find_jaccard_components``, with columns unchanged.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    canonical_keys = settle(
        _assign_components(docs, shingle_words, threshold, block_bytes)
        .filter("key = first")
        .select("key")
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(never_broadcast(canonical_keys), "key", "semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``first``, the smallest key in its component."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    threshold = Fraction(threshold).limit_denominator(10_000)
    prepare_python_tasks(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    profiles = settle(
        build_prefix_profiles(texts, shingle_words, threshold, block_bytes)
    )
    profiles = profiles.withColumn("digest", col("key.digest"))

    # Exact duplicates share all their shingles, so they always have a prefix and collapse into one member here.
    by_digest = profiles.filter(size("prefix") > 0).groupBy(
        "digest", "size", "group", "prefix", "bitmap"
    )
    members = settle(
        by_digest.agg(F.min("key").alias("key")).withColumns(
            {
                "label": monotonically_increasing_id(),
                "priority": xxhash64("digest") / 2.0**64 + 0.5,
            }
        )
    )
    members = _link(members, texts, shingle_words, threshold)
    canonical_keys = skew_aware_join(
        members, members.groupBy("label").agg(F.min("key").alias("first")), ["label"]
    )
    labelled = skew_aware_join(
        profiles, canonical_keys.select("digest", "first"), ["digest"], "left"
    )
    return labelled.select("key", "size", coalesce("first", "key").alias("first"))


def _link(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Relabel the members so that each connected component has a single ``label``."""
    postings = _build_postings(members, threshold)
    members = members.drop("prefix")
    n_pivots = 1
    active_postings = settle(_active_postings(postings, members, threshold, n_pivots))
    if active_postings.isEmpty():
        return members
    candidate_keys = semi_join(members, active_postings, ["group"]).select("key")
    texts = texts.dropDuplicates(["key"]).join(
        never_broadcast(candidate_keys), "key", "semi"
    )
    texts = settle(texts.select("key.digest", col("text").cast("binary")))
    while not active_postings.isEmpty():
        candidates = _expand_group_pairs(
            _candidate_group_pairs(active_postings, threshold), members, threshold
        )
        edges = settle(_verify_pairs(candidates, texts, shingle_words, threshold))
        if not edges.isEmpty():
            merged = with_components(members, "label", edges).withColumn(
                "label", col("component")
            )
            members = settle(merged.select(*members.columns))
        n_pivots *= _PIVOT_GROWTH
        postings = (
            active_postings.filter(~col("exhausted"))
            .select("shingle", "group", "size", "rest")
            .distinct()
        )
        active_postings = settle(
            _active_postings(postings, members, threshold, n_pivots)
        )
    return members


def _build_postings(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per group and prefix ``shingle``; ``rest`` counts the group's shingles from this one on."""
    groups = members.select("group", "size", "prefix").distinct()
    exploded = groups.select(
        "group", "size", posexplode(reverse("prefix")).alias("from_end", "shingle")
    )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    return exploded.select(
        "shingle", "group", "size", (min_overlap + col("from_end")).alias("rest")
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _active_postings(
    postings: DataFrame, members: DataFrame, threshold: Fraction, n_pivots: int
) -> DataFrame:
    """Return the postings of shingles that could still merge two components, once per ``label`` in their group.

    Members whose priority is at most ``reach`` are this round's pivots, about ``n_pivots`` per shingle.
    A shingle is ``exhausted`` if it has no pairs left to compare after this round.
    """
    group_stats = members.groupBy("group", "label").agg(
        count("*").alias("texts"), F.min("priority").alias("priority")
    )
    labelled_postings = skew_aware_join(postings, group_stats, ["group"])
    component_stats = labelled_postings.groupBy("shingle", "label").agg(
        F.sum("texts").alias("texts"),
        F.max(struct(col("rest") / col("size"), "priority")).alias("hub"),
        bool_or(
            _meets_similarity_threshold(col("rest"), 2 * col("size"), threshold)
        ).alias("promising"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        (F.sum("texts") - F.max("texts")).alias("outsiders"),
        F.max(struct("texts", "label"))["label"].alias("largest"),
        F.max("hub")["priority"].alias("hub"),
        bool_or("promising").alias("promising"),
    )
    if n_pivots == 1:
        priority_cutoff = when(col("priority") == col("hub"), col("hub"))
    else:
        sample_rate = n_pivots / col("outsiders")
        priority_cutoff = when(
            (col("label") != col("largest")) & (col("priority") <= sample_rate),
            sample_rate,
        )
    active = skew_aware_join(
        labelled_postings,
        shingle_stats.filter("outsiders > 0 AND promising"),
        ["shingle"],
    )
    is_exhausted = col("outsiders") <= n_pivots
    return active.select(
        *postings.columns,
        "label",
        priority_cutoff.alias("reach"),
        is_exhausted.alias("exhausted"),
    )


def _alias_as_other(df: DataFrame, *columns: str) -> list[Column]:
    return [df[name].alias(f"other_{name}") for name in columns]


def _candidate_group_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each group that has pivots with every group, itself included, that passes the positional filter."""
    other_postings = postings.select(
        "shingle", *_alias_as_other(postings, "group", "size", "rest")
    ).distinct()
    pairs = skew_aware_join(
        other_postings, postings.filter(col("reach").isNotNull()), ["shingle"]
    )
    candidates = pairs.filter(
        _meets_similarity_threshold(
            least("rest", "other_rest"), col("size") + col("other_size"), threshold
        )
    )
    return candidates.groupBy("group", "label", "other_group").agg(
        F.max("reach").alias("reach")
    )


def _expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Expand group pairs into (pivot, member) pairs from different components that pass the bitmap filter."""
    pivots = skew_aware_join(members, group_pairs, ["group", "label"]).filter(
        col("priority") <= col("reach")
    )
    other_members = members.select(
        *_alias_as_other(members, "group", "label", "digest", "size", "bitmap")
    )
    pairs = skew_aware_join(other_members, pivots, ["other_group"]).filter(
        col("label") != col("other_label")
    )
    size_sum = col("size") + col("other_size")
    hamming_distance = sum(
        bit_count(col("bitmap")[i].bitwiseXOR(col("other_bitmap")[i]))
        for i in range(BITMAP_WORDS)
    )
    endpoints = [
        struct(*(col(side + name).alias(name) for name in ("digest", "label")))
        for side in ("", "other_")
    ]
    candidates = pairs.filter(
        _meets_similarity_threshold(
            size_sum - hamming_distance, 2 * size_sum, threshold
        )
    )
    return candidates.select(
        least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the labels of the pairs whose exact Jaccard similarity meets the threshold."""

    @arrow_udf("boolean")
    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(4)(partial(shingle_set, shingle_words=shingle_words))
        results = []
        for left, right in zip(
            map(get_shingles, left_texts.to_pylist()),
            map(get_shingles, right_texts.to_pylist()),
        ):
            overlap = len(left & right)
            results.append(overlap >= threshold * (len(left) + len(right) - overlap))
        return pa.array(results, pa.bool_())

    for side in ("one", "other"):
        side_texts = never_broadcast(texts.toDF("digest", f"{side}_text"))
        pairs = skew_aware_join(
            pairs.withColumn("digest", col(f"{side}.digest")), side_texts, ["digest"]
        )
    checked_pairs = pairs.withColumn(
        "similar", are_similar.asNondeterministic()("one_text", "other_text")
    )
    return checked_pairs.filter("similar").selectExpr(
        "one.label AS one", "other.label AS other"
    )
