"""Synthetic test documents, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "digest",
    "size",
    "group",
    "start",
    "words",
    "quality",
    "kept",
    "n_words",
    "old",
    "a.b",
)

_COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "that", "it")


def generate_text(
    seed: int, num_words: int, common_words: tuple[str, ...] = _COMMON_WORDS
) -> str:
    """Generate sentences of random words, about a third of them drawn from ``common_words``."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        random_word = "".join(rng.choices("abcdefghiklmnoprstuä", k=rng.randint(3, 9)))
        word = rng.choice(common_words) if rng.random() < 1 / 3 else random_word
        parts.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(parts)


def make_edge_case_docs(long_doc_words: int = 30_000) -> list[Doc]:
    """Return documents with null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "Ünï cödé 漢字 \U0001f642\x00 İ ß\x1c'll"),
        (905, generate_text(905, long_doc_words)),
        (906, generate_text(906, 80)),
        (906, generate_text(906, 80)),
        (906, generate_text(907, 80)),
        (None, generate_text(906, 80)),
        (None, generate_text(908, 80)),
        (None, None),
        (-(2**63), "x" * long_doc_words),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], id_col: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of nested tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
