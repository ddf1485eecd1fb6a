"""Token counts backed by a cache, so that no text is encoded twice by the same tokenizer.

The cache is one Parquet directory per tokenizer version, mapping text digests to token counts. A run only
appends a new subdirectory, and a given key always has the same count, so interrupted and concurrent runs are safe.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib import metadata
from pathlib import PurePath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, octet_length
from pyspark.sql.types import BinaryType, LongType, StructType

from skyledger.llm.corpus import (
    sha256_digest,
    prepare_python_tasks,
    settle,
    text_or_empty,
)
from skyledger.llm.vocabulary import SENTENCEPIECE_FILE, read_tokenizer_file
from skyledger.operators.joins import MAX_BROADCAST_ROWS, skew_aware_join
from skyledger.session import empty_frame, new_work_dir
from skyledger.sources.files import Folder

log = logging.getLogger(__name__)

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}
_CACHE_SCHEMA = StructType().add("digest", BinaryType()).add("n_tokens", LongType())


@dataclass
class TokenCounter:
    """Counts tokens using a tokenizer file and its library, without special tokens, truncation or padding."""

    library: str
    definition: bytes

    @classmethod
    def load(cls, path: str) -> TokenCounter:
        if PurePath(path).suffix not in _LIBRARIES:
            raise ValueError(f"{path} must end in one of {', '.join(_LIBRARIES)}")
        return cls(_LIBRARIES[PurePath(path).suffix], read_tokenizer_file(path))

    @property
    def version(self) -> str:
        """A digest of everything besides the text that affects a count: library, library version and tokenizer file."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    @cached_property
    def count(self) -> Callable[[str], int]:
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.definition)
            return lambda text: len(processor.encode(text))
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str = SENTENCEPIECE_FILE,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, encoding only distinct texts that are not cached.

    Texts are normalised before they are hashed and counted: null becomes empty, invalid UTF-8 is replaced, and then
    ``normalise`` is applied if given. ``n_bytes`` is the UTF-8 size before that last step. Without ``cache_dir``, a
    new cache is created in scratch space. Rows with a null or duplicate ``doc_id`` each get their own result.
    """
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    counter = TokenCounter.load(tokenizer_file)
    cache = Folder(
        spark, f"{cache_dir or new_work_dir(spark, 'token-counts')}/{counter.version}"
    )
    normalised_text = normalise(text_or_empty()) if normalise else text_or_empty()
    digest = sha256_digest(normalised_text).alias("digest")

    doc_digests = settle(
        docs.select(
            "doc_id",
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            digest,
        )
    )
    cache_misses = _find_cache_misses(
        docs.select(digest, normalised_text.alias("text")), doc_digests, cache
    )
    if cache_misses is not None:
        new_counts = cache_misses.select(
            "digest", _token_count_column(spark, counter).alias("n_tokens")
        )
        new_counts.write.parquet(f"{cache.path}/counts-{uuid.uuid4().hex}")
    return skew_aware_join(
        doc_digests, _read_cached_counts(spark, cache), ["digest"], "left"
    ).select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, cache: Folder) -> DataFrame:
    paths = [f"{cache.path}/{name}" for name in cache.names(".")]
    cached_counts = (
        spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
        if paths
        else empty_frame(spark, _CACHE_SCHEMA)
    )
    return cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _find_cache_misses(
    texts: DataFrame, digests: DataFrame, cache: Folder
) -> DataFrame | None:
    """Return one text per uncached digest, or None if all are cached. Duplicates are combined before the shuffle."""
    if not cache.names("."):
        return texts.dropDuplicates(["digest"])
    missing = settle(
        digests.select("digest")
        .distinct()
        .join(_read_cached_counts(digests.sparkSession, cache), "digest", "anti")
    )
    num_missing = missing.count()
    log.info("%d distinct texts are not in the token count cache", num_missing)
    if num_missing > MAX_BROADCAST_ROWS:
        return texts.dropDuplicates(["digest"]).join(missing, "digest", "semi")
    return (
        texts.join(broadcast(missing), "digest", "semi").dropDuplicates(["digest"])
        if num_missing
        else None
    )


def _token_count_column(spark: SparkSession, counter: TokenCounter) -> Column:
    broadcast_counter = spark.sparkContext.broadcast(counter)

    @arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_counter.value.count, texts.to_pylist()), pa.int64()
        )

    return count_batch_tokens("text")
