"""Format conversations for fine-tuning, with a loss mask aligned to the tokens by byte offset.

Each conversation is rendered in full and encoded once. The spans of the turns to train on are then intersected
with the token spans by binary search. The template's markers are control tokens, so no token crosses the boundary
of a turn's text, and the mask covers exactly that text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from skyledger.llm.arrays import (
    Batches,
    flatten_binary_column,
    list_column,
    lengths_to_offsets,
    iter_rows,
)
from skyledger.llm.corpus import (
    prepare_python_tasks,
    settle,
    shuffle_partitions,
    text_or_empty,
    with_struct_fields,
)
from skyledger.llm.vocabulary import BYTE_RANKS_FILE, Vocabulary
from skyledger.operators.joins import skew_aware_join, broadcast_if_small

Turn = tuple[str, str]

PART_BYTES = 4 << 20

_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Inside roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their first
    character. Strings that already look escaped get an extra backslash, which makes the escaping reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        prefixes = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or prefixes & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )
        if any(
            a.startswith(b)
            for i, a in enumerate(self.controls)
            for j, b in enumerate(self.controls)
            if i != j
        ):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: str) -> str:
        return self._openers.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_openers.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> list[str]:
        """Render the turns as a flat list of five segments per turn."""
        return [
            segment
            for role, text in turns
            for segment in (
                self.turn_start,
                self.escape(role),
                self.text_start,
                self.escape(text),
                self.turn_end,
            )
        ]

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation back into its turns."""
        *rendered_turns, _ = formatted.split(self.turn_end)
        turns = (
            turn.removeprefix(self.turn_start).split(self.text_start)
            for turn in rendered_turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _openers(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
            )
        )

    @cached_property
    def _escaped_openers(self) -> re.Pattern:
        return re.compile(rf"({self._openers.pattern})\\")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_file: str = BYTE_RANKS_FILE,
    train_on_roles: Sequence[str] = ("assistant",),
    train_on_turn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``formatted``, ``token_ids`` and ``loss_mask``.

    The mask covers the text of turns in ``train_on_roles``, plus their end marker if ``train_on_turn_end`` is set.
    Each conversation produces one row with ``whole`` set to true. Conversations larger than ``part_bytes`` are instead
    split at turn boundaries across partitions and produce several rows. Concatenating these in ``part`` order gives
    the unsplit result in all three columns.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered
    by ``turn``, nulls last, then by role and text. Duplicate rows are kept as separate turns.
    """
    spark = turns.sparkSession
    prepare_python_tasks(spark)
    vocabulary = spark.sparkContext.broadcast(
        Vocabulary.load(ranks_file, template.controls)
    )
    text_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    df = turns.select(col("conv_id").cast("long"), "turn", *text_columns)
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text"]
    overhead = len("".join(template.render([("", "")])))
    sizes = df.groupBy("conv_id").agg(
        F.sum(octet_length("role") + octet_length("text") + overhead).alias("size")
    )
    oversized_ids = settle(sizes.filter(col("size") > part_bytes).select("conv_id"))
    num_oversized = oversized_ids.count()

    def encode_conversation(
        conversation: list[Turn],
    ) -> tuple[str, np.ndarray, np.ndarray]:
        segments = template.render(conversation)
        text = "".join(segments)
        offsets = lengths_to_offsets([len(segment.encode()) for segment in segments])
        starts = 5 * np.flatnonzero(
            [role in train_on_roles for role, _ in conversation]
        )
        ids = vocabulary.value.encode(text)
        _, token_offsets = flatten_binary_column(vocabulary.value.spell(ids))
        return (
            text,
            ids,
            overlap_mask(
                token_offsets,
                offsets[starts + 3],
                offsets[starts + 4 + train_on_turn_end],
            ),
        )

    def format_batches(batches: Batches) -> Batches:
        buffer, num_tokens = [], 0
        for conv_id, conversation in _iter_conversations(batches, part_bytes, overhead):
            buffer.append((conv_id, *encode_conversation(conversation)))
            num_tokens += len(buffer[-1][2])
            if num_tokens > _BATCH_TOKENS:
                yield _to_record_batch(buffer)
                buffer, num_tokens = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    def format_partitions(partitioned: DataFrame, is_whole: bool) -> DataFrame:
        schema = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"
        encoded = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            format_batches, schema
        )
        part_id = lit(0).cast("long") if is_whole else monotonically_increasing_id()
        return encoded.withColumns({"whole": lit(is_whole), "part": part_id})

    num_partitions = shuffle_partitions(spark)
    if not num_oversized:
        return format_partitions(df.repartition(num_partitions, "conv_id"), True)
    lookup = broadcast_if_small(oversized_ids, num_oversized)
    regular, oversized = (
        skew_aware_join(df, lookup, ["conv_id"], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    oversized_parts = settle(
        format_partitions(
            oversized.repartitionByRange(num_partitions, *sort_keys), False
        )
    )
    return format_partitions(
        regular.repartition(num_partitions, "conv_id"), True
    ).unionByName(oversized_parts)


def overlap_mask(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens, delimited by ``token_offsets``, that overlap any of the sorted half-open spans."""
    starts, ends = starts[starts < ends], ends[starts < ends]
    next_span = ends.searchsorted(token_offsets[:-1], "right")
    return np.append(starts, token_offsets[-1])[next_span] < token_offsets[1:]


def decode_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_file: str = BYTE_RANKS_FILE,
) -> DataFrame:
    """Add ``turns`` and the unescaped ``loss_text``, decoded from only the token ids and mask a trainer receives."""
    prepare_python_tasks(formatted.sparkSession)
    vocabulary = formatted.sparkSession.sparkContext.broadcast(
        Vocabulary.load(ranks_file, template.controls)
    )
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])

    def decode_row(ids: np.ndarray, mask: np.ndarray) -> tuple[list[Turn], str]:
        data, offsets = flatten_binary_column(vocabulary.value.spell(ids))
        loss_spans = offsets[
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
        ].reshape(-1, 2)
        loss_text = "".join(
            template.unescape(data[start:end].tobytes().decode())
            for start, end in loss_spans
        )
        return template.parse(data.tobytes().decode()), loss_text

    @arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def decode_batch(token_ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = [
            decode_row(ids.values.to_numpy(), mask.values.to_numpy(False))
            for ids, mask in zip(token_ids, masks)
        ]
        return pa.array(
            rows,
            pa.struct([("turns", pa.list_(turn_type)), ("loss_text", pa.string())]),
        )

    return with_struct_fields(formatted, decode_batch("token_ids", "loss_mask"))


def _iter_conversations(
    batches: Batches, part_bytes: int, overhead: int
) -> Iterator[tuple[int | None, list[Turn]]]:
    """Group sorted rows into conversations, splitting between turns when one would exceed ``part_bytes``.

    ``overhead`` is the size of the template markers added to each turn.
    """
    for conv_id, rows in groupby(iter_rows(batches), lambda row: row["conv_id"]):
        turns, total_bytes = [], 0
        for row in rows:
            turn_bytes = (
                overhead + len(row["role"].encode()) + len(row["text"].encode())
            )
            if turns and total_bytes + turn_bytes > part_bytes:
                yield conv_id, turns
                turns, total_bytes = [], 0
            turns.append((row["role"], row["text"]))
            total_bytes += turn_bytes
        yield conv_id, turns


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    conv_ids, texts, token_ids, masks = zip(*rows)
    lengths = np.array([len(ids) for ids in token_ids])
    list_columns = [
        list_column(np.concatenate(arrays), lengths) for arrays in (token_ids, masks)
    ]
    columns = [pa.array(conv_ids, pa.int64()), pa.array(texts), *list_columns]
    return pa.record_batch(columns, ["conv_id", "formatted", "token_ids", "loss_mask"])
