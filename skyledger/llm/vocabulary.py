"""Tokenizer file loading, and the byte-level BPE vocabulary defined by a rank file."""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

# The published pre-tokenization pattern that the byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken treats them as unassigned, so they match neither class.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
# A single range check rules out most characters before the individual ranges are tried.
_RECENT_CHAR_PATTERN = re.compile(
    f"[{_RECENT_CLASS[0]}-{_RECENT_CLASS[-1]}](?<=[{_RECENT_CLASS}])"
)
_SPLITTER = regex.compile(SPLIT_PATTERN)

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Tokenizers are broadcast to the executors, so their size is capped.
MAX_TOKENIZER_BYTES = 64 << 20

_CACHED_PIECES = 400_000
_CACHED_PIECE_CHARS = 32
_SCANNED_PIECE_BYTES = 64
_NO_RANK = 1 << 29


def read_tokenizer_file(path: str) -> bytes:
    """Read a local tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", "."), path)
    )
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{file} is too large for a tokenizer: over {MAX_TOKENIZER_BYTES} bytes"
        )
    return file.read_bytes()


def pre_tokens(text: str) -> list[str]:
    """Split text into pre-tokens using Unicode 16 character classes. Concatenating them restores the text."""
    if text.isascii() or not _RECENT_CHAR_PATTERN.search(text):
        return _SPLITTER.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in _SPLITTER.finditer(_RECENT_CHAR_PATTERN.sub("\ufffd", text))
    ]


class Vocabulary:
    """A byte-level BPE vocabulary with optional control tokens. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], control_tokens: Sequence[str] = ()):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.controls = {
            token: token_id
            for token_id, token in enumerate(control_tokens, max(ranks.values()) + 1)
        }
        self._control_splitter = (
            regex.compile(f"({'|'.join(map(regex.escape, control_tokens))})")
            if control_tokens
            else None
        )
        self._pieces = _PieceCache(ranks)

    @classmethod
    def load(
        cls, path: str = BYTE_RANKS_FILE, control_tokens: Sequence[str] = ()
    ) -> Vocabulary:
        """Read a file with one base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, read_tokenizer_file(path).splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines},
            control_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Each pre-token is merged independently, and each control string is one token."""
        parts = self._control_splitter.split(text) if self.controls else [text]
        parts[::2] = [
            b"".join(map(self._pieces.__getitem__, pre_tokens(part)))
            for part in parts[::2]
        ]
        parts[1::2] = [struct.pack("<i", self.controls[token]) for token in parts[1::2]]
        return np.frombuffer(b"".join(parts), "<i4")

    def spell(self, ids: np.ndarray) -> pa.Array:
        """Decode each token id to its bytes, which are stored contiguously in the result's buffer."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        return tokens

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.controls.items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )


class _PieceCache(dict):
    """Maps pre-tokens to their packed token ids, computed on first use. The cache is cleared when it is full."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_pairs(piece.encode(), self._ranks)
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(piece) <= _CACHED_PIECE_CHARS:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return BPE token ids by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > _SCANNED_PIECE_BYTES:
        return _merge_by_heap(piece, ranks)
    get_rank = ranks.get
    parts = [piece[start : start + 1] for start in range(len(piece))]
    pair_ranks = [get_rank(left + right, _NO_RANK) for left, right in pairwise(parts)]
    while (min_rank := min(pair_ranks)) < _NO_RANK:
        idx = pair_ranks.index(min_rank)
        parts[idx] = merged = parts[idx] + parts.pop(idx + 1)
        del pair_ranks[idx]
        if idx:
            pair_ranks[idx - 1] = get_rank(parts[idx - 1] + merged, _NO_RANK)
        if idx < len(pair_ranks):
            pair_ranks[idx] = get_rank(merged + parts[idx + 1], _NO_RANK)
    return [ranks[part] for part in parts]


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as ``merge_pairs`` in O(n log n) time with low memory overhead.

    Candidate pairs are kept in a min-heap, packed with the rank in the high bits and the start offset in the low
    bits. An entry is stale once the pair at its start offset has changed.
    """
    size, get_rank = len(piece), ranks.get
    part_ends = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    heap = [
        rank << 32 | start for start, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        start = entry & 0xFFFFFFFF
        if pair_ranks[start] != entry >> 32:
            continue
        middle = part_ends[start]
        prev_start = prev_starts[start]
        end = part_ends[start] = part_ends[middle]
        part_ends[middle], pair_ranks[middle], prev_starts[end] = 0, None, start
        pair_ranks[start] = rank = (
            get_rank(piece[start : part_ends[end]]) if end < size else None
        )
        if rank is not None:
            heapq.heappush(heap, rank << 32 | start)
        if start:
            pair_ranks[prev_start] = rank = get_rank(piece[prev_start:end])
            if rank is not None:
                heapq.heappush(heap, rank << 32 | prev_start)
    return [ranks[piece[start:end]] for start, end in enumerate(part_ends) if end]
