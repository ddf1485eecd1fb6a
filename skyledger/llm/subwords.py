"""Greedy left-to-right longest-match subword tokenization, vectorized over a batch of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    flatten_binary_column,
    list_column,
    lengths_to_offsets,
    concat_ranges,
)

_MAX_TOKEN_BYTES = 8
# Longer words are split into chunks of this many bytes, which are all tokenized at once.
_STRETCH = 1024


class SubwordTokenizer:
    """Encodes space-prefixed words using the tokens of a byte-level vocabulary that are at most eight bytes long.

    Read as big-endian integers, the eight-byte strings that start with a token form an interval, and the intervals
    of tokens that extend it are nested inside. A single binary search therefore finds the longest match at a position.
    """

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(
            (
                token
                for token in ranks
                if 0 < len(token) <= _MAX_TOKEN_BYTES and b" " not in token[1:]
            ),
            key=len,
        )
        self.end_id = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.alphabetical_ids = np.array(
            sorted(range(self.end_id + 1), key=lambda id_: id_to_token.get(id_, b" ")),
            np.int32,
        )
        lower_bounds, upper_bounds = (
            np.array(
                [
                    int.from_bytes(token.ljust(_MAX_TOKEN_BYTES, pad_byte))
                    for token in tokens
                ],
                np.uint64,
            )
            for pad_byte in (b"\x00", b"\xff")
        )
        self._bounds = np.unique(
            np.concatenate([lower_bounds, upper_bounds + np.uint64(1)])
        )
        self._ids, self._sizes = np.zeros((2, len(self._bounds)), np.int32)
        starts = self._bounds.searchsorted(lower_bounds)
        ends = self._bounds.searchsorted(upper_bounds, "right")
        for token, start, end in zip(tokens, starts, ends):
            self._ids[start:end], self._sizes[start:end] = ranks[token], len(token)

    def spell(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Words must not be empty or contain spaces."""
        data, offsets = flatten_binary_column(words)
        chunk_counts = -(-np.diff(offsets) // _STRETCH)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_starts = np.repeat(offsets[:-1], chunk_counts) + chunk_indices * _STRETCH
        text = np.append(
            np.insert(data, chunk_starts, ord(" ")),
            np.full(_MAX_TOKEN_BYTES, ord(" "), np.uint8),
        )
        space_positions = np.append(chunk_starts, len(data)) + np.arange(
            len(chunk_starts) + 1
        )

        # No token crosses the space that ends a chunk, and only the space before a word's first chunk is encoded.
        lookahead = np.ndarray(len(text) - _MAX_TOKEN_BYTES, ">u8", text, strides=(1,))
        ids = np.full(len(text), -1, np.int32)
        cursors = space_positions[:-1] + (chunk_indices > 0)
        while len(cursors):
            matches = (
                self._bounds.searchsorted(lookahead[cursors].astype(np.uint64), "right")
                - 1
            )
            ids[cursors] = self._ids[matches]
            cursors = cursors + self._sizes[matches]
            cursors = cursors[text[cursors] != ord(" ")]
        token_starts = np.flatnonzero(ids >= 0)
        return list_column(
            ids[token_starts],
            np.diff(
                token_starts.searchsorted(
                    space_positions[lengths_to_offsets(chunk_counts)]
                )
            ),
        )
