from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken

from skyledger.llm import bpe
from skyledger.llm.reports import byte_bpe_round_trip
from skyledger.llm.vocabulary import SPLIT_PATTERN, Vocabulary, pre_tokens
from tests.llm.support import to_multiset, make_docs_df, make_edge_case_docs, read_docs

# Fragments whose pre-tokenisation depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "word",
    *"7٣é漢!🙂\u088f\U00011de0",
]


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=Vocabulary.load().ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(("chunk", "overlap"), [(7, 7), (40, 12), (32_768, 256)])
def test_token_ids_match_tiktoken_regardless_of_chunk_boundaries(
    spark, library, chunk, overlap
):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice(EDGE_CASE_FRAGMENTS) * rng.choice([1, 1, 1, 2, 30])
            for _ in range(60)
        )
        for _ in range(150)
    ]
    docs = [
        *enumerate(texts),
        (-1, "<|endoftext|>"),
        *make_edge_case_docs(1000 if chunk < 100 else 70_000),
    ]
    result = bpe.decode(
        bpe.encode(make_docs_df(spark, docs), chunk_chars=chunk, overlap_chars=overlap)
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    )


@pytest.mark.parametrize(("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "7")])
def test_character_classes_match_tiktoken_for_all_code_points(pattern, member):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(bytes(matcher.encode_ordinary("".join(characters))).decode())
    assert {
        character
        for character in characters
        if len(pre_tokens(member + character)) == 1
    } == expected


def test_incomplete_utf8_sequence_decodes_to_raw_bytes(spark):
    lead_byte_id = Vocabulary.load().ranks["é".encode()[:1]]
    df = spark.createDataFrame(
        [([lead_byte_id],), (None,), ([],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df).collect()] == [b"\xc3", b"", b""]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(make_docs_df(spark, []))).collect() == []


def test_report_hashes_token_ids_and_decoded_bytes(spark, library, sample_dir):
    def expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    assert to_multiset(byte_bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected_row(doc_id, text or "") for doc_id, text in read_docs(sample_dir)
    )
