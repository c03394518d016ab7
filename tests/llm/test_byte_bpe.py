"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode, encode
from gaugeworks.llm.queries import RANK_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

CHARACTERS = " \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000'.-1²aaé’漢😀\u0301"
TEXT_FRAGMENTS = [*CHARACTERS, "  ", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_match_tiktoken_and_offsets_match_tokenizers(codec, expected_ids, texts):
    ids, offsets = codec.encode(pa.array(texts))
    spans = list(zip(*codec.character_spans(pa.array(texts), ids, offsets)))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        assert ids[start:end].tolist() == expected_ids(text)
        assert spans[start:end] == codec.tokenizer.encode(text).offsets


def test_token_unreachable_by_merges_requires_exact_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"xyz": 257,
        b"yz": 258,
    }
    ids, _ = BytePairCodec.from_ranks(ranks).encode(pa.array(["abc", "abcxyz"]))
    assert ids.tolist() == [256, *b"abc", 257]


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "x", generate_text(1, 100_000), 20_000 * "a"]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "starts", "decoded_text"
    )
    for text, row in zip(
        texts, decode(encode(docs_df, codec), codec).collect(), strict=True
    ):
        assert row.ids == expected_ids(text or "") and len(row.starts) == len(row.ids)
        assert row.decoded_text == bytes(row.decoded_bytes).decode() == (text or "")
    assert decode(encode(docs_df.limit(0), codec), codec).isEmpty()


def test_decode_handles_split_characters_and_invalid_ids(spark, codec, expected_ids):
    ids = expected_ids("𓀀")
    df = table(
        spark, [(ids[:1],), (ids[1:],), ([-1, None, 10**6],), (None,)], "ids array<int>"
    )
    head_row, tail_row, invalid_row, null_row = decode(df, codec).collect()
    assert bytes(head_row.decoded_bytes + tail_row.decoded_bytes).decode() == "𓀀"
    assert set(head_row.decoded_text) == set(tail_row.decoded_text) == {"\ufffd"}
    assert (invalid_row.decoded_text, null_row.decoded_text) == (3 * "\ufffd", "")
