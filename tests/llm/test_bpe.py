import base64
import hashlib
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, make_corpus

EDGE_CASE_CHARS = " \t\n\r\x1c\x85\xa0\u2003\u200b'sltdAaé1²½.=-_😀中\u0301"


@cache
def codecs(name=DEFAULT_RANKS):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.load(str(path)), reference


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS)
        | st.text("ab ")
        | st.text(st.characters(max_codepoint=0x4FF))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference = codecs(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_every_vocabulary_token():
    codec, reference = codecs()
    texts = [token.decode(errors="ignore") for token in codec.spellings.to_pylist()]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_tokenize_job_hashes_token_ids_and_decoded_bytes(spark, data_dir, duck):
    def build_expected_row(doc_id, text):
        ids = codecs()[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(v.encode()).hexdigest()
            for v in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    assert row_multiset(jobs.tokenize_documents(spark, data_dir)) == Counter(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (30, "<|endoftext|>")], []], ids=["odd", "empty"]
)
def test_edge_case_rows_round_trip(spark, rows):
    codec = codecs()[0]
    encoded_df = encode_documents(
        make_corpus(spark, rows, clashing=True), codec, block_bytes=100
    )
    decoded_rows = decode_documents(encoded_df, codec).collect()
    actual = Counter((row.doc_id, row.decoded.decode()) for row in decoded_rows)
    assert actual == Counter((row[0], row[1] or "") for row in rows)


def test_null_ids_decode_to_null():
    assert codecs()[0].decode(pa.array([None, [64], []])).to_pylist() == [
        None,
        b"a",
        b"",
    ]


def test_rejects_invalid_merge_rank_order():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
    with pytest.raises(ValueError, match="ranked before its part"):
        BytePairCodec.from_ranks(ranks).encode(pa.array(["abc"]))
