import hashlib
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken

from countinghouse.llm import queries
from countinghouse.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from countinghouse.llm.chunks import CachingChunkEncoder
from countinghouse.llm.perfect_hash import PerfectHash
from tests.llm.support import generate_edge_case_texts
from tests.support import rows, sql_rows


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(queries.get_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(codec):
    reference_encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def test_matches_tiktoken_regardless_of_cache_state(codec, expected_ids, prose):
    small_cache_encoder = CachingChunkEncoder(codec.memo.encode_chunks, capacity=50)
    for _ in range(5):
        texts = generate_edge_case_texts(prose, 1000)
        assert small_cache_encoder.encode(pa.array(texts)).to_pylist() == list(
            map(expected_ids, texts)
        )
    assert len(small_cache_encoder.chunks) == 50


def test_matches_tiktoken_for_all_assigned_characters(codec, expected_ids):
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [f"a{c}'s  {c}1" for c in assigned]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_matches_tiktoken_for_newer_unicode_letters_and_numbers(codec, expected_ids):
    unassigned = "".join(
        c for c in map(chr, range(0x40000)) if unicodedata.category(c) == "Cn"
    )
    texts = [
        f"a{c}'s  {c}1 2{c}'ll é{c}."
        for c in regex.findall(r"[\p{L}\p{N}]", unassigned)
    ]
    texts.append("It's 12 o'clock,  Zoë!\n")
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_edge_case_rows_round_trip(codec, expected_ids, corpus, prose):
    texts = [None, "", "<|endoftext|>", "ab" * 20_000, prose.text(400_000)]
    docs = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    encoded_df = encode_texts(corpus(*docs), codec, keep=["doc_id", "ids"])
    assert rows(decode_ids(encoded_df, codec, keep=encoded_df.columns)) == [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in docs
    ]
    assert encode_texts(corpus(), codec).isEmpty()


@pytest.mark.parametrize("unknown", [-1, None, 10**6])
def test_decode_rejects_unknown_token_ids(codec, unknown):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[5, unknown]], pa.list_(pa.int32())))


@pytest.mark.parametrize("size", [1, 2, 3, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = pa.array([str(i).encode() for i in range(size)])
    perfect_hash = PerfectHash(keys)
    assert (
        sorted(perfect_hash.slots(keys))
        == list(perfect_hash.find(keys))
        == list(range(size))
    )
    assert list(perfect_hash.find(pa.array([b"", b"0\0", b"other"]))) == [-1] * 3


def test_sample_token_digests_match_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc_id, text in sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = expected_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.token_digests(spark, sample_dir)) == expected
