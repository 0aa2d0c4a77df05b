"""Byte-level BPE: a perfect hash lookup for whole pre-tokens, with heap-based merging on a miss."""

import base64
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from countinghouse.llm.arrays import (
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    pack_rows,
)
from countinghouse.llm.chunks import TOKEN_LIST_TYPE, CachingChunkEncoder, concat_lists
from countinghouse.llm.perfect_hash import PerfectHash
from countinghouse.llm.tasks import map_column, broadcast_model

# Pre-tokenisation pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The letters and numbers added in Unicode 17 and 18, which tiktoken splits off like punctuation.
POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        POST_UNICODE_16_CODE_POINTS,
    )
    + "]"
)
_UNICODE_16_SPLIT_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}", rf"[\g<0>--{_POST_UNICODE_16_CHAR_CLASS}]", SPLIT_PATTERN
)


class BytePairCodec:
    """Byte-level BPE encoder and decoder. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self.whole_ids = pa.array([[rank] for rank in ranks.values()], TOKEN_LIST_TYPE)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.memo = CachingChunkEncoder(self._encode_chunks)

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self.memo.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return pack_rows(data, offsets[lengths_to_offsets(get_lengths(ids))])

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        # The patterns differ only on post-Unicode 16 characters, so use the cheaper one if possible.
        has_post_unicode_16 = pc.any(
            pc.match_substring_regex(chunks, _POST_UNICODE_16_CHAR_CLASS)
        ).as_py()
        split = regex.compile(
            _UNICODE_16_SPLIT_PATTERN if has_post_unicode_16 else SPLIT_PATTERN
        ).findall
        pre_tokens = pa.array(map(split, chunks.to_pylist()), pa.list_(pa.string()))
        dict_encoded = pre_tokens.flatten().cast(pa.binary()).dictionary_encode()
        indices = self.whole_tokens.find(dict_encoded.dictionary)
        misses = dict_encoded.dictionary.filter(indices < 0).to_pylist()
        indices[indices < 0] = len(self.whole_ids) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self.whole_ids, pa.array(map(self._merge, misses), TOKEN_LIST_TYPE)]
        )
        ordered_ids = ids.take(indices[dict_encoded.indices.to_numpy()])
        return concat_lists(ordered_ids, lengths_to_offsets(get_lengths(pre_tokens)))

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Parts form a doubly linked list indexed by start offset. ``pair_ranks`` holds the rank of
        each part merged with the next; heap entries that no longer match it are stale and skipped.
        """
        get_rank, size = self.ranks.get, len(pre_token)
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 2))
        pair_ranks = [
            get_rank(pre_token[start : start + 2]) for start in range(size - 1)
        ] + [None]
        heap = [
            rank << 32 | start
            for start, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            start = entry & 0xFFFFFFFF
            if pair_ranks[start] != entry >> 32:
                continue
            pair_ranks[next_start[start]] = None
            end = next_start[start] = next_start[next_start[start]]
            prev_start[end] = start
            rank = pair_ranks[start] = (
                get_rank(pre_token[start : next_start[end]]) if end < size else None
            )
            if rank is not None:
                heappush(heap, rank << 32 | start)
            if (left := prev_start[start]) >= 0:
                rank = pair_ranks[left] = get_rank(pre_token[left:end])
                if rank is not None:
                    heappush(heap, rank << 32 | left)
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pre_token[start : (start := next_start[start])]))
        return ids


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise each row's full ``text``, returning the ``keep`` columns and the token ``ids``.

    Special tokens are not supported and are encoded as ordinary text. Null or empty text produces
    an empty list. A pre-token of n bytes takes O(n log n) time at any length. Duplicate rows are
    preserved, and an output column replaces a ``keep`` column of the same name.

    Letters and numbers follow Unicode 16, as in tiktoken 0.14, provided that the ``regex`` package
    uses a Unicode version from 16 to 18.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)
    output_schema = "ids array<int>"
    return map_column(
        docs,
        "text",
        lambda texts: [broadcast_codec.value.encode(texts)],
        output_schema,
        keep,
    )


def decode_ids(
    encoded: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and the ``decoded`` bytes.

    The output is binary because a token sequence may end in the middle of a character. A null list
    decodes to empty bytes, and an out-of-vocabulary id fails the job.
    """
    broadcast_codec = broadcast_model(encoded.sparkSession, codec)
    output_schema = "decoded binary"
    return map_column(
        encoded,
        "ids",
        lambda ids: [broadcast_codec.value.decode(ids)],
        output_schema,
        keep,
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` to audit a vocabulary on a corpus.

    Returns the ids as ``packed_ids`` (little-endian 32-bit integers) with the ``decoded`` bytes.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        packed_ids = pack_rows(
            ids.flatten().to_numpy().astype("<u4"), lengths_to_offsets(get_lengths(ids))
        )
        return [packed_ids, broadcast_codec.value.decode(ids)]

    return map_column(
        docs, "text", round_trip, "packed_ids binary, decoded binary", keep
    )
