"""Cache tokenisation results so that repeated word-like chunks are encoded only once."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countinghouse.llm.arrays import (
    to_list_array,
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    pack_rows,
)

TOKEN_LIST_TYPE = pa.list_(pa.int32())
# Cache capacity per worker, at about 50 bytes per chunk.
MAX_CACHED_CHUNKS = 400_000

# The leading UTF-8 bytes of all whitespace characters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class CachingChunkEncoder:
    """Encodes texts chunk by chunk, with an LRU cache of encoded chunks.

    Texts are split before the space preceding a word, and between a letter and a punctuation mark.
    The byte-level split pattern always starts a new pre-token there and has no lookbehind, so the
    token ids are the same as when encoding the whole text.
    """

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_CHUNKS,
    ):
        self.encode_chunks = encode_fn
        self.capacity = capacity
        self.chunks = pa.array([], pa.binary())
        self.ids = pa.array([], TOKEN_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids; null text produces an empty list."""
        data, offsets = flatten_bytes(texts)
        is_boundary = is_word_start(data)
        punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
        is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pack_rows(data, boundaries).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return concat_lists(ids, np.searchsorted(boundaries, offsets))

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self.chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(len(misses))
        all_chunks = pa.concat_arrays([self.chunks, misses])
        ids = pa.concat_arrays([self.ids, self.encode_chunks(misses.cast(pa.string()))])
        most_recent = np.concatenate(
            [cache_indices, np.flatnonzero(input_indices < 0)]
        )[: self.capacity]
        self.chunks, self.ids = all_chunks.take(most_recent), ids.take(most_recent)
        return ids.take(cache_indices)


def is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a byte that cannot start a whitespace character.

    The mask has one extra element for the end offset.
    """
    mask = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_positions[~_MAY_START_WHITESPACE[data[space_positions + 1]]]] = True
    return mask


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return to_list_array(
        lists.flatten(), lengths_to_offsets(get_lengths(lists))[offsets]
    )
