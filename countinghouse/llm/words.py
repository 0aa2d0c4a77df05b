"""Tokenize texts into dictionary-encoded words, so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countinghouse.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)


class TokenizedTexts(NamedTuple):
    """Tokens in order, each with a ``vocabulary`` index (``entries``) and text index (``owners``)."""

    vocabulary: pa.Array
    entries: np.ndarray
    owners: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no tokens."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_row_indices(get_lengths(parts)),
    )
    return _filter_vocabulary(words, get_lengths(words.vocabulary) > 0)


def tokenize_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters and their combining marks."""
    raw_tokens = tokenize_on_whitespace(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM]+")
    encoded = parts.flatten().dictionary_encode()
    lengths = get_lengths(parts)
    counts = lengths[raw_tokens.entries]
    token_ids = encoded.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(lengths)[raw_tokens.entries], counts)
    ]
    words = TokenizedTexts(
        encoded.dictionary, token_ids, np.repeat(raw_tokens.owners, counts)
    )
    return _filter_vocabulary(
        words, np.asarray(pc.match_substring_regex(words.vocabulary, r"\pL"))
    )


def _filter_vocabulary(words: TokenizedTexts, vocab_mask: np.ndarray) -> TokenizedTexts:
    token_mask = vocab_mask[words.entries]
    new_ids = np.cumsum(vocab_mask) - 1
    token_ids = new_ids[words.entries[token_mask]]
    return TokenizedTexts(
        words.vocabulary.filter(vocab_mask), token_ids, words.owners[token_mask]
    )
