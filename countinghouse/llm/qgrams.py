"""Find approximate matches of passages in texts using a q-gram filter and banded alignment.

By the q-gram lemma, a match within k edits of an m-character passage shares at least
m + 1 - q(k + 1) of its q-grams, and these lie on k + 1 adjacent diagonals. Diagonals are grouped
into cells of that width, so a two-cell band covers the whole match and no match is missed.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from countinghouse.llm.arrays import (
    split_by_size,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    runs,
    is_run_start,
)

# Per-task batch sizes for counting q-gram hits and for aligning bands.
HIT_BLOCK, BAND_BLOCK = 1 << 20, 1 << 12
# A short item's edit budget is reduced so that the lemma requires at least this many shared q-grams.
MIN_SHARED_QGRAMS = 6

_PREFILTER_BITS = 22
_SPACE = ord(" ")
# A Unicode noncharacter that separates concatenated texts and never matches.
_SEPARATOR = "\uffff"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. Lengths are in characters, after normalising case and punctuation.

    Every sliding window of ``passage`` characters in an item is a passage. An item shorter than two
    non-overlapping passages is also matched as a whole, since its edits may all lie in the middle.
    Items shorter than ``shortest`` are skipped because they would match by chance. A text matches a
    passage if it has a substring whose edit distance is at most ``edit_percent`` percent of the
    passage length.
    """

    passage: int = 50
    shortest: int = 30
    edit_percent: int = 8
    gram: int = 8

    def __post_init__(self):
        if not self.gram + MIN_SHARED_QGRAMS - 1 <= self.shortest <= self.passage:
            raise ValueError(
                "shortest must hold several q-grams and be no longer than passage"
            )
        if self.edits(self.passage) < self.passage * self.edit_percent // 100:
            raise ValueError(
                "So many edits can destroy every q-gram; choose a shorter gram"
            )

    def edits(self, length):
        """Return the maximum edit distance allowed for a passage of the given length."""
        max_filterable_edits = (length + 1 - MIN_SHARED_QGRAMS) // self.gram - 1
        return np.minimum(length * self.edit_percent // 100, max_filterable_edits)


class PassageIndex:
    """An inverted index of the items' q-grams, sorted by hash.

    An entry pairs an item's normalised characters with a passage length. Its passages share its
    q-grams, and each is identified by its start offset in the concatenation of all entries.
    """

    def __init__(
        self, item_ids: Sequence[int], texts: Sequence[str], config: MatchConfig
    ):
        self.matching = config
        self.item_ids = list(item_ids)
        self.folding = _build_normalisation_table()
        entries = [
            (i, *entry) for i, text in enumerate(texts) for entry in self._entries(text)
        ]
        entry_chars = [chars for _, chars, _ in entries]
        self.items = np.array([item for item, _, _ in entries], np.int64)
        self.lengths = np.array([length for _, _, length in entries], np.int64)
        self.characters = np.concatenate([np.zeros(0, np.uint32), *entry_chars])
        self.bounds = lengths_to_offsets([len(chars) for chars in entry_chars])
        self.budgets = config.edits(self.lengths)
        self.needed = self.lengths + 1 - config.gram * (self.budgets + 1)
        self.cell = int(self.budgets.max(initial=0)) + 1
        self.longest = int(self.lengths.max(initial=0))

        gram_offsets = concat_ranges(
            self.bounds[:-1], np.diff(self.bounds) - config.gram + 1
        )
        hashes = self._gram_hashes(self.characters)[gram_offsets]
        order = np.argsort(hashes)
        self.places, (self.hashes, self.offsets) = gram_offsets[order], runs(
            hashes[order]
        )
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.hashes >> 32 - _PREFILTER_BITS] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return (item id, start, end, edit distance) for every matching item."""
        strings = texts.fill_null("").to_pylist()
        padding = _SEPARATOR * 2 * self.cell
        offsets = lengths_to_offsets([len(text) + len(padding) for text in strings])
        normalised, source_offsets = self._fold(padding.join(strings) + padding)
        matches = [{} for _ in strings]
        for passage_offsets, diagonals in self._promising_bands(normalised):
            entries = find_row_indices(self.bounds, passage_offsets)
            edits, ends = self._align(
                normalised, passage_offsets, self.lengths[entries], diagonals
            )
            is_match = edits <= self.budgets[entries]
            entries, edits, ends = entries[is_match], edits[is_match], ends[is_match]
            lengths = self.lengths[entries]
            first, middle, last = (
                source_offsets.take(ends - delta, mode="clip")
                for delta in (lengths, lengths // 2, 1)
            )
            rows = find_row_indices(offsets, middle)
            starts = np.maximum(first - offsets[rows], 0)
            stops = (
                np.minimum(last + 1, offsets[rows + 1] - len(padding)) - offsets[rows]
            )
            band_matches = np.column_stack(
                [rows, self.items[entries], starts, stops, edits]
            )
            for row, item, start, stop, cost in band_matches.tolist():
                prev = matches[row].get(item, (start, stop, cost))
                matches[row][item] = (
                    min(prev[0], start),
                    max(prev[1], stop),
                    min(prev[2], cost),
                )
        return [
            [(self.item_ids[item], *match) for item, match in row.items()]
            for row in matches
        ]

    def _entries(self, text: str) -> list[tuple[np.ndarray, int]]:
        normalised = self._fold(f" {text} ")[0][1:-1]
        window_size = self.matching.passage
        if len(normalised) < self.matching.shortest:
            return []
        windowed = [(normalised, window_size)] if len(normalised) > window_size else []
        return windowed + (
            [(normalised, len(normalised))] if len(normalised) < 2 * window_size else []
        )

    def _fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Case-fold the text and collapse each run of non-alphanumeric characters to one space.

        Return the normalised code points and their offsets in the original text.
        """
        normalised = self.folding.take(to_code_points(text))
        keep_mask = normalised != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        source_offsets = np.flatnonzero(keep_mask)
        return normalised.take(source_offsets), source_offsets

    def _gram_hashes(self, characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(characters) - self.matching.gram + 1, 0), np.uint32)
        for offset in range(self.matching.gram):
            hashes += characters[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _promising_bands(
        self, normalised: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage offsets and first diagonals of bands with enough shared q-grams."""
        hashes = self._gram_hashes(normalised)
        shift = len(self.characters) + self.cell
        positions = np.flatnonzero(self.sieve.take(hashes >> 32 - _PREFILTER_BITS))
        grams = np.searchsorted(self.hashes, hashes[positions]).clip(
            max=len(self.hashes) - 1
        )
        is_indexed = self.hashes[grams] == hashes[positions]
        positions = positions[is_indexed]
        grams = grams[is_indexed]
        counts = self.offsets[grams + 1] - self.offsets[grams]

        for block in split_by_size(counts, HIT_BLOCK):
            # Extend the block so that it fully covers every band that starts in it.
            end = positions[block.stop - 1] + self.longest + 2 * self.cell
            extended = slice(block.start, np.searchsorted(positions, end))
            gram_offsets = self.places[
                concat_ranges(self.offsets[grams[extended]], counts[extended])
            ]
            cells = (
                np.repeat(positions[extended], counts[extended]) - gram_offsets + shift
            ) // self.cell
            hits = np.sort(
                np.concatenate(
                    [cells << 32 | gram_offsets, cells - 1 << 32 | gram_offsets]
                )
            )
            range_starts, range_sizes = self._dense_passages(hits[is_run_start(hits)])
            for batch in split_by_size(range_sizes, BAND_BLOCK):
                bands, starts = np.divmod(
                    concat_ranges(range_starts[batch], range_sizes[batch]), 1 << 32
                )
                yield starts, bands * self.cell - shift + starts

    def _dense_passages(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each range of passages that meets the hit threshold.

        ``hits`` must be sorted. Hits and passages are both packed integers, with the band in the
        upper 32 bits and the character offset in the lower 32 bits.
        """
        lookahead = hits[self.needed.min() - 1 :]
        indices = np.flatnonzero(lookahead - hits[: len(lookahead)] < self.longest)
        entries = find_row_indices(self.bounds, hits[indices] & 0xFFFFFFFF)
        in_bounds = indices + self.needed[entries] <= len(hits)
        indices = indices[in_bounds]
        entries = entries[in_bounds]
        # Select the passages that contain both a hit and the later hit that reaches the threshold.
        bands = hits[indices] >> 32 << 32
        lengths = self.lengths[entries]
        ends = hits[indices + self.needed[entries] - 1] + self.matching.gram
        starts = np.maximum(ends - lengths, bands + self.bounds[entries])
        stops = (
            np.minimum(hits[indices], bands + self.bounds[entries + 1] - lengths) + 1
        )
        starts, stops = starts[starts < stops], stops[starts < stops]
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        return starts, stops - starts

    def _align(
        self,
        normalised: np.ndarray,
        places: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band, and where the match ends."""
        band_width = 2 * self.cell
        max_length = lengths.max(initial=0)
        positions = np.arange(max_length + band_width)[:, None] + diagonals
        regions = np.where(
            positions < 0, ord(_SEPARATOR), normalised.take(positions, mode="clip")
        )
        costs = np.zeros((band_width, len(places)), np.int32)
        for row in range(max_length):
            characters = self.characters.take(places + row, mode="clip")
            next_costs = costs + (regions[row : row + band_width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for col in range(1, band_width):
                np.minimum(
                    next_costs[col], next_costs[col - 1] + 1, out=next_costs[col]
                )
            costs = np.where(row < lengths, next_costs, costs)
        return costs.min(axis=0), diagonals + costs.argmin(axis=0) + lengths


def _build_normalisation_table() -> np.ndarray:
    """Build a code point lookup table that case-folds alphanumerics and maps the rest to spaces."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_alnum = np.strings.isalnum(characters)
    table = np.full(len(characters), _SPACE, np.uint32)
    table[is_alnum] = [
        ord(character.casefold()[0]) for character in characters[is_alnum].tolist()
    ]
    table[ord(_SEPARATOR)] = ord(_SEPARATOR)
    return table
