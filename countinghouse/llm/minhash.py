"""Shingling, MinHash signatures and a sequential Bayesian test for pruning candidate pairs."""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countinghouse.llm.arrays import (
    hash_bytes,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_rows,
    concat_ranges,
    runs,
    is_run_start,
    unpack_rows,
)
from countinghouse.llm.words import tokenize_on_whitespace

# Number of shingles hashed or counted per batch.
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles are similar if their Jaccard similarity is at least
    ``percent``. A signature has ``hashes`` 16-bit values, and candidate pairs match on a full band
    of ``band_rows`` values. Signatures are compared ``batch`` values at a time, and a pair is
    pruned once its posterior probability of being similar falls below ``miss_probability``.
    With the defaults, banding also has a false negative rate of one in a million at the threshold,
    and a lower rate above it.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 256
    band_rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must be from 1 to 99, and miss_probability between 0 and 1"
            )
        if self.hashes % self.batch or not 0 < self.band_rows <= self.hashes:
            raise ValueError(
                "hashes must be a multiple of batch, and band_rows or more"
            )

    @property
    def bands(self) -> int:
        """The number of complete bands in a signature."""
        return self.hashes // self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = tokenize_on_whitespace(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
        padding = self.shingle_words - 1
        word_counts = np.bincount(words.owners, minlength=len(texts))
        offsets = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = hash_bytes(words.vocabulary)[
            words.entries
        ]
        shingles = padded[: offsets[-1]]
        for shift in range(1, self.shingle_words):
            shingles = mix64(shingles) + padded[shift : shift + offsets[-1]]
        sizes = np.maximum(word_counts - padding, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + size])
            for start, size in zip(offsets, sizes)
        )
        return [values[is_run_start(values)] for values in sorted_shingles]

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, shingle set digest and MinHash signature."""
        sets = self.shingle_sets(texts)
        multipliers = mix64(np.arange(self.hashes)).astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.hashes), 2**32 - 1, np.uint32)
        for shingles, signature in zip(sets, min_hashes):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), SHINGLE_BATCH_SIZE):
                permuted = (
                    values[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        signatures = (min_hashes >> 1).astype(np.uint16).ravel()
        return [
            [len(shingles) for shingles in sets],
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            pack_rows(signatures, np.arange(len(sets) + 1) * self.hashes),
        ]

    def fewest_matches(self) -> list[int]:
        """Return the minimum match count a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for
        the similarity. Its mass above the threshold t equals the probability of at most m
        successes in n + 1 trials with success probability t.
        """
        log_p_match = math.log(self.percent / 100)
        log_p_mismatch = math.log(1 - self.percent / 100)

        def compute_min_matches(trials: int) -> int:
            pmf = (
                math.exp(
                    math.log(math.comb(trials, m))
                    + m * log_p_match
                    + (trials - m) * log_p_mismatch
                )
                for m in range(trials)
            )
            return sum(cdf < self.miss_probability for cdf in accumulate(pmf))

        return [
            compute_min_matches(n + 1)
            for n in range(self.batch, self.hashes + 1, self.batch)
        ]

    def are_similar(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
        sets = self.shingle_sets(encoded.dictionary)

        def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
            union_size = np.count_nonzero(
                is_run_start(np.sort(np.concatenate([a, b]), kind="stable"))
            )
            return (
                union_size > 0
                and 100 * (len(a) + len(b) - union_size) >= self.percent * union_size
            )

        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        return np.array([is_similar(sets[a], sets[b]) for a, b in pairs], bool)

    def similar_pairs(self, texts: pa.Array) -> np.ndarray:
        """Return a 2 x N array of index pairs whose exact Jaccard similarity meets the threshold.

        Intended for small inputs. Intersection sizes are computed by multiplying the text-shingle
        incidence matrix by its transpose.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(values) for values in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        is_first = is_run_start(shingles[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        rows = lengths_to_row_indices(sizes)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared])
        intersections = np.zeros((len(sets), len(sets)))
        for start, stop in pairwise(runs(columns // SHINGLE_BATCH_SIZE)[1]):
            incidence = np.zeros((len(sets), SHINGLE_BATCH_SIZE), np.float32)
            incidence[rows[start:stop], columns[start:stop] % SHINGLE_BATCH_SIZE] = 1
            intersections += incidence @ incidence.T
        is_similar = 100 * intersections >= self.percent * np.maximum(
            sizes + sizes[:, None] - intersections, 1
        )
        return np.array(np.nonzero(np.triu(is_similar, 1)))


class SequentialPairTest:
    """Sequential Bayesian test for pairs of signatures, which are referenced by index."""

    def __init__(
        self, minhash: MinHash, fewest: list[int], sizes: pa.Array, signatures: pa.Array
    ):
        self.minhash = minhash
        self.fewest = fewest
        self.sizes = sizes.to_numpy()
        self.signatures = unpack_rows(signatures, np.uint16)[0].reshape(
            -1, minhash.hashes
        )

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass the size filter and every batch of the test."""
        sizes = (self.sizes[left], self.sizes[right])
        percent = self.minhash.percent
        candidates = np.flatnonzero(
            100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)
        )
        matches = np.zeros(len(candidates), np.int64)
        batch_bounds = pairwise(range(0, self.minhash.hashes + 1, self.minhash.batch))
        for (start, stop), min_matches in zip(batch_bounds, self.fewest):
            values = self.signatures[:, start:stop]
            matches += (values[left[candidates]] == values[right[candidates]]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair's first matching band, assuming one exists."""
        shape = len(left), self.minhash.bands, self.minhash.band_rows
        is_equal = (self.signatures[left] == self.signatures[right])[
            :, : shape[1] * shape[2]
        ]
        return is_equal.reshape(shape).all(axis=2).argmax(axis=1)
