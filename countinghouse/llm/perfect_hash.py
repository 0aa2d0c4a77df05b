"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countinghouse.llm.arrays import hash_bytes, mix64


class PerfectHash:
    """Maps each of n keys to a unique slot from 0 to n - 1, with single-probe lookup.

    Keys are hashed into n buckets. A multi-key bucket stores the first seed that maps all its keys
    to free slots. A single-key bucket stores a remaining free slot, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        hashes, num_keys = hash_bytes(keys), len(keys)
        if not num_keys or len(np.unique(hashes)) < num_keys:
            raise ValueError("A perfect hash needs one key or more, all different")
        self.keys = keys
        self.seeds = np.zeros(num_keys, np.int64)
        buckets = (hashes % num_keys).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(num_keys, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            pending = pending[np.argsort(buckets[pending])].reshape(-1, bucket_size)
            for seed in count(1):
                if not len(pending):
                    break
                slots = self._displace(hashes[pending], np.int64(seed))
                slot_counts = np.bincount(slots.ravel(), minlength=num_keys) + occupied
                placed = (slot_counts[slots] == 1).all(axis=1)
                self.seeds[buckets[pending[placed, 0]]], occupied[slots[placed]] = (
                    seed,
                    True,
                )
                pending = pending[~placed]
        self.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        self.numbers = np.argsort(self.slots(keys))

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return each value's slot. Values outside the key set map to an arbitrary key's slot."""
        hashes = hash_bytes(values)
        seeds = self.seeds[hashes % len(self.keys)]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in ``keys``, or -1 if it is not found."""
        indices = self.numbers[self.slots(values)]
        return np.where(
            np.asarray(pc.equal(self.keys.take(indices), values)), indices, -1
        )

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % len(self.keys)).astype(
            np.int64
        )
