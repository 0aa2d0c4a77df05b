"""Detect hot keys that are too large for one task, and process their rows separately.

Hot keys are detected from a sample when a query is built. The sample affects only routing:
every row is processed either way, and results never depend on it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from countinghouse.session import get_shuffle_partitions
from countinghouse.sources.filesystem import (
    UNKNOWN_BYTES,
    get_input_bytes,
    get_plan_fingerprint,
)

# A key is hot if it exceeds one share: 1 / SHARES_PER_PARTITION of an average shuffle partition.
SHARES_PER_PARTITION = 4
# Target number of sampled rows per share. A key needs more than half this many to be hot.
SAMPLED_ROWS_PER_SHARE = 100
# Assumed size of a stored row, used to estimate the initial sampling fraction.
ASSUMED_ROW_BYTES = 10

Transform = Callable[[DataFrame], DataFrame]

_hot_key_cache: dict[SparkSession, dict] = {}


@contextmanager
def sharing_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Cache hot key detection per table and key within the block, across steps and threads."""
    _hot_key_cache[spark] = {}
    try:
        yield
    finally:
        _hot_key_cache.pop(spark, None)


def find_hot_keys(rows: DataFrame, keys: list[str]) -> Column | None:
    """Eagerly sample the rows and return a predicate matching hot keys, or None if there are none.

    The predicate applies to any table with the key columns. There are fewer hot keys than shares
    regardless of input size, and they are detected regardless of compression ratio. Null is treated
    like any other key.
    """
    session_cache = _hot_key_cache.get(rows.sparkSession)
    if session_cache is None:
        return _search(rows, keys)
    cache_key = get_plan_fingerprint(rows.select(*keys)), *keys
    lock, cached_search = session_cache.setdefault(
        cache_key, (Lock(), cache(partial(_search, rows, keys)))
    )
    with lock:
        return cached_search()


def _search(rows: DataFrame, keys: list[str]) -> Column | None:
    num_shares = get_shuffle_partitions(rows.sparkSession) * SHARES_PER_PARTITION
    target_rows = num_shares * SAMPLED_ROWS_PER_SHARE
    input_bytes = get_input_bytes(rows)
    # Equal numbers of different widths hash differently, so cast keys to the sampled table's types.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))

    def sample_top_keys(fraction: float) -> tuple[dict[int, int], int]:
        sample = rows.select(*keys).sample(min(fraction, 1.0), seed=0)
        # The rollup adds the total sample size under a null hash.
        counts = sample.select(key_hash.alias("hash")).rollup("hash").count()
        counts = dict(counts.orderBy(desc("count"), "hash").limit(num_shares).collect())
        return counts, counts.pop(None, 0)

    fraction = (
        target_rows * ASSUMED_ROW_BYTES / max(input_bytes, 1)
        if input_bytes < UNKNOWN_BYTES
        else 1.0
    )
    counts, sample_size = sample_top_keys(fraction)
    while fraction < 1 and sample_size < target_rows / 2:
        fraction *= target_rows / max(sample_size, 1)
        counts, sample_size = sample_top_keys(fraction)
    threshold = max(sample_size / num_shares, SAMPLED_ROWS_PER_SHARE / 2)
    hot_hashes = [
        hash_value for hash_value, count in counts.items() if count > threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def route_hot_keys(
    rows: DataFrame, keys: list[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, and union the results.

    ``ordinary`` may shuffle all of a key's rows to one task, which is usually the cheaper plan.
    ``hot`` must not.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def preaggregate_hot_keys(
    rows: DataFrame, keys: list[str], aggregate: Transform
) -> DataFrame:
    """Pre-aggregate the rows of hot keys only, so that every key then fits in one task.

    ``aggregate`` combines rows without changing their schema or meaning, for example into daily
    sums. Applying it to all keys would cost a second full shuffle and barely reduce the row count.
    """
    return route_hot_keys(rows, keys, ordinary=lambda df: df, hot=aggregate)


def deduplicate_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate hot keys via :func:`preaggregate_hot_keys`, for steps unaffected by duplicates."""
    return preaggregate_hot_keys(rows, keys, lambda hot_df: hot_df.distinct())
