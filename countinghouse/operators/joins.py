"""Skew-aware joins from large fact tables to lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from countinghouse.operators.skew import find_hot_keys
from countinghouse.session import get_shuffle_partitions, get_size_setting
from countinghouse.sources.filesystem import get_input_bytes

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Lookups up to this size are broadcast even when auto-broadcast is disabled, because shuffling
# an entire fact table to join a hundred rows is never worthwhile.
TINY_LOOKUP_SETTING = "spark.countinghouse.tinyLookupSize"
TINY_LOOKUP_DEFAULT = "32k"
# Maximum salt buckets per key in a fan-out join; the right side is replicated to each.
MAX_FAN_OUT_BLOCKS = 256


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum input size, in bytes, at which a whole table is broadcast."""
    tiny_lookup_bytes = get_size_setting(
        spark, TINY_LOOKUP_SETTING, TINY_LOOKUP_DEFAULT
    )
    return max(get_size_setting(spark, BROADCAST_SETTING), tiny_lookup_bytes)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup that has one row per key and no more rows than its source data.

    The lookup is broadcast if it is within :func:`get_broadcast_threshold`. Otherwise only its rows
    for the facts' hot keys are broadcast, so those facts avoid the shuffle and the rest use a
    shuffle join. Unlike adaptive query execution's skew handling, this also works when the lookup
    is an aggregate or the join feeds an aggregation on the same key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be the kept side of a {how} join")
    if get_input_bytes(lookup) <= get_broadcast_threshold(lookup.sparkSession):
        return facts.join(broadcast(lookup), keys, how)
    is_hot = find_hot_keys(facts, keys)
    if is_hot is None:
        return facts.join(lookup, keys, how)
    shuffle_joined = facts.filter(~is_hot).join(lookup, keys, how)
    broadcast_joined = facts.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), keys, how
    )
    return shuffle_joined.unionByName(broadcast_joined)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Perform a salted many-to-many left join, for output that is much larger than the input.

    Left rows are salted by a hash of ``salt_col``, and right rows are replicated to every salt
    bucket. The partition count is fixed because adaptive query execution sees only the small input
    and would coalesce all the work into one task.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_buckets = min(num_partitions, MAX_FAN_OUT_BLOCKS)
    salted = left.withColumn("_block", pmod(F.hash(salt_col), lit(num_buckets)))
    replicated = right.withColumn(
        "_block", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    join_keys = [key, "_block"]
    # Force a sort-merge join: Spark's size estimate ignores replication and would allow a broadcast.
    joined = salted.repartition(num_partitions, *join_keys).join(
        replicated.hint("merge"), join_keys, "left"
    )
    return joined.drop("_block")
