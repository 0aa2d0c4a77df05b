"""Node allocation and customer reallocation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    percentile_approx,
    struct,
    when,
)

from countinghouse.functions.dates import OPEN_END_DATE
from countinghouse.functions.numbers import rounded_mean
from countinghouse.operators.histories import detect_state_changes
from countinghouse.operators.intervals import resolve_effective_periods, merge_periods
from countinghouse.operators.markov import compute_stationary_distribution
from countinghouse.operators.skew import preaggregate_hot_keys

NODE_KEY_COLUMNS = ["region_id", "node_id"]
PERIOD_COLUMNS = ["customer_id", *NODE_KEY_COLUMNS, "start_date", "end_date"]
# Allocation duration quantiles, keyed by output column name.
QUANTILES = {"median_days": 0.5, "p80_days": 0.8, "p95_days": 0.95}


def total_nodes(allocations: DataFrame) -> DataFrame:
    """Count distinct nodes across all regions, including the null region."""
    return nodes_per_region(allocations).agg(
        F.sum("distinct_nodes").alias("total_nodes")
    )


def nodes_per_region(allocations: DataFrame) -> DataFrame:
    """Count node allocations (including duplicates) and distinct nodes per region."""
    return (
        allocations.groupBy("region_id")
        .agg(
            count("node_id").alias("node_count"),
            count_distinct("node_id").alias("distinct_nodes"),
        )
        .orderBy("region_id")
    )


def customers_per_region(allocations: DataFrame) -> DataFrame:
    """Count distinct customers per region. A customer counts in every region they were ever in."""
    customer_count = count_distinct("customer_id").alias("customer_count")
    return allocations.groupBy("region_id").agg(customer_count).orderBy("region_id")


def avg_reallocation_days(allocations: DataFrame) -> DataFrame:
    """Compute the mean duration of closed periods, rounded to whole days.

    Rows that differ only in region are deduplicated. Adjacent periods on the same node are not
    merged; see :func:`node_stays` for that.
    """
    periods = _filter_closed_periods(allocations).select(
        "customer_id", "node_id", "start_date", "end_date"
    )
    return periods.distinct().agg(
        rounded_mean(_period_length_days()).alias("avg_reallocation_days")
    )


def reallocation_percentiles(
    allocations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute the count and median, p80 and p95 duration of distinct closed periods per region.

    Percentiles are approximated with a mergeable sketch; the rank error is at most ``1 / accuracy``.
    """
    quantile_values = percentile_approx(
        _period_length_days().cast("bigint"), list(QUANTILES.values()), accuracy
    )
    percentiles = [
        quantile_values[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    periods = _filter_closed_periods(allocations).select(PERIOD_COLUMNS).distinct()
    return periods.groupBy("region_id").agg(
        count("*").alias("period_count"), *percentiles
    )


def node_stays(allocations: DataFrame) -> DataFrame:
    """Merge each customer's duplicate, overlapping or adjacent periods on a node into stays.

    Rows that contain a null or end before they start are ignored. ``stay_days`` is null for
    open-ended stays.
    """
    stays = merge_periods(
        filter_valid_periods(allocations), ["customer_id", *NODE_KEY_COLUMNS]
    )
    return stays.select(
        "customer_id",
        *NODE_KEY_COLUMNS,
        col("start_date").alias("stay_start"),
        col("end_date").alias("stay_end"),
        when(col("end_date") != OPEN_END_DATE, _period_length_days())
        .cast("bigint")
        .alias("stay_days"),
        "period_count",
    )


def build_daily_node_assignments(
    allocations: DataFrame, months: DataFrame
) -> DataFrame:
    """Resolve one node per customer for each day of ``months``.

    The result has the format of :func:`resolve_effective_periods`. Where allocations overlap, the
    latest start date takes precedence, with ties broken by the smallest region and node ids.
    """

    def keep_longest_per_start(hot_key_rows: DataFrame) -> DataFrame:
        grouped = hot_key_rows.groupBy("customer_id", *NODE_KEY_COLUMNS, "start_date")
        return grouped.agg(F.max("end_date").alias("end_date"))

    periods = preaggregate_hot_keys(
        filter_valid_periods(allocations), ["customer_id"], keep_longest_per_start
    )
    precedence = [desc("start_date"), *map(asc, NODE_KEY_COLUMNS)]
    return resolve_effective_periods(periods, ["customer_id"], months, precedence)


def node_flow_rank(allocations: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each node's inbound transition count and steady-state share of customers.

    A transition is a pair of consecutive allocations of a customer to different nodes. The share is
    the node's PageRank in the transition graph.
    """
    valid_allocations = allocations.dropna(subset=[*NODE_KEY_COLUMNS, "start_date"])
    transitions = (
        detect_state_changes(
            valid_allocations, ["customer_id"], "start_date", NODE_KEY_COLUMNS
        )
        .groupBy(
            col("previous").alias("source"), struct(*NODE_KEY_COLUMNS).alias("target")
        )
        .count()
    )
    return compute_stationary_distribution(transitions, damping).select(
        "state.*", "moves_in", "share"
    )


def add_allocated_flag(customers: DataFrame, allocations: DataFrame) -> DataFrame:
    """Flag each customer row as ``allocated`` if it has any allocation, valid or not."""
    allocated = (
        allocations.select("customer_id").distinct().withColumn("allocated", lit(True))
    )
    return customers.join(allocated, "customer_id", "left").fillna({"allocated": False})


def filter_valid_periods(allocations: DataFrame) -> DataFrame:
    """Return allocations that have no nulls and cover at least one day."""
    has_node_key = col("region_id").isNotNull() & col("node_id").isNotNull()
    return allocations.filter(
        has_node_key & (col("start_date") <= col("end_date"))
    ).select(PERIOD_COLUMNS)


def _filter_closed_periods(allocations: DataFrame) -> DataFrame:
    return allocations.filter(
        col("start_date").isNotNull() & (col("end_date") != OPEN_END_DATE)
    )


def _period_length_days() -> Column:
    return datediff("end_date", "start_date")
