"""Transaction activity metrics. Types are matched case-insensitively but are not trimmed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    lower,
    try_divide,
    when,
)

from countinghouse.bank.nodes import add_allocated_flag
from countinghouse.functions.dates import month_name, month_start
from countinghouse.functions.numbers import (
    WIDE_INTEGER_TYPE,
    bit_mask,
    percent,
    rounded_mean,
    sum_or_zero,
)

DEPOSIT = "deposit"
PURCHASE = "purchase"
WITHDRAWAL = "withdrawal"
TXN_TYPES = (DEPOSIT, PURCHASE, WITHDRAWAL)


def is_txn_type(*types: str) -> Column:
    """Return whether the lowercased ``txn_type`` is one of ``types``."""
    return lower("txn_type").isin(*types)


def filter_dated_transactions(ledger: DataFrame) -> DataFrame:
    """Return transactions with a non-null ``txn_date``."""
    return ledger.filter(col("txn_date").isNotNull())


def txn_summary(ledger: DataFrame) -> DataFrame:
    """Compute the transaction count and total amount per type, with no sign adjustment."""
    return (
        ledger.groupBy(lower("txn_type").alias("txn_type"))
        .agg(count("*").alias("count"), F.sum("txn_amount").alias("total_amount"))
        .orderBy("txn_type")
    )


def avg_deposits(ledger: DataFrame) -> DataFrame:
    """Average each depositor's deposit count, mean amount and total, rounded to integers.

    Depositors are weighted equally, so a few high-volume accounts do not dominate the mean amount.
    """
    depositors = (
        ledger.filter(is_txn_type(DEPOSIT))
        .groupBy("customer_id")
        .agg(
            count("*").alias("deposits"),
            count("txn_amount").alias("amounts"),
            F.sum("txn_amount").alias("total"),
        )
    )
    customer_mean = try_divide(col("total").cast("decimal(20,0)"), "amounts").cast(
        "decimal(35,15)"
    )
    # Repeating decimals such as 1/3 lose precision, which can push an exact .5 just below the
    # rounding boundary. The inner round corrects for this.
    mean_of_means = F.round(F.round(avg(customer_mean), 13)).cast("bigint")
    return depositors.agg(
        rounded_mean("deposits").alias("avg_deposit_count"),
        mean_of_means.alias("avg_deposit_amount"),
        rounded_mean(col("total").cast(WIDE_INTEGER_TYPE)).alias("avg_deposit_total"),
    )


def active_by_month_of_year(ledger: DataFrame) -> DataFrame:
    """Count customers with multiple deposits and any spending per month, combining all years."""
    return (
        _count_active_customers(ledger, F.month("txn_date"))
        .withColumn("month", month_name(col("month")))
        .withColumnRenamed("month", "current_month")
    )


def active_by_calendar_month(ledger: DataFrame) -> DataFrame:
    """Count customers with multiple deposits and any spending per year and month."""
    active_counts = _count_active_customers(
        filter_dated_transactions(ledger), month_start("txn_date")
    )
    return active_counts.withColumnRenamed("month", "month_start")


def customer_month_ratio(ledger: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute allocated customers' distinct active months of the year per 100 transactions.

    Undated transactions count as a thirteenth month. Each customer's months are stored as a
    bitmask, so the ledger is scanned once and aggregated to one row per customer before the join.
    """
    month_bit = bit_mask(coalesce(F.month("txn_date"), lit(0)))
    customers = ledger.groupBy("customer_id").agg(
        count("*").alias("transactions"), bit_count(bit_or(month_bit)).alias("months")
    )
    active_month_count = sum_or_zero(when(col("allocated"), col("months")))
    return add_allocated_flag(customers, allocations).agg(
        percent(active_month_count, F.sum("transactions"), 2).alias(
            "percentage_of_customers"
        )
    )


def monthly_customers(ledger: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Count transactions per month and estimate monthly and cumulative distinct customers.

    Only one HyperLogLog sketch per month and task is shuffled. The standard error is about
    ``1.04 / sqrt(2 ** precision_bits)``, which is 0.6% by default.
    """
    sketch = hll_sketch_agg("customer_id", precision_bits)
    # The unpartitioned window processes only one row per month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))

    def estimate_cardinality(sketch_col: str) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on row order.
        return hll_sketch_estimate(hll_union(sketch_col, sketch_col))

    return (
        filter_dated_transactions(ledger)
        .groupBy(month_start("txn_date").alias("month_start"))
        .agg(count("*").alias("txn_count"), sketch.alias("sketch"))
        .withColumn("sketch_so_far", cumulative_sketch)
        .select(
            "month_start",
            "txn_count",
            estimate_cardinality("sketch").alias("monthly_customers"),
            estimate_cardinality("sketch_so_far").alias("customers_to_date"),
        )
    )


def _count_active_customers(ledger: DataFrame, month: Column) -> DataFrame:
    is_active = (count_if(is_txn_type(DEPOSIT)) > 1) & bool_or(
        is_txn_type(PURCHASE, WITHDRAWAL)
    )
    return (
        ledger.groupBy("customer_id", month.alias("month"))
        .agg(is_active.alias("is_active"))
        .filter("is_active")
        .groupBy("month")
        .agg(count("*").alias("customer_count"))
        .orderBy("month")
    )
