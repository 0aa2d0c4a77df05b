"""Account balances and cash flows. Undated transactions are excluded, and balances start at 0.

To limit skew, high-volume accounts are pre-aggregated by day or month before being shuffled by
customer, so they cost no more than an account with one transaction per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    lag,
    last_day,
    least,
    lit,
    max_by,
    month,
    when,
)

from countinghouse.bank.nodes import NODE_KEY_COLUMNS, build_daily_node_assignments
from countinghouse.bank.transactions import (
    DEPOSIT,
    filter_dated_transactions,
    is_txn_type,
)
from countinghouse.functions.dates import month_name, month_start
from countinghouse.functions.numbers import percent
from countinghouse.operators.histories import forward_fill_months
from countinghouse.operators.intervals import join_effective_periods
from countinghouse.operators.skew import preaggregate_hot_keys


def signed_amount() -> Column:
    """Return the transaction's balance change: deposits are credits, all other types are debits."""
    amount = coalesce("txn_amount", lit(0))
    return when(is_txn_type(DEPOSIT), amount).otherwise(-amount)


def build_postings(ledger: DataFrame) -> DataFrame:
    """Return dated transactions as ``txn_count`` and ``net_amount``, summed daily for hot keys."""
    entries = filter_dated_transactions(ledger).select(
        "customer_id",
        "txn_date",
        lit(1).alias("txn_count"),
        signed_amount().alias("net_amount"),
    )

    def aggregate_daily(hot_key_rows: DataFrame) -> DataFrame:
        return hot_key_rows.groupBy("customer_id", "txn_date").agg(
            count("*").alias("txn_count"), F.sum("net_amount").alias("net_amount")
        )

    return preaggregate_hot_keys(entries, ["customer_id"], aggregate_daily)


def running_balances(ledger: DataFrame) -> DataFrame:
    """Return the output of :func:`build_postings` with the customer's end-of-day ``balance``."""
    customer_window = Window.partitionBy("customer_id").orderBy("txn_date")
    return build_postings(ledger).withColumn(
        "balance", F.sum("net_amount").over(customer_window)
    )


def closing_balance(ledger: DataFrame) -> DataFrame:
    """Compute each customer's net change and closing balance for every month with a transaction.

    ``prev_net_change`` comes from the customer's previous active month, which may not be adjacent.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        filter_dated_transactions(ledger)
        .groupBy("customer_id", month_start("txn_date").alias("month_start"))
        .agg(
            F.max("txn_date").alias("max_date"),
            F.sum(signed_amount()).alias("net_change"),
        )
        .select(
            "customer_id",
            "month_start",
            month_name(month("month_start")).alias("month_name"),
            "max_date",
            "net_change",
            lag("net_change").over(customer_window).alias("prev_net_change"),
            F.sum("net_change").over(customer_window).alias("closing_balance"),
        )
    )


def month_end_balances(ledger: DataFrame) -> DataFrame:
    """Build monthly statements from each customer's first month through the ledger's last month.

    The lowest balance is the minimum end-of-day balance, so it takes the opening balance into
    account unless there is a transaction on the 1st.
    """
    closing = max_by("balance", "txn_date")
    opening = closing - F.sum("net_amount")
    no_txn_on_first_day = dayofmonth(F.min("txn_date")) > 1
    active_months = (
        running_balances(ledger)
        .groupBy("customer_id", month_start("txn_date").alias("month"))
        .agg(
            opening.alias("opening_balance"),
            closing.alias("closing_balance"),
            least(F.min("balance"), when(no_txn_on_first_day, opening)).alias(
                "lowest_balance"
            ),
        )
    )

    def use_closing_if_inactive(name: str) -> Column:
        return (
            when(col("carried"), col("closing_balance"))
            .otherwise(col(name))
            .alias(name)
        )

    return forward_fill_inactive_months(active_months, ledger).select(
        "customer_id",
        last_day("month").alias("month_end"),
        use_closing_if_inactive("opening_balance"),
        "closing_balance",
        use_closing_if_inactive("lowest_balance"),
    )


def balance_growth(ledger: DataFrame, growth_percent: int = 5) -> DataFrame:
    """Count each month's total and overdrawn accounts, and those that grew over ``growth_percent``.

    Growth is defined only for accounts with a positive opening balance, so those are the
    denominator of ``grew_percent``.
    """
    opening = col("opening_balance")
    closing = col("closing_balance")
    in_credit_count = count_if(opening > 0)
    growth_count = count_if(
        (opening > 0) & ((closing - opening) * 100 > opening * growth_percent)
    )
    return (
        month_end_balances(ledger)
        .groupBy("month_end")
        .agg(
            count("*").alias("accounts"),
            count_if(col("lowest_balance") < 0).alias("overdrawn"),
            in_credit_count.alias("opened_in_credit"),
            growth_count.alias("grew"),
            percent(growth_count, in_credit_count, 2).alias("grew_percent"),
        )
        .orderBy("month_end")
    )


def forward_fill_inactive_months(
    active_months: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Forward-fill each customer's inactive months to the ledger's end, flagged as ``carried``."""
    last_month = ledger.agg(month_start(F.max("txn_date"))).scalar()
    return forward_fill_months(active_months, ["customer_id"], "month", last_month)


def txn_by_node(ledger: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute each node's monthly transaction count, customer count and net flow.

    A transaction is attributed to its customer's node on that date, as resolved by
    :func:`build_daily_node_assignments`. Region and node are both null if there is no match.
    """
    months = (
        filter_dated_transactions(ledger)
        .select(month_start("txn_date").alias("month"))
        .distinct()
    )
    assignments = build_daily_node_assignments(allocations, months)
    return (
        join_effective_periods(
            build_postings(ledger), assignments, ["customer_id"], "txn_date"
        )
        .groupBy(*NODE_KEY_COLUMNS, "month_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("net_amount").alias("net_amount"),
        )
    )
