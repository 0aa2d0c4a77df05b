"""Daily balances per node. A reallocated customer's balance moves to their new node."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    getbit,
    greatest,
    last,
    lead,
    lit,
    sequence,
    shiftleft,
    stack,
    struct,
    when,
)

from countinghouse.bank.balances import build_postings
from countinghouse.bank.nodes import NODE_KEY_COLUMNS, build_daily_node_assignments
from countinghouse.functions.dates import month_start
from countinghouse.sources.scratch import materialize

METRIC_COLUMNS = ("customer_count", "funds_held", "overdraft")


def node_holdings(ledger: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute each node's end-of-day customer count, total positive balance and total overdraft.

    A customer is counted from their first transaction through the ledger's last day, on the node
    given by :func:`build_daily_node_assignments`, or under null ids if unassigned. To avoid a row
    per customer per day, deltas are aggregated per node and the running totals are forward-filled.
    """
    date_range = ledger.agg(
        F.min("txn_date").alias("first"), F.max("txn_date").alias("last")
    )
    date_range = materialize(date_range, "ledger-span")
    months = sequence(month_start("first"), "last", expr("INTERVAL 1 MONTH"))
    assignments = build_daily_node_assignments(
        allocations, date_range.select(explode(months).alias("month"))
    )

    balance, sign = col("balance"), col("sign")
    amounts = lit(1), greatest(balance, lit(0)), greatest(-balance, lit(0))
    boundary_events = stack(lit(2), lit(1), "day", lit(-1), "until").alias(
        "sign", "day"
    )
    deltas = (
        _build_balance_intervals(build_postings(ledger), assignments)
        .select("node.*", "balance", boundary_events)
        .groupBy(*NODE_KEY_COLUMNS, "day")
        .agg(
            *(
                F.sum(sign * amount).alias(name)
                for name, amount in zip(METRIC_COLUMNS, amounts)
            )
        )
        .withColumn("last", date_range.select("last").scalar())
        .filter(col("day") <= col("last"))
    )
    # Each window partition has at most one row per day.
    node_window = Window.partitionBy(*NODE_KEY_COLUMNS).orderBy("day")
    valid_to = coalesce(date_sub(lead("day").over(node_window), 1), "last")
    return (
        deltas.withColumns(
            {name: F.sum(name).over(node_window) for name in METRIC_COLUMNS}
        )
        .withColumn("last", valid_to)
        .filter(col("customer_count") > 0)
        .select(
            explode(sequence("day", "last")).alias("balance_date"),
            *NODE_KEY_COLUMNS,
            *METRIC_COLUMNS
        )
    )


def _build_balance_intervals(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each customer's ``node`` and ``balance`` over intervals ``[day, until)``."""
    transition_mask = col("days").bitwiseXOR(shiftleft("days", 1))
    transition_days = F.filter(
        sequence(lit(1), lit(32)), lambda day: getbit(transition_mask, day) == 1
    )
    is_start = getbit("days", "edge") == 1
    node_events = assignments.withColumn("edge", explode(transition_days)).select(
        "customer_id",
        date_add("month_start", col("edge") - 1).alias("day"),
        is_start.alias("arrives"),
        struct(
            *(when(is_start, col(name)).alias(name) for name in NODE_KEY_COLUMNS)
        ).alias("node"),
    )
    txn_events = postings.select(
        "customer_id", col("txn_date").alias("day"), "net_amount"
    )
    # Within a day, assignment ends sort before starts, so the last row holds the end-of-day state.
    customer_window = Window.partitionBy("customer_id").orderBy("day", "arrives")
    cumulative_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        node_events.unionByName(txn_events, allowMissingColumns=True)
        .select(
            "day",
            lead("day").over(customer_window).alias("until"),
            last("node", ignorenulls=True).over(cumulative_window).alias("node"),
            F.sum("net_amount").over(cumulative_window).alias("balance"),
        )
        .filter(col("balance").isNotNull() & ~col("day").eqNullSafe(col("until")))
    )
