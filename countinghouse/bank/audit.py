"""Data quality checks for ledger and allocation rows that the analyses skip or must interpret."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, isnull

from countinghouse.bank.nodes import add_allocated_flag
from countinghouse.bank.transactions import TXN_TYPES, is_txn_type
from countinghouse.operators.checks import find_check_failures, store_check_failures
from countinghouse.sources.store import TableStore

CHECK_NAMES = (
    "undated_transaction",
    "unknown_type",
    "no_amount",
    "negative_amount",
    "unallocated_customer",
    "repeated_period",
    "incomplete_period",
    "ends_before_start",
)


def audit_inputs(
    ledger: DataFrame, allocations: DataFrame, store: TableStore
) -> DataFrame:
    """Write each input's failing rows to an audit table and return the failure count per check."""
    table_builders = {
        "audit_ledger": lambda: find_invalid_transactions(ledger),
        "audit_customers": lambda: find_unallocated_customers(ledger, allocations),
        "audit_allocations": lambda: find_invalid_allocations(allocations),
    }
    return store_check_failures(store, table_builders, CHECK_NAMES)


def find_invalid_transactions(ledger: DataFrame) -> DataFrame:
    """Return one row per transaction and failed check. Balances treat unknown types as debits."""
    return find_check_failures(
        ledger,
        ledger.columns,
        undated_transaction=col("txn_date").isNull(),
        unknown_type=col("txn_type").isNull() | ~is_txn_type(*TXN_TYPES),
        no_amount=col("txn_amount").isNull(),
        negative_amount=col("txn_amount") < 0,
    )


def find_unallocated_customers(ledger: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return customers who have ``transactions`` but were never allocated to a node."""
    customers = ledger.groupBy("customer_id").agg(count("*").alias("transactions"))
    flagged = add_allocated_flag(customers, allocations)
    return find_check_failures(
        flagged, customers.columns, unallocated_customer=~col("allocated")
    )


def find_invalid_allocations(allocations: DataFrame) -> DataFrame:
    """Return one row per distinct allocation and failed check, with its row count in ``copies``."""
    deduplicated = allocations.groupBy(*allocations.columns).agg(
        count("*").alias("copies")
    )
    return find_check_failures(
        deduplicated,
        deduplicated.columns,
        repeated_period=col("copies") > 1,
        incomplete_period=greatest(*map(isnull, allocations.columns)),
        ends_before_start=col("end_date") < col("start_date"),
    )
