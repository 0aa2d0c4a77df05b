"""Bank report job."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.bank import BUSINESS, INPUTS, balances, nodes, transactions
from countinghouse.plans.summary import count_table_rows
from countinghouse.sources.inputs import read_tables
from countinghouse.sources.store import open_store


def bank_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine result tables for nodes, transaction activity and balances."""
    ledger, allocations = read_tables(spark, data_dir, *INPUTS)
    # Submit the slowest jobs first so that shorter ones can use the remaining capacity.
    builders = {
        "bank_closing_balance": lambda: balances.closing_balance(ledger),
        "bank_active_customers": lambda: transactions.active_by_month_of_year(ledger),
        "bank_customer_month_ratio": lambda: transactions.customer_month_ratio(
            ledger, allocations
        ),
        "bank_avg_deposits": lambda: transactions.avg_deposits(ledger),
        "bank_txn_summary": lambda: transactions.txn_summary(ledger),
        "bank_avg_reallocation_days": lambda: nodes.avg_reallocation_days(allocations),
        "bank_customers_per_region": lambda: nodes.customers_per_region(allocations),
        "bank_nodes_per_region": lambda: nodes.nodes_per_region(allocations),
        "bank_total_nodes": lambda: nodes.total_nodes(allocations),
    }
    return count_table_rows(
        open_store(spark, output_dir, BUSINESS).replace_all(builders)
    )
