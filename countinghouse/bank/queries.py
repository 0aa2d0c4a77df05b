"""Entry points for the bank queries. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.bank import (
    BUSINESS,
    audit,
    balances,
    holdings,
    interest,
    nodes,
    segments,
    transactions,
)
from countinghouse.sources.inputs import read_table, read_tables
from countinghouse.sources.schemas import CUSTOMER_NODES, CUSTOMER_TRANSACTIONS
from countinghouse.sources.store import open_store


def total_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct nodes across all regions."""
    return nodes.total_nodes(read_table(spark, data_dir, CUSTOMER_NODES))


def nodes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count allocations and distinct nodes per region."""
    return nodes.nodes_per_region(read_table(spark, data_dir, CUSTOMER_NODES))


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per region."""
    return nodes.customers_per_region(read_table(spark, data_dir, CUSTOMER_NODES))


def avg_reallocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean allocation duration in days."""
    return nodes.avg_reallocation_days(read_table(spark, data_dir, CUSTOMER_NODES))


def reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p80 and p95 allocation duration per region."""
    return nodes.reallocation_percentiles(read_table(spark, data_dir, CUSTOMER_NODES))


def node_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's allocations into continuous stays on a node."""
    return nodes.node_stays(read_table(spark, data_dir, CUSTOMER_NODES))


def node_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's steady-state share of customers under reallocation."""
    return nodes.node_flow_rank(read_table(spark, data_dir, CUSTOMER_NODES))


def txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount per type."""
    return transactions.txn_summary(read_table(spark, data_dir, CUSTOMER_TRANSACTIONS))


def avg_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average deposit count, amount and total across depositors."""
    return transactions.avg_deposits(read_table(spark, data_dir, CUSTOMER_TRANSACTIONS))


def active_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with multiple deposits and any spending per month, combining all years."""
    return transactions.active_by_month_of_year(
        read_table(spark, data_dir, CUSTOMER_TRANSACTIONS)
    )


def active_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with multiple deposits and any spending per year and month."""
    return transactions.active_by_calendar_month(
        read_table(spark, data_dir, CUSTOMER_TRANSACTIONS)
    )


def customer_month_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocated customers' active months per 100 transactions."""
    tables = read_tables(spark, data_dir, CUSTOMER_TRANSACTIONS, CUSTOMER_NODES)
    return transactions.customer_month_ratio(*tables)


def monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts."""
    return transactions.monthly_customers(
        read_table(spark, data_dir, CUSTOMER_TRANSACTIONS)
    )


def closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's closing balance for every month with a transaction."""
    return balances.closing_balance(read_table(spark, data_dir, CUSTOMER_TRANSACTIONS))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's monthly statements, including inactive months."""
    return balances.month_end_balances(
        read_table(spark, data_dir, CUSTOMER_TRANSACTIONS)
    )


def balance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that grew by more than 5%, and overdrawn accounts, per month."""
    return balances.balance_growth(read_table(spark, data_dir, CUSTOMER_TRANSACTIONS))


def monthly_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly interest on daily balances, using an example rate."""
    return interest.monthly_interest(read_table(spark, data_dir, CUSTOMER_TRANSACTIONS))


def txn_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's monthly transaction count, customer count and net flow."""
    tables = read_tables(spark, data_dir, CUSTOMER_TRANSACTIONS, CUSTOMER_NODES)
    return balances.txn_by_node(*tables)


def node_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's end-of-day funds held and overdrafts."""
    tables = read_tables(spark, data_dir, CUSTOMER_TRANSACTIONS, CUSTOMER_NODES)
    return holdings.node_holdings(*tables)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by account usage."""
    return segments.customer_segments(
        read_table(spark, data_dir, CUSTOMER_TRANSACTIONS)
    )


def feed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows that fail data quality checks to audit tables and count failures per check."""
    tables = read_tables(spark, data_dir, CUSTOMER_TRANSACTIONS, CUSTOMER_NODES)
    return audit.audit_inputs(*tables, open_store(spark, output_dir, BUSINESS))
