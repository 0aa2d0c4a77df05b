"""Data quality checks for sales that the analyses exclude or cannot attribute to a customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from countinghouse.operators.checks import find_check_failures, store_check_failures
from countinghouse.sources.store import TableStore

CHECK_NAMES = (
    "no_card",
    "undated",
    "not_on_menu",
    "unpriced",
    "member_without_join_date",
)


def audit_sales(purchases: DataFrame, store: TableStore) -> DataFrame:
    """Write invalid sales to an audit table and return the failure count per check."""
    return store_check_failures(
        store, {"audit_sales": lambda: find_invalid_sales(purchases)}, CHECK_NAMES
    )


def find_invalid_sales(purchases: DataFrame) -> DataFrame:
    """Return sales missing a customer ID, order date, menu entry, price or member join date.

    A sale appears once for each check it fails.
    """
    return find_check_failures(
        purchases,
        ["customer_id", "order_date", "product_id"],
        no_card=col("customer_id").isNull(),
        undated=col("order_date").isNull(),
        not_on_menu=~col("on_menu"),
        unpriced=col("on_menu") & col("price").isNull(),
        member_without_join_date=col("enrolled") & col("join_date").isNull(),
    )
