"""Check consistency and referential integrity across the delivery feeds.

The analyses join these feeds, so they silently drop unmatched rows and may count an order as
delivered in one report but not in another. The audit identifies those rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from countinghouse.operators.checks import (
    find_check_failures,
    flag_known_keys,
    store_check_failures,
)
from countinghouse.pizza.orders import summarize_orders
from countinghouse.sources.store import TableStore

CHECK_NAMES = (
    "line_without_dispatch",
    "unknown_pizza",
    "rating_without_order",
    "dispatch_without_lines",
    "unknown_runner",
    "cancelled_with_pickup",
    "uncancelled_without_pickup",
    "pickup_before_order",
)


def audit_feeds(
    lines: DataFrame,
    dispatch: DataFrame,
    ratings: DataFrame,
    runners: DataFrame,
    recipes: DataFrame,
    store: TableStore,
) -> DataFrame:
    """Write each feed's failing rows to a table, and return the failed row count per check."""
    tables = {
        "audit_lines": lambda: find_invalid_lines(lines, dispatch, recipes),
        "audit_ratings": lambda: find_invalid_ratings(ratings, lines),
        "audit_dispatch": lambda: find_invalid_dispatch(dispatch, lines, runners),
    }
    return store_check_failures(store, tables, CHECK_NAMES)


def find_invalid_lines(
    lines: DataFrame, dispatch: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return order lines with no dispatch record or an unknown pizza, once per failed check."""
    flagged = flag_known_keys(lines, dispatch, "order_id", "reported")
    flagged = flag_known_keys(flagged, recipes, "pizza_id", "on_menu")
    return find_check_failures(
        flagged,
        lines.columns,
        line_without_dispatch=~col("reported"),
        unknown_pizza=~col("on_menu"),
    )


def find_invalid_ratings(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return submitted ratings that have no matching order."""
    flagged = flag_known_keys(ratings, summarize_orders(lines), "order_id", "ordered")
    return find_check_failures(
        flagged, ratings.columns, rating_without_order=~col("ordered")
    )


def find_invalid_dispatch(
    dispatch: DataFrame, lines: DataFrame, runners: DataFrame
) -> DataFrame:
    """Return dispatch records that are inconsistent internally or with orders or runners.

    A record appears once per failed check.
    """
    flagged = flag_known_keys(dispatch, runners, "runner_id", "registered")
    is_cancelled = col("cancellation").isNotNull()
    is_picked_up = col("pickup_time").isNotNull()
    return find_check_failures(
        flagged.join(summarize_orders(lines), "order_id", "left"),
        dispatch.columns,
        dispatch_without_lines=col("line_count").isNull(),
        unknown_runner=~col("registered"),
        cancelled_with_pickup=is_cancelled & is_picked_up,
        uncancelled_without_pickup=~is_cancelled & ~is_picked_up,
        pickup_before_order=col("pickup_time") < col("order_time"),
    )
