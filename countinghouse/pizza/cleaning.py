"""Clean the raw order and dispatch feeds into the tables that the analyses read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline_outer

from countinghouse.functions.text import (
    blank_to_null,
    parse_id_list,
    parse_leading_decimal,
    parse_leading_integer,
    parse_strict_timestamp,
)
from countinghouse.operators.ranking import add_group_row_number

LINES_TABLE = "prep_customer_orders"
DISPATCH_TABLE = "prep_runner_orders"
CHANGES_TABLE = "prep_order_changes"

# An order line's two topping id lists, and the columns that together define its pizza variant.
TOPPING_LIST_COLUMNS = ["exclusions", "extras"]
VARIANT_COLUMNS = ["pizza_id", *TOPPING_LIST_COLUMNS]


def clean_lines(customer_orders: DataFrame) -> DataFrame:
    """Trim the topping lists of each order line and normalise missing-value placeholders to null."""
    return customer_orders.withColumns(
        {name: blank_to_null(name) for name in TOPPING_LIST_COLUMNS}
    )


def clean_dispatch(dispatch_feed: DataFrame) -> DataFrame:
    """Parse pickup time, distance (kilometres) and duration (minutes) into typed columns.

    Units are ignored, and unparseable text becomes null. Columns are cleaned independently, so
    zero and negative values are preserved and a cancelled order keeps its pickup time.
    """
    return dispatch_feed.withColumns(
        {
            "pickup_time": parse_strict_timestamp("pickup_time"),
            "distance": parse_leading_decimal("distance", 8, 2),
            "duration": parse_leading_integer("duration"),
            "cancellation": blank_to_null("cancellation"),
        }
    )


def filter_uncancelled(dispatch: DataFrame) -> DataFrame:
    """Return the rows of orders that were not cancelled, whether or not they were picked up."""
    return dispatch.filter(col("cancellation").isNull())


def is_completed_trip() -> Column:
    """Return a predicate for picked-up, uncancelled orders with positive distance and duration."""
    has_positive_metrics = (col("distance") > 0) & (col("duration") > 0)
    return (
        col("cancellation").isNull()
        & col("pickup_time").isNotNull()
        & has_positive_metrics
    )


def explode_topping_changes(lines: DataFrame) -> DataFrame:
    """Explode order lines so that each row has at most one excluded and one extra topping id.

    The two lists are zipped, so a line produces one row per id in its longer list, and at least
    one. Lines have no primary key, so ``row_num`` numbers them within each order, sorted by their
    column values to be deterministic across runs.
    """
    projected = lines.select("order_id", *VARIANT_COLUMNS, "customer_id")
    numbered = add_group_row_number(projected, ["order_id"], "row_num")
    zipped_toppings = arrays_zip(parse_id_list("exclusions"), parse_id_list("extras"))
    return numbered.select(
        "order_id",
        "row_num",
        "customer_id",
        "pizza_id",
        inline_outer(zipped_toppings).alias("exclusions", "extras"),
    )
