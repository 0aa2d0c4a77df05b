"""Order volume metrics by pizza type, customer, time and topping changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from countinghouse.functions.dates import weekday_name
from countinghouse.functions.numbers import weighted_count, percent, sum_or_zero
from countinghouse.functions.text import starts_with_nonzero
from countinghouse.operators.joins import lookup_join
from countinghouse.pizza.cleaning import TOPPING_LIST_COLUMNS
from countinghouse.pizza.menu import MEAT_PIZZA, VEGETARIAN_PIZZA


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, so the dispatch join is one-to-one for any order size.

    An order's lines can conflict, so the minimum ``customer_id`` and earliest ``order_time`` are
    used. ``line_count`` counts all lines, and ``named_pizzas`` those with a non-null ``pizza_id``.
    """
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        count("*").alias("line_count"),
        count("pizza_id").alias("named_pizzas"),
    )


def join_dispatch_reports(orders: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Left-join order summaries to dispatch reports, flagging matches as ``reported``.

    An order with duplicate reports gets one row per report, and ``repeated`` flags all but the
    first.
    """
    row_num = row_number().over(Window.partitionBy("order_id").orderBy("pickup_time"))
    reports = dispatch.withColumns({"reported": lit(True), "repeated": row_num > 1})
    return orders.join(reports, "order_id", "left").fillna(False, "repeated")


def order_totals(orders: DataFrame) -> DataFrame:
    """Count pizzas and orders in :func:`summarize_orders` output, including cancelled ones."""
    return orders.agg(
        sum_or_zero("line_count").alias("total_orders"),
        count("*").alias("unique_orders"),
    )


def count_delivered_by_type(
    lines: DataFrame, raw_dispatch: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Count pizzas by name for orders whose raw ``distance`` starts with a non-zero number."""
    dispatched_lines = lookup_join(lines, raw_dispatch, ["order_id"])
    return (
        lookup_join(dispatched_lines, recipes, ["pizza_id"])
        .filter(starts_with_nonzero("distance"))
        .groupBy("pizza_name")
        .agg(count("*").alias("delivered_pizza_count"))
    )


def count_types_by_customer(lines: DataFrame) -> DataFrame:
    """Count each customer's meat and vegetarian pizzas, including cancelled orders."""
    return lines.groupBy("customer_id").agg(
        count_if(col("pizza_id") == MEAT_PIZZA).alias("meat_lover_pizza_count"),
        count_if(col("pizza_id") == VEGETARIAN_PIZZA).alias("vegetarian_pizza_count"),
    )


def largest_order(orders: DataFrame) -> DataFrame:
    """Return the order with the most pizzas in each scope: ``all`` and ``uncancelled``.

    ``orders`` is the output of :func:`join_dispatch_reports`. Ties are broken by lowest order id.
    """
    is_uncancelled = col("reported") & col("cancellation").isNull()
    sort_key = struct(
        (-col("line_count")).alias("minus_lines"), "order_id", "customer_id"
    )
    return (
        orders.agg(
            F.min(sort_key).alias("all"),
            F.min(when(is_uncancelled, sort_key)).alias("uncancelled"),
        )
        .unpivot([], ["all", "uncancelled"], "scope", "largest")
        .filter(col("largest").isNotNull())
        .select(
            "scope",
            "largest.customer_id",
            "largest.order_id",
            (-col("largest.minus_lines")).alias("pizza_count"),
        )
    )


def count_changes_by_type(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Count each customer's pizzas by type of topping change, for orders with a non-zero distance.

    Any non-null exclusions or extras value counts as a change, even if it has no valid topping id.
    """
    num_change_types = sum(
        col(name).isNotNull().cast("int") for name in TOPPING_LIST_COLUMNS
    )
    changes = lines.select("order_id", "customer_id", num_change_types.alias("kinds"))
    return (
        lookup_join(changes, dispatch, ["order_id"])
        .filter(col("distance") != 0)
        .groupBy("customer_id")
        .agg(
            count_if(col("kinds") == 0).alias("no_change"),
            count_if(col("kinds") >= 1).alias("atleast_one_change"),
            count_if(col("kinds") == 2).alias("pizza_count_w_exclusions_extras"),
        )
    )


def count_changes_by_customer(change_counts: DataFrame) -> DataFrame:
    """Select the changed and unchanged pizza counts from :func:`count_changes_by_type`."""
    return change_counts.select("customer_id", "atleast_one_change", "no_change")


def count_pizzas_with_both_changes(change_counts: DataFrame) -> DataFrame:
    """Select the count of pizzas with exclusions and extras from :func:`count_changes_by_type`."""
    return change_counts.select("customer_id", "pizza_count_w_exclusions_extras")


def compute_hourly_volume(lines: DataFrame, count_col: str | None = None) -> DataFrame:
    """Compute the pizza count and percentage of the total for each hour of the day.

    For pre-aggregated input, ``count_col`` names the column that holds the line counts.
    """
    hour = F.hour("order_time").cast("bigint").alias("hour_of_day")
    return _compute_volume_by_period(lines, hour, count_col).orderBy("hour_of_day")


def compute_weekday_volume(lines: DataFrame, count_col: str | None = None) -> DataFrame:
    """Compute the same metrics as :func:`compute_hourly_volume` for each day of the week."""
    return (
        _compute_volume_by_period(
            lines, dayofweek("order_time").alias("day_of_week"), count_col
        )
        .withColumn("day_of_week", weekday_name(col("day_of_week")))
        .orderBy(desc("day_of_week"))
    )


def _compute_volume_by_period(
    lines: DataFrame, period: Column, count_col: str | None
) -> DataFrame:
    # The unpartitioned window is safe: one row per hour or weekday, plus one for null timestamps.
    total_count = F.sum("pizza_count").over(Window.partitionBy())
    return (
        lines.groupBy(period)
        .agg(weighted_count(count_col).alias("pizza_count"))
        .withColumn(
            "volume_of_pizzas_ordered", percent(col("pizza_count"), total_count, 2)
        )
    )
