"""Pizza revenue and runner payout calculations.

A pizza counts as sold if it is on the menu and its order has an uncancelled dispatch record.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, split, when

from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import format_dollars, sum_or_zero
from countinghouse.operators.joins import lookup_join
from countinghouse.pizza.cleaning import filter_uncancelled
from countinghouse.pizza.menu import MEAT_PIZZA


@dataclass(frozen=True)
class Pricing:
    """Prices and runner pay rate, in dollars. Defaults are the business's standard rates."""

    meat_pizza: int = 12
    other_pizza: int = 10
    extra: int = 1
    pay_per_km: Decimal = Decimal("0.30")


DEFAULT_PRICING = Pricing()


def build_sold_orders(
    lines: DataFrame,
    dispatch: DataFrame,
    recipes: DataFrame,
    pricing: Pricing = DEFAULT_PRICING,
) -> DataFrame:
    """Return charges and runner pay for each order with at least one sold pizza.

    Every comma-separated entry in ``extras`` is charged, even if it is not a valid topping.
    ``runner_pay`` is rounded to cents per order, and is null if the distance is unknown.
    """
    price = when(col("pizza_id") == MEAT_PIZZA, pricing.meat_pizza).otherwise(
        pricing.other_pizza
    )
    extras_count = array_size(split("extras", ","))
    order_charges = (
        lookup_join(lines, recipes, ["pizza_id"], "left_semi")
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("order_time"),
            count("*").alias("pizzas"),
            F.sum(price).alias("pizza_charge"),
            (sum_or_zero(extras_count) * pricing.extra).alias("extras_charge"),
        )
    )
    runner_pay = F.round(col("distance") * lit(pricing.pay_per_km), 2).alias(
        "runner_pay"
    )
    return order_charges.join(
        filter_uncancelled(dispatch).select("order_id", "runner_id", runner_pay),
        "order_id",
    )


def compute_grand_totals(sold_orders: DataFrame) -> DataFrame:
    """Aggregate :func:`build_sold_orders` into one row of totals, which are null for empty input.

    ``left_over`` is pizza charges minus runner pay, summed over orders with a known distance.
    """
    return sold_orders.agg(
        F.sum("pizza_charge").alias("pizza_charge"),
        F.sum("extras_charge").alias("extras_charge"),
        F.sum(col("pizza_charge") - col("runner_pay")).alias("left_over"),
    )


def revenue(totals: DataFrame) -> DataFrame:
    """Return revenue from :func:`compute_grand_totals`, with no topping or delivery charges."""
    return totals.select(format_dollars(col("pizza_charge")).alias("total_revenue"))


def revenue_with_extras(totals: DataFrame) -> DataFrame:
    """Return revenue from :func:`compute_grand_totals`, including charges for extras."""
    total_charge = col("pizza_charge") + col("extras_charge")
    return totals.select(format_dollars(total_charge).alias("total_revenue"))


def net_revenue(totals: DataFrame) -> DataFrame:
    """Return revenue from :func:`compute_grand_totals`, net of runner pay."""
    return totals.select(format_dollars(col("left_over")).alias("net_revenue"))


def compute_monthly_payouts(sold_orders: DataFrame) -> DataFrame:
    """Aggregate :func:`build_sold_orders` into counts, revenue and pay per runner and month.

    Orders with an unknown distance earn no pay, and are counted for manual reconciliation.
    """
    month = month_start(col("order_time").cast("date")).alias("month_start")
    return sold_orders.groupBy("runner_id", month).agg(
        count("*").alias("order_count"),
        F.sum("pizzas").alias("pizza_count"),
        F.sum("pizza_charge").alias("revenue"),
        sum_or_zero("runner_pay").cast("decimal(18,2)").alias("runner_pay"),
        count_if(col("runner_pay").isNull()).alias("unmeasured_orders"),
    )
