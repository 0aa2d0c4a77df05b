"""Customer payment schedules and recurring revenue movements."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    create_map,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    try_element_at,
    when,
)

from countinghouse.functions.dates import (
    OPEN_END_DATE,
    month_start,
    whole_months_between,
)
from countinghouse.functions.numbers import cents_to_dollars, rounded_ratio, sum_or_zero
from countinghouse.subscriptions.history import build_plan_periods

# A price list with more plans than this is rejected as invalid input.
MAX_PLANS = 1000


@dataclass(frozen=True)
class Price:
    """A recurring charge in cents and its billing interval in months, which should divide 12."""

    cents: int
    months: int


def collect_plan_prices(plans_df: DataFrame) -> dict[int, Price]:
    """Collect prices for plans with a positive ``price`` (in dollars) and ``billing_months``."""
    priced_plans = plans_df.filter(
        (col("price") > 0) & (col("billing_months") > 0)
    ).take(MAX_PLANS + 1)
    if len(priced_plans) > MAX_PLANS:
        raise ValueError(f"A price list has {MAX_PLANS} plans at most")
    return {
        plan.plan_id: Price(100 * plan.price, plan.billing_months)
        for plan in priced_plans
    }


def build_payment_schedule(
    events_df: DataFrame,
    prices: Mapping[int, Price],
    end_date: datetime.date | None = None,
) -> DataFrame:
    """Return all payments due through ``end_date``, numbered per customer.

    ``end_date`` defaults to the latest event date. Priced plans are billed in advance: on the start
    date, then on the same day of the month in each cycle until the plan ends, clamped to month end
    in shorter months. Plans held for less than a day are not billed. On a direct switch between
    priced plans, the unused days of the last payment become a prorated ``credit``, which is
    applied to later payments until exhausted.
    """
    price_cents = _lookup_by_plan(
        "plan_id", {plan_id: price.cents for plan_id, price in prices.items()}
    )
    billing_months = _lookup_by_plan(
        "plan_id", {plan_id: price.months for plan_id, price in prices.items()}
    )

    def due_date(cycle: Column) -> Column:
        return add_months("valid_from", (cycle * billing_months).cast("int"))

    last_billable_date = least(date_sub("valid_to", 1), "through")
    last_cycle = floor(
        whole_months_between(col("valid_from"), last_billable_date) / billing_months
    ).cast("int")
    paid_from = due_date(col("last_cycle"))
    paid_to = due_date(col("last_cycle") + 1)
    unused_cents = rounded_ratio(
        price_cents * datediff(paid_to, "valid_to").cast("bigint"),
        datediff(paid_to, paid_from),
    )

    period_window = Window.partitionBy("customer_id").orderBy("valid_from")
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    granted_credit = coalesce(
        when(price_cents.isNotNull(), lag(unused_cents).over(period_window)), lit(0)
    )
    period_charges = coalesce(price_cents * (col("last_cycle") + 1), lit(0))
    surplus = coalesce(
        F.sum(col("granted") - period_charges).over(preceding_window), lit(0)
    )
    # Credit is floored at zero, so the balance carried over is the surplus minus its running minimum.
    carryover_columns = {
        "available": col("granted")
        + col("surplus")
        - F.min("surplus").over(period_window),
        "paid_before": coalesce(
            F.sum(col("last_cycle") + 1).over(preceding_window), lit(0)
        ),
    }
    remaining_credit = col("available") - price_cents * col("cycle")
    applied_credit = least(greatest(remaining_credit, lit(0)), price_cents)
    latest_event_date = (
        events_df.filter(col("start_date") < OPEN_END_DATE)
        .agg(F.max("start_date"))
        .scalar()
    )
    return (
        build_plan_periods(events_df)
        .withColumn("through", lit(end_date) if end_date else latest_event_date)
        .filter(col("valid_from") <= last_billable_date)
        .withColumn("last_cycle", last_cycle)
        .withColumn("granted", granted_credit)
        .withColumn("surplus", surplus)
        .withColumns(carryover_columns)
        .withColumn("cycle", explode(sequence(lit(0), "last_cycle")))
        .select(
            "customer_id",
            (col("paid_before") + col("cycle") + 1).alias("payment_no"),
            due_date(col("cycle")).alias("payment_date"),
            "plan_id",
            cents_to_dollars(applied_credit).alias("credit"),
            cents_to_dollars(price_cents - applied_credit).alias("amount"),
        )
    )


def compute_revenue_bridge(
    events_df: DataFrame, prices: Mapping[int, Price]
) -> DataFrame:
    """Compute annual recurring revenue (ARR) movements and closing ARR per month with a plan change.

    ARR, or run rate, is the annualized price of all active plans. Movements are ``gained`` for
    customers who start paying, ``lost`` for those who stop, and ``upgraded`` or ``downgraded`` for
    the rest. If a customer changes plan several times in one day, only the last plan counts.
    """
    arr_by_plan = {
        plan_id: price.cents * 12 // price.months for plan_id, price in prices.items()
    }
    old_arr = coalesce(_lookup_by_plan("previous_plan_id", arr_by_plan), lit(0))
    new_arr = coalesce(_lookup_by_plan("plan_id", arr_by_plan), lit(0))
    movement_conditions = {
        "gained": old_arr == 0,
        "upgraded": (old_arr > 0) & (new_arr > old_arr),
        "downgraded": (new_arr > 0) & (new_arr < old_arr),
        "lost": new_arr == 0,
    }
    movement_totals = [
        sum_or_zero(when(condition, new_arr - old_arr)).alias(name)
        for name, condition in movement_conditions.items()
    ]
    period_window = Window.partitionBy("customer_id").orderBy("valid_from")
    # The unpartitioned window is safe because its input has one row per month.
    run_rate = F.sum(sum(map(col, movement_conditions))).over(
        Window.orderBy("month_start")
    )
    return (
        build_plan_periods(events_df)
        .filter(col("valid_from") < col("valid_to"))
        .withColumn("previous_plan_id", lag("plan_id").over(period_window))
        .groupBy(month_start("valid_from").alias("month_start"))
        .agg(*movement_totals)
        .withColumn("run_rate", run_rate)
        .withColumns(
            {
                name: cents_to_dollars(col(name))
                for name in (*movement_conditions, "run_rate")
            }
        )
        .orderBy("month_start")
    )


def _lookup_by_plan(plan_col: str, values_by_plan: Mapping[int, int]) -> Column:
    map_literals = (lit(item) for entry in values_by_plan.items() for item in entry)
    return try_element_at(
        create_map(*map_literals).cast("map<bigint, bigint>"), plan_col
    )
