"""Plan definitions and customer plan histories.

A customer's history consists of their events with a non-null plan and date, ordered by date and
then by plan ID. Unknown plan IDs are retained.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, get, lead, lit, row_number, unix_date

from countinghouse.functions.dates import OPEN_END_DATE
from countinghouse.operators.histories import detect_state_changes

# Plan IDs, and their names in the same order.
TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = range(5)
PLAN_NAMES = ("trial", "basic monthly", "pro monthly", "pro annual", "churn")
PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)

REPORT_YEAR = 2020
YEAR_END = datetime.date(REPORT_YEAR, 12, 31)
# Customers shown in the customer journey report.
FEATURED_CUSTOMERS = (1, 87, 99, 290, 400)


def is_named_plan() -> Column:
    """Return whether ``plan_id`` is one of the five named plans."""
    return col("plan_id").between(TRIAL, CHURN)


def plan_name() -> Column:
    """Return the plan name for ``plan_id``, or null for an unknown ID."""
    return get(lit(list(PLAN_NAMES)), "plan_id").alias("plan_name")


def has_plan_and_date() -> Column:
    """Return whether ``plan_id`` and ``start_date`` are both non-null."""
    return col("plan_id").isNotNull() & col("start_date").isNotNull()


def history_sort_key() -> Column:
    """Return a numeric sort key ordering by date, then plan ID; null if either is null.

    A numeric key lets ``max_by`` use a hash aggregate, whereas a struct forces a sort aggregate.
    """
    return unix_date("start_date") * lit(2**32) + col("plan_id")


def detect_plan_changes(events_df: DataFrame) -> DataFrame:
    """Return events that start a new plan, with ``previous_plan_id`` (null for a customer's first)."""
    changes_df = detect_state_changes(
        events_df.filter(has_plan_and_date()),
        ["customer_id"],
        "start_date",
        ["plan_id"],
    )
    return changes_df.withColumn("previous_plan_id", col("previous.plan_id")).drop(
        "previous"
    )


def get_customer_journeys(
    events_df: DataFrame, customer_ids: Sequence[int] = FEATURED_CUSTOMERS
) -> DataFrame:
    """Return the given customers' events for named plans, retaining duplicates and null dates."""
    journeys_df = events_df.filter(
        col("customer_id").isin(list(customer_ids)) & is_named_plan()
    )
    return journeys_df.select("customer_id", "plan_id", plan_name(), "start_date")


def build_plan_periods(events_df: DataFrame) -> DataFrame:
    """Build each customer's history as numbered, contiguous validity periods (SCD Type 2).

    ``valid_to`` is exclusive, and is 9999-12-31 for the current period. Multiple changes on one day
    produce zero-length periods, which are retained.
    """
    history_window = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    return detect_plan_changes(events_df).select(
        "customer_id",
        row_number().over(history_window).cast("bigint").alias("period_no"),
        "plan_id",
        col("start_date").alias("valid_from"),
        coalesce(lead("start_date").over(history_window), lit(OPEN_END_DATE)).alias(
            "valid_to"
        ),
        "previous_plan_id",
    )


def count_plan_transitions(events_df: DataFrame) -> DataFrame:
    """Count direct transitions for each observed pair of plans."""
    return (
        detect_plan_changes(events_df)
        .filter(col("previous_plan_id").isNotNull())
        .groupBy("previous_plan_id", "plan_id")
        .count()
        .toDF("from_plan_id", "to_plan_id", "move_count")
    )
