"""Subscription funnel metrics: trials, conversions, downgrades and churn."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    when,
)

from countinghouse.functions.dates import is_in_year, month_start
from countinghouse.functions.numbers import percent, sum_or_zero, integer_divide
from countinghouse.operators.histories import detect_state_changes
from countinghouse.subscriptions.history import (
    BASIC_MONTHLY,
    CHURN,
    PRO_MONTHLY,
    REPORT_YEAR,
    TRIAL,
    YEAR_END,
    history_sort_key,
    has_plan_and_date,
    is_named_plan,
    detect_plan_changes,
    plan_name,
)


def total_customers(events_df: DataFrame) -> DataFrame:
    """Count distinct customers over all time."""
    return events_df.agg(count_distinct("customer_id").alias("total_customers"))


def count_trials_by_month_of_year(events_df: DataFrame) -> DataFrame:
    """Count customers who started a trial by month of year (1 to 12), across all years."""
    return _count_trials_by(
        events_df, F.month("start_date").cast("bigint").alias("start_month")
    )


def count_trials_by_calendar_month(events_df: DataFrame) -> DataFrame:
    """Count customers who started a trial by year and month."""
    return _count_trials_by(events_df, month_start("start_date").alias("month_start"))


def count_events_after_year(events_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count events after ``year`` per named plan, including duplicates, with the earliest date."""
    return (
        events_df.filter(
            is_named_plan() & (col("start_date") > datetime.date(year, 12, 31))
        )
        .groupBy("plan_id")
        .agg(
            plan_name(),
            F.min("start_date").alias("start_date"),
            count("*").alias("count_of_events"),
        )
        .orderBy("plan_id")
    )


def churn_rate(events_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of customers who ever churned, even if later reactivated."""
    churned_count = count_if("churned")
    return (
        events_df.groupBy("customer_id")
        .agg(bool_or(col("plan_id") == CHURN).alias("churned"))
        .agg(
            churned_count.alias("customers_churned"),
            percent(churned_count, count("*"), 1).alias("churned_percent"),
        )
    )


def compute_churn_after_trial(events_df: DataFrame) -> DataFrame:
    """Count direct trial-to-churn transitions and their rate per 100 customers, floored and rounded.

    Rows missing a plan or date have both set to null instead of being dropped, so the same pass
    can count all customers.
    """
    masked_df = events_df.withColumns(
        {
            name: when(has_plan_and_date(), col(name))
            for name in ("plan_id", "start_date")
        }
    )
    is_churn_after_trial = (col("previous.plan_id") == TRIAL) & (
        col("plan_id") == CHURN
    )
    churn_count = sum_or_zero("times")
    customer_count = count("*")
    return (
        detect_state_changes(masked_df, ["customer_id"], "start_date", ["plan_id"])
        .groupBy("customer_id")
        .agg(count_if(is_churn_after_trial).alias("times"))
        .agg(
            churn_count.alias("churned_customers"),
            integer_divide(churn_count * 100, customer_count).alias("churn_perct"),
            percent(churn_count, customer_count).alias("churn_perct_nearest"),
        )
    )


def count_downgrades(events_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Direct moves from pro monthly to basic monthly: all of them, and those made in the year."""
    return (
        detect_plan_changes(events_df)
        .filter(
            (col("previous_plan_id") == PRO_MONTHLY) & (col("plan_id") == BASIC_MONTHLY)
        )
        .agg(
            count("*").alias("total_downgrades"),
            count_if(is_in_year(col("start_date"), year)).alias(f"downgrades_{year}"),
        )
    )


def count_plans_after_trial(events_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of customers by their first non-trial plan."""
    first_plan = min_by("plan_id", when(col("plan_id") != TRIAL, history_sort_key()))
    return _compute_plan_shares(events_df, first_plan, digits=4).select(
        plan_name(), col("customers").alias("plans_after_trial"), "percentage"
    )


def plan_snapshot(
    events_df: DataFrame, as_of_date: datetime.date = YEAR_END
) -> DataFrame:
    """Compute the count and percentage of customers by their latest named plan on ``as_of_date``.

    The denominator includes customers who joined later, so percentages may sum to less than 100.
    """
    is_eligible = is_named_plan() & (col("start_date") <= as_of_date)
    return (
        _compute_plan_shares(
            events_df,
            max_by("plan_id", when(is_eligible, history_sort_key())),
            digits=2,
        )
        .select(
            "plan_id",
            plan_name(),
            col("customers").alias("customer_count"),
            col("percentage").alias("percentage_breakdown"),
        )
        .orderBy("plan_id")
    )


def _count_trials_by(events_df: DataFrame, month: Column) -> DataFrame:
    customer_count = count_distinct("customer_id").alias("monthly_distribution")
    return events_df.filter(col("plan_id") == TRIAL).groupBy(month).agg(customer_count)


def _compute_plan_shares(
    events_df: DataFrame, plan_agg: Column, digits: int
) -> DataFrame:
    """Count customers by the plan ``plan_agg`` selects for each, with their share of all customers."""
    # The unpartitioned window is safe: one row per named plan, plus one for all remaining customers.
    total_customers = F.sum("customers").over(Window.partitionBy())
    return (
        events_df.groupBy("customer_id")
        .agg(plan_agg.alias("plan_id"))
        .groupBy(when(is_named_plan(), col("plan_id")).alias("plan_id"))
        .agg(count("*").alias("customers"))
        .withColumn("percentage", percent(col("customers"), total_customers, digits))
        .filter(col("plan_id").isNotNull())
    )
