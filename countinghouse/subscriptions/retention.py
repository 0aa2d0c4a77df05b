"""Monthly cohort retention and plan mix forecasting.

Both analyses use only dated events for named plans. A customer's month-end plan comes from their
latest event up to that point, and the analysis period ends in the month of the latest event overall.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, lead, max_by, when

from countinghouse.functions.dates import month_index, month_start
from countinghouse.operators.histories import forward_fill_months
from countinghouse.sources.inputs import create_local_dataframe
from countinghouse.subscriptions.history import (
    CHURN,
    PAID_PLANS,
    PLAN_NAMES,
    TRIAL,
    history_sort_key,
    is_named_plan,
)


def compute_cohort_retention(events_df: DataFrame) -> DataFrame:
    """Count paying and churned customers at each month end, by first-trial cohort.

    A customer contributes a row only for months with a plan change. The deltas are summed per
    cohort, so only cohort-level rows need to be forward-filled across months.
    """
    customer_window = Window.partitionBy("customer_id")
    cohort_month = F.min(when(col("had_trial"), col("month"))).over(customer_window)
    month_window = customer_window.orderBy("month")
    state_flags = {
        "cohort_size": is_named_plan(),
        "paying": col("plan_id").isin(*PAID_PLANS),
        "churned": col("plan_id") == CHURN,
    }

    def compute_delta(flag: Column) -> Column:
        return flag.cast("int") - lag(flag.cast("int"), 1, 0).over(month_window)

    cumulative_window = Window.partitionBy("cohort_month").orderBy("month")
    cohorts_df = (
        _get_month_end_plans(events_df)
        .withColumn("cohort_month", cohort_month)
        .filter(col("month") >= col("cohort_month"))
        .withColumns({name: compute_delta(flag) for name, flag in state_flags.items()})
        .groupBy("cohort_month", "month")
        .agg(*(F.sum(name).alias(name) for name in state_flags))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in state_flags}
        )
    )
    last_month = (
        _filter_dated_plans(events_df).agg(month_start(F.max("start_date"))).scalar()
    )
    months_since = (month_index("month") - month_index("cohort_month")).cast("bigint")
    return forward_fill_months(
        cohorts_df, ["cohort_month"], "month", last_month
    ).select("cohort_month", months_since.alias("months_since"), *state_flags)


def forecast_plan_mix(events_df: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Forecast the number of customers on each plan by month, assuming no new signups.

    The current mix is projected with a Markov chain fitted to historical transitions between
    month-end plans, including self-transitions. Spark eagerly aggregates the transition counts in
    one pass; the rest is computed on the driver with a 5 by 5 matrix.
    """
    transition_counts, current_mix = _count_monthly_transitions(events_df)
    transition_counts += np.diag(
        transition_counts.sum(axis=1) == 0
    )  # Plans with no observed transitions are absorbing.
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast_rows = [
        (months_ahead, plan_id, expected_customers)
        for months_ahead in range(1, horizon_months + 1)
        for plan_id, expected_customers in enumerate(
            current_mix @ np.linalg.matrix_power(transition_matrix, months_ahead)
        )
    ]
    return create_local_dataframe(
        events_df.sparkSession,
        forecast_rows,
        "months_ahead bigint, plan_id int, expected_customers double",
    )


def _filter_dated_plans(events_df: DataFrame) -> DataFrame:
    return events_df.filter(is_named_plan() & col("start_date").isNotNull())


def _get_month_end_plans(events_df: DataFrame) -> DataFrame:
    """Return each customer's month-end plan for every month in which they have an event."""
    return (
        _filter_dated_plans(events_df)
        .groupBy("customer_id", month_start("start_date").alias("month"))
        .agg(
            max_by("plan_id", history_sort_key()).alias("plan_id"),
            bool_or(col("plan_id") == TRIAL).alias("had_trial"),
        )
    )


def _count_monthly_transitions(events_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix of monthly plan transition counts and the final customer count per plan."""
    month_window = Window.partitionBy("customer_id").orderBy("month")
    # Safe to collect: at most 30 rows, one per combination of plan and next plan (possibly null).
    transition_rows = (
        _get_month_end_plans(events_df)
        .select(
            "plan_id",
            month_index("month").alias("since"),
            lead("plan_id").over(month_window).alias("next_plan_id"),
            lead(month_index("month")).over(month_window).alias("until"),
        )
        .groupBy("plan_id", "next_plan_id")
        .agg(
            count("*").alias("spells"),
            F.sum("since").alias("since"),
            F.sum("until").alias("until"),
            F.max("since").alias("latest"),
        )
        .collect()
    )
    last_month = max((row.latest for row in transition_rows), default=0)
    transition_counts = np.zeros((len(PLAN_NAMES), len(PLAN_NAMES)))
    current_mix = np.zeros(len(PLAN_NAMES))
    for row in transition_rows:
        if row.next_plan_id is None:
            current_mix[row.plan_id] = row.spells
            transition_counts[row.plan_id, row.plan_id] += (
                row.spells * last_month - row.since
            )
        else:
            transition_counts[row.plan_id, row.next_plan_id] += row.spells
            transition_counts[row.plan_id, row.plan_id] += (
                row.until - row.since - row.spells
            )
    return transition_counts, current_mix
