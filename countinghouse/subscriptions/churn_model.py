"""Estimate churn probability for active customers.

The model is a life table: the share of customers who churned within the horizon, by plan and tenure
on that plan. It is fitted on historical observation dates whose outcomes are already
known. It uses only counts, so results are deterministic across runs and clusters.
"""

import datetime
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    datediff,
    desc,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
)

from countinghouse.functions.numbers import sum_or_zero
from countinghouse.operators.skew import deduplicate_hot_keys
from countinghouse.sources.inputs import create_local_dataframe
from countinghouse.subscriptions.history import (
    CHURN,
    PAID_PLANS,
    TRIAL,
    YEAR_END,
    history_sort_key,
    has_plan_and_date,
)

ACTIVE_PLANS = (TRIAL, *PAID_PLANS)
HORIZON_DAYS = 90
# Lower bound, in days, of each tenure band after the first. A trial lasts seven days.
TENURE_BANDS = (7, 30, 60, 90, 120, 180, 270, 365)
# Observation dates are spaced about a month apart across the full history.
LOOK_BACK_STEP_DAYS = 30
# Earlier dates are placeholders for "unknown" and would generate thousands of observations.
MIN_VALID_DATE = datetime.date(1970, 1, 2)
# Pseudo-count used to smooth each band's churn rate toward its plan's overall rate.
PRIOR_WEIGHT = 20


def predict_churn(
    events_df: DataFrame,
    as_of_date: datetime.date = YEAR_END,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the probability of churn within the horizon for customers active on ``as_of_date``.

    ``churned`` is the actual outcome, for model evaluation. Later events affect no other column.
    """
    is_historical = col("start_date") <= as_of_date
    in_horizon = datediff("start_date", lit(as_of_date)).between(1, horizon_days)
    active_customers_df = (
        events_df.filter(has_plan_and_date())
        .groupBy("customer_id")
        .agg(
            max_by("plan_id", when(is_historical, history_sort_key())).alias("plan_id"),
            F.max(when(is_historical, col("start_date"))).alias("start_date"),
            bool_or(in_horizon & (col("plan_id") == CHURN))
            .cast("int")
            .alias("churned"),
        )
        .filter(col("plan_id").isin(*ACTIVE_PLANS))
        .withColumn("tenure_band", _tenure_band(lit(as_of_date)))
    )
    # Broadcast the life table, which always has 36 rows (four plans by nine bands).
    life_table_df = broadcast(build_life_table(events_df, as_of_date, horizon_days))
    return active_customers_df.join(life_table_df, ["plan_id", "tenure_band"]).select(
        "customer_id", "plan_id", "churned", "churn_probability"
    )


def build_life_table(
    events_df: DataFrame,
    as_of_date: datetime.date = YEAR_END,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Estimate ``churn_probability`` per active plan and tenure band from events up to ``as_of_date``."""
    plan_bands = product(ACTIVE_PLANS, range(len(TENURE_BANDS) + 1))
    plan_bands_df = create_local_dataframe(
        events_df.sparkSession, plan_bands, "plan_id int, tenure_band int"
    )
    plan_window = Window.partitionBy("plan_id")
    plan_rate = (F.sum("left").over(plan_window) + 1) / (
        F.sum("seen").over(plan_window) + 2
    )
    smoothed_rate = (col("left") + PRIOR_WEIGHT * plan_rate) / (
        col("seen") + PRIOR_WEIGHT
    )
    return (
        _count_historical_outcomes(events_df, as_of_date, horizon_days)
        .unionByName(plan_bands_df, allowMissingColumns=True)
        .groupBy("plan_id", "tenure_band")
        .agg(sum_or_zero("seen").alias("seen"), sum_or_zero("left").alias("left"))
        .select("plan_id", "tenure_band", smoothed_rate.alias("churn_probability"))
    )


def _count_historical_outcomes(
    events_df: DataFrame, as_of_date: datetime.date, horizon_days: int
) -> DataFrame:
    """Count observations (``seen``) and churn outcomes (``left``) per active period and tenure band.

    Observation dates step backward at a fixed interval from the last date whose horizon has elapsed.
    They are counted arithmetically rather than materialized, so cost is independent of the time span.
    """
    last_observation_date = lit(as_of_date - datetime.timedelta(horizon_days))

    def count_observations_since(date_col: str, offset_days: int = 0) -> Column:
        elapsed_days = datediff(last_observation_date, date_col) - offset_days
        return greatest(floor(elapsed_days / LOOK_BACK_STEP_DAYS) + 1, lit(0))

    def count_band_outcomes(
        band: int, lower_bound: int, upper_bound: int | None
    ) -> Column:
        excluded = greatest(
            "after_end",
            (
                count_observations_since("start_date", upper_bound)
                if upper_bound
                else lit(0)
            ),
        )
        observed = count_observations_since("start_date", lower_bound) - excluded
        churned = least(observed, col("near_churn") - excluded)
        counts = greatest(observed, lit(0)).alias("seen"), greatest(
            churned, lit(0)
        ).alias("left")
        return struct(lit(band).alias("tenure_band"), *counts)

    history_df = events_df.filter(
        has_plan_and_date() & col("start_date").between(MIN_VALID_DATE, as_of_date)
    )
    history_df = deduplicate_hot_keys(
        history_df.select("customer_id", "plan_id", "start_date"), ["customer_id"]
    )
    customer_window = Window.partitionBy("customer_id")
    latest_first_window = customer_window.orderBy(desc("start_date"), desc("plan_id"))
    churn_date = when(col("plan_id") == CHURN, col("start_date"))
    next_event_dates = {
        "next_churn": F.min(churn_date).over(latest_first_window),
        "next_start": lag("start_date").over(latest_first_window),
    }
    observation_counts = {
        "near_churn": count_observations_since("next_churn", -horizon_days),
        "after_end": count_observations_since("next_start"),
    }
    band_outcomes = [
        count_band_outcomes(band, *bounds)
        for band, bounds in enumerate(pairwise((0, *TENURE_BANDS, None)))
    ]
    periods_df = (
        history_df.withColumns(next_event_dates)
        .filter(col("plan_id").isin(*ACTIVE_PLANS))
        .withColumns(observation_counts)
    )
    return periods_df.select("plan_id", inline(array(*band_outcomes)))


def _tenure_band(as_of_date: Column) -> Column:
    tenure_days = datediff(as_of_date, "start_date")
    return sum((tenure_days >= lower_bound).cast("int") for lower_bound in TENURE_BANDS)
