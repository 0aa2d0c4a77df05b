"""Entry points for the subscription analyses, each run against a directory of input tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countinghouse.sources.inputs import read_table
from countinghouse.sources.schemas import PLANS, SUBSCRIPTIONS
from countinghouse.sources.store import open_store
from countinghouse.subscriptions import (
    BUSINESS,
    annual,
    audit,
    billing,
    churn_model,
    current_plans,
    funnel,
    history,
    retention,
)
from countinghouse.subscriptions.history import REPORT_YEAR, YEAR_END


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers over all time."""
    return funnel.total_customers(_read_subscriptions(spark, data_dir))


def journeys(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[int] = history.FEATURED_CUSTOMERS,
) -> DataFrame:
    """Return the plan history of the given customers."""
    return history.get_customer_journeys(
        _read_subscriptions(spark, data_dir), customer_ids
    )


def plan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's plan history as validity periods."""
    return history.build_plan_periods(_read_subscriptions(spark, data_dir))


def plan_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of plans."""
    return history.count_plan_transitions(_read_subscriptions(spark, data_dir))


def trials_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new trials by month of year, across all years."""
    return funnel.count_trials_by_month_of_year(_read_subscriptions(spark, data_dir))


def trials_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new trials by year and month."""
    return funnel.count_trials_by_calendar_month(_read_subscriptions(spark, data_dir))


def events_after_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count plan changes after the report year."""
    return funnel.count_events_after_year(_read_subscriptions(spark, data_dir), year)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of customers who have ever churned."""
    return funnel.churn_rate(_read_subscriptions(spark, data_dir))


def churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who churned directly after a trial."""
    return funnel.compute_churn_after_trial(_read_subscriptions(spark, data_dir))


def plan_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their first plan after the trial."""
    return funnel.count_plans_after_trial(_read_subscriptions(spark, data_dir))


def plan_snapshot(
    spark: SparkSession, data_dir: str, day: datetime.date = YEAR_END
) -> DataFrame:
    """Count customers on each plan as of a date, by default the end of the report year."""
    return funnel.plan_snapshot(_read_subscriptions(spark, data_dir), day)


def downgrades(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Moves from pro monthly to basic monthly."""
    return funnel.count_downgrades(_read_subscriptions(spark, data_dir), year)


def annual_upgrades(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count annual plans started in the report year."""
    return annual.annual_upgrades(_read_subscriptions(spark, data_dir), year)


def days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days from trial to annual plan."""
    return annual.compute_days_to_annual(_read_subscriptions(spark, data_dir))


def days_to_annual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the days from trial to annual plan into 30-day bins."""
    return annual.bin_days_to_annual(_read_subscriptions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each trial cohort."""
    return retention.compute_cohort_retention(_read_subscriptions(spark, data_dir))


def plan_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of customers on each plan over the next twelve months."""
    return retention.forecast_plan_mix(_read_subscriptions(spark, data_dir))


def payments(
    spark: SparkSession, data_dir: str, day: datetime.date | None = None
) -> DataFrame:
    """Return all payments due through a date, by default the latest event date."""
    return billing.build_payment_schedule(
        _read_subscriptions(spark, data_dir), _load_plan_prices(spark, data_dir), day
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gains and losses in recurring revenue."""
    return billing.compute_revenue_bridge(
        _read_subscriptions(spark, data_dir), _load_plan_prices(spark, data_dir)
    )


def churn_scores(
    spark: SparkSession, data_dir: str, day: datetime.date = YEAR_END
) -> DataFrame:
    """Predict each active customer's probability of churning within 90 days."""
    return churn_model.predict_churn(_read_subscriptions(spark, data_dir), day)


def store_current_plans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changes since year end into the current plans table."""
    store = open_store(spark, output_dir, BUSINESS)
    return current_plans.update_current_plans(
        _read_subscriptions(spark, data_dir), store
    )


def log_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store plan changes that fail data quality checks, and count failures per check."""
    return audit.audit_log(
        _read_subscriptions(spark, data_dir), open_store(spark, output_dir, BUSINESS)
    )


def _read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIPTIONS)


def _load_plan_prices(spark: SparkSession, data_dir: str) -> dict[int, billing.Price]:
    return billing.collect_plan_prices(read_table(spark, data_dir, PLANS))
