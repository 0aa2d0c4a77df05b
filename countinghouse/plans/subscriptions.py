"""Subscription report job."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countinghouse.plans.summary import count_table_rows
from countinghouse.sources.inputs import read_table
from countinghouse.sources.schemas import SUBSCRIPTIONS
from countinghouse.sources.store import open_store
from countinghouse.subscriptions import BUSINESS, annual, funnel, history


def subscription_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = history.REPORT_YEAR,
    customer_ids: Sequence[int] = history.FEATURED_CUSTOMERS,
) -> DataFrame:
    """Write the twelve result tables for trials, upgrades and churn.

    ``year`` is the reporting year for yearly metrics, and ``customer_ids`` selects the customers
    included in the journeys table.
    """
    events = read_table(spark, data_dir, SUBSCRIPTIONS)
    builders = {
        "subs_total_customers": lambda: funnel.total_customers(events),
        "subs_journeys": lambda: history.get_customer_journeys(events, customer_ids),
        "subs_trials_by_month": lambda: funnel.count_trials_by_month_of_year(events),
        "subs_events_after_year": lambda: funnel.count_events_after_year(events, year),
        "subs_churn_rate": lambda: funnel.churn_rate(events),
        "subs_churn_after_trial": lambda: funnel.compute_churn_after_trial(events),
        "subs_plan_after_trial": lambda: funnel.count_plans_after_trial(events),
        "subs_plan_snapshot": lambda: funnel.plan_snapshot(
            events, datetime.date(year, 12, 31)
        ),
        "subs_annual_upgrades": lambda: annual.annual_upgrades(events, year),
        "subs_days_to_annual": lambda: annual.compute_days_to_annual(events),
        "subs_days_to_annual_bins": lambda: annual.bin_days_to_annual(events),
        "subs_downgrades": lambda: funnel.count_downgrades(events, year),
    }
    return count_table_rows(
        open_store(spark, output_dir, BUSINESS).replace_all(builders)
    )
