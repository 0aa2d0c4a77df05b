"""Tests for subscription business rules, with hand-calculated expected results."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, date_add, lit

from countinghouse.functions.dates import OPEN_END_DATE
from countinghouse.sources.schemas import PLANS, SUBSCRIPTIONS
from countinghouse.sources.store import TableStore
from countinghouse.subscriptions import (
    annual,
    billing,
    current_plans,
    funnel,
    history,
    retention,
)
from countinghouse.subscriptions.history import (
    BASIC_MONTHLY,
    CHURN,
    PRO_ANNUAL,
    PRO_MONTHLY,
    TRIAL,
)
from tests import odd_tables
from tests.support import Stopped, parse_date, rows, fail_after_version_write


@pytest.fixture
def log(table):
    """Return a factory that builds a subscriptions DataFrame from rows with ISO date strings."""
    return lambda *records: table(
        SUBSCRIPTIONS, *((c, plan, parse_date(d)) for c, plan, d in records)
    )


def test_journeys_include_plan_names_for_selected_customers(log):
    changes_df = log(
        (5, TRIAL, "2020-08-01"), (5, 9, "2020-08-08"), (6, CHURN, "2020-08-08")
    )
    assert rows(history.get_customer_journeys(changes_df, [5, 7])) == [
        (5, TRIAL, "trial", parse_date("2020-08-01"))
    ]


def test_same_day_changes_are_ordered_by_plan_id(log):
    changes_df = log(
        (1, 2, "2020-12-31"), (1, 1, "2020-12-31"), (2, TRIAL, "2021-01-01")
    )
    assert rows(funnel.plan_snapshot(changes_df)) == [(2, "pro monthly", 1, 50.0)]
    assert rows(funnel.count_downgrades(changes_df)) == [(0, 0)]
    assert rows(history.build_plan_periods(changes_df))[:2] == [
        (1, 1, 1, parse_date("2020-12-31"), parse_date("2020-12-31"), None),
        (1, 2, 2, parse_date("2020-12-31"), OPEN_END_DATE, 1),
    ]


@pytest.mark.parametrize(
    ("left", "of", "down", "nearest"), [(2, 3, 66, 67), (29, 100, 29, 29)]
)
def test_churn_after_trial_rounds_exactly(log, left, of, down, nearest):
    trials = [(customer_id, TRIAL, "2020-01-01") for customer_id in range(of)]
    churns = [(customer_id, CHURN, "2020-01-08") for customer_id in range(left)]
    assert rows(funnel.compute_churn_after_trial(log(*trials, *churns))) == [
        (left, down, nearest)
    ]


def test_day_thirty_bin_depends_on_binning_scheme(log):
    upgrades = [
        (1, PRO_ANNUAL, date) for date in ("2020-01-30", "2020-01-31", "2020-02-01")
    ]
    assert rows(
        annual.bin_days_to_annual(log((1, TRIAL, "2020-01-01"), *upgrades))
    ) == [
        ("floor", "1 - 30 days", 1, 29.0),
        ("floor", "31 - 60 days", 2, 30.5),
        ("right_closed", "0 - 30 days", 2, 29.5),
        ("right_closed", "31 - 60 days", 1, 31.0),
    ]


def test_sentinel_dates_are_binned(log):
    upgrades = [
        (1, PRO_ANNUAL, date) for date in ("0001-01-01", "2020-01-08", "9999-12-31")
    ]
    bins_df = annual.bin_days_to_annual(log((1, TRIAL, "2020-01-01"), *upgrades))
    assert [tuple(row)[:3] for row in bins_df.collect()] == [
        ("floor", "-737429 - -737400 days", 1),
        ("floor", "1 - 30 days", 1),
        ("floor", "2914621 - 2914650 days", 1),
        ("right_closed", "0 - 30 days", 2),
        ("right_closed", "2914621 - 2914650 days", 1),
    ]


def test_days_to_annual_counts_pairs_without_join_explosion(spark):
    is_annual = (col("id") % 2).cast("int")
    changes_df = spark.range(2_000_000).select(
        lit(1).alias("customer_id"),
        (is_annual * PRO_ANNUAL).alias("plan_id"),
        date_add(lit(datetime.date(2020, 1, 1)), is_annual * 7).alias("start_date"),
    )
    assert rows(annual.compute_days_to_annual(changes_df)) == [(7.0,)]
    assert (
        rows(annual.bin_days_to_annual(changes_df), "total_customers")
        == [(10**12,)] * 2
    )


def test_cohort_retention_counts_reactivated_customer_as_paying(log):
    changes_df = log(
        (1, TRIAL, "2020-01-28"), (1, CHURN, "2020-02-04"), (1, 1, "2020-04-30")
    )
    assert [
        row[1:] for row in rows(retention.compute_cohort_retention(changes_df))
    ] == [
        (0, 1, 0, 0),
        (1, 1, 0, 1),
        (2, 1, 0, 1),
        (3, 1, 1, 0),
    ]


@pytest.fixture
def prices(table):
    return billing.collect_plan_prices(table(PLANS, *odd_tables.PLANS))


def test_prorated_credit_carries_forward_until_exhausted(log, prices):
    # 355 of the annual plan's 365 days are unused, giving a $194.52 credit. The last row sets the as-of date.
    plan_switch = (1, PRO_ANNUAL, "2020-09-01"), (1, BASIC_MONTHLY, "2020-09-11")
    payments_df = billing.build_payment_schedule(
        log(*plan_switch, (2, TRIAL, "2022-05-11")), prices
    )
    amounts = [amount for _, amount in rows(payments_df, "payment_no", "amount")]
    assert amounts == [200, *[0] * 19, Decimal("5.48"), 10]


def test_same_day_churn_has_no_revenue_impact(log, prices):
    changes_df = log((1, PRO_MONTHLY, "2020-03-05"), (1, CHURN, "2020-03-05"))
    assert rows(billing.compute_revenue_bridge(changes_df, prices)) == [
        (parse_date("2020-03-01"), 0, 0, 0, 0, 0)
    ]


def test_late_arriving_rows_before_snapshot_date_correct_snapshot(spark, log, tmp_path):
    store = TableStore(spark, tmp_path)
    current_plans.update_current_plans(
        log((1, 1, "2020-05-01"), (3, 2, "2021-02-01")), store
    )
    late_df = log((1, 2, "2020-12-21"), (2, 0, "2020-12-21"), (3, 1, "2020-12-21"))
    assert rows(current_plans.update_current_plans(late_df, store)) == [
        (1, 2, parse_date("2020-12-21"), 2, "kept"),
        (2, 0, parse_date("2020-12-21"), 0, "kept"),
        (3, 2, parse_date("2021-02-01"), 1, "updated"),
    ]


def test_payments_are_anchored_to_start_day_and_credit_unused_days(log, prices):
    changes_df = log(
        (1, TRIAL, "2020-01-24"),
        (1, BASIC_MONTHLY, "2020-01-31"),
        (1, PRO_MONTHLY, "2020-04-15"),
        (1, CHURN, "2020-05-15"),
        (1, PRO_ANNUAL, "2020-12-31"),
    )
    payments = rows(
        billing.build_payment_schedule(changes_df, prices),
        "payment_no",
        "payment_date",
        "amount",
    )
    assert [
        (payment_no, str(date), amount) for payment_no, date, amount in payments
    ] == [
        (1, "2020-01-31", 10),
        (2, "2020-02-29", 10),
        (3, "2020-03-31", 10),
        (4, "2020-04-15", 20 - Decimal(10) * 15 / 30),
        (5, "2020-12-31", 200),
    ]
    assert [
        row[1:] for row in rows(billing.compute_revenue_bridge(changes_df, prices))
    ] == [
        (120, 0, 0, 0, 120),
        (0, 120, 0, 0, 240),
        (0, 0, 0, -240, 0),
        (200, 0, 0, 0, 200),
    ]


def test_merge_resumes_after_failure_and_ignores_stale_changes(spark, log, tmp_path):
    changes_df = log(
        (1, 1, "2020-05-01"),
        (2, 1, "2020-05-01"),
        (2, 1, "2021-02-01"),
        (3, 0, "2021-02-01"),
    )
    store = TableStore(spark, tmp_path)
    columns = ("customer_id", "plan_id", "outcome")
    with fail_after_version_write(
        current_plans.CURRENT_PLANS_TABLE, number=1
    ), pytest.raises(Stopped):
        current_plans.update_current_plans(changes_df, store)
    snapshot_df = store.read(current_plans.CURRENT_PLANS_TABLE)
    assert rows(snapshot_df, *columns) == [(1, 1, "kept"), (2, 1, "kept")]

    for batch_df in (changes_df, changes_df, log((2, CHURN, "2021-01-31"))):
        merged_df = current_plans.update_current_plans(batch_df, store)
        assert rows(merged_df, *columns) == [
            (1, 1, "kept"),
            (2, 1, "updated"),
            (3, 0, "inserted"),
        ]
