"""Query tests on a small synthetic dataset, with hand-calculated expected results."""

from decimal import Decimal

import pytest

from countinghouse.bank import queries as bank
from countinghouse.diner import queries as diner
from countinghouse.pizza import queries as pizza
from countinghouse.sources import schemas
from countinghouse.sources.store import open_store
from countinghouse.subscriptions import queries as subs
from tests.support import parse_date, parse_datetime, query_name, rows, write_tables

FRIDAY = parse_datetime("2021-01-01 12:00")
SATURDAY = parse_datetime("2021-01-02 18:00")
JAN_20, FEB_20, JAN_21, FEB_21 = map(
    parse_date, ["2020-01-01", "2020-02-01", "2021-01-01", "2021-02-01"]
)

INPUT_ROWS_BY_TABLE = {
    schemas.DINER_SALES: [
        ("A", JAN_21, 1),
        ("A", JAN_21, 1),
        ("A", FEB_21, 2),
        (None, None, 9),
    ],
    schemas.MENU: [(1, "sushi", 10), (2, "tea", None)],
    schemas.MEMBERS: [("A", JAN_21)],
    schemas.CUSTOMER_ORDERS: [
        (1, 101, 1, None, "null", FRIDAY),
        (1, 101, 2, "2", "1, 1", FRIDAY),
        (2, 101, 1, "", "2", FRIDAY),
        (2, None, 1, "1", "2", FRIDAY),
        *[(3, 102, 2, None, None, SATURDAY)] * 3,
        (4, 103, None, "77", None, None),
    ],
    # Each row meets a different subset of the "delivered" definitions, which are based on the raw
    # pickup text, a valid pickup timestamp, distance, duration, or the absence of a cancellation.
    schemas.RUNNER_ORDERS: [
        (1, 7, "2021-01-01 12:10:30", "10km", "20 mins", "null"),
        (2, 7, "1 January, noon", "0", "35", None),
        (3, None, "2021-01-02 18:25:00", "4.5", "0", "Nobody home"),
        (4, 8, "null", "null", None, " "),
    ],
    schemas.RUNNER_RATING: [
        (1, "5", None),
        (1, " 3", "Cold"),
        (2, "six", None),
        (3, "1", None),
    ],
    schemas.PIZZA_RECIPES: [(1, "Meaty", "1"), (2, "Green", "2")],
    schemas.PIZZA_TOPPINGS: [(1, "Ham"), (2, "Basil")],
    schemas.SUBSCRIPTIONS: [
        *[
            (1, 0, JAN_20),
            (1, 2, FEB_20),
            (1, 1, parse_date("2020-12-31")),
            (1, 4, FEB_21),
        ],
        *[(2, 0, JAN_21), (2, 2, JAN_21), (2, 1, FEB_21)],
        *[(3, 0, None), (3, 3, FEB_20), (3, 3, FEB_20)],
    ],
    schemas.CUSTOMER_NODES: [
        *[(1, 0, 1, JAN_20, FEB_20)] * 2,
        (1, 1, 1, FEB_20, JAN_20),
        (2, 0, 2, JAN_20, FEB_20),
        (2, None, None, JAN_20, FEB_20),
    ],
    schemas.CUSTOMER_TRANSACTIONS: [
        *[
            (1, JAN_20, "deposit", 10),
            (1, JAN_21, "Deposit", 20),
            (1, JAN_21, "purchase", -5),
        ],
        *[
            (2, FEB_20, "deposit", 1),
            (2, FEB_20, "deposit", 1),
            (2, FEB_20, "withdrawal", 2),
        ],
        (3, None, None, None),
    ],
}

EXPECTED_ROWS_BY_QUERY = {
    diner.visit_days: [(None, 0), ("A", 2)],
    pizza.order_totals: [(8, 4)],
    pizza.delivered_by_type: [("Green", 4), ("Meaty", 1)],
    pizza.types_by_customer: [(None, 1, 0), (101, 2, 1), (102, 0, 3), (103, 0, 0)],
    pizza.largest_order: [("all", 102, 3, 3), ("uncancelled", 101, 1, 2)],
    pizza.changes_by_customer: [(101, 1, 1), (102, 0, 3)],
    pizza.both_changes: [(101, 1), (102, 0)],
    pizza.hourly_volume: [(None, 1, 12.5), (12, 4, 50.0), (18, 3, 37.5)],
    pizza.weekday_volume: [(None, 1, 12.5), ("Friday", 4, 50.0), ("Saturday", 3, 37.5)],
    pizza.deliveries_by_runner: [(None, 1), (7, 2)],
    pizza.success_by_runner: [(None, 1, 1, 100), (7, 1, 2, 50), (8, 0, 1, 0)],
    pizza.avg_distance: [(None, 0.0, 0.0), (101, 6.67, 5.0)],
    pizza.duration_range: [(20, 35, 15)],
    pizza.prep_time_by_size: [(1, None), (2, 10.0), (3, 25.0)],
    pizza.speed_trend: [(7, 1, 30.0, None, None)],
    pizza.monthly_payouts: [(7, JAN_21, 2, 4, 46, Decimal("3.00"), 0)],
    pizza.top_extra: [("Basil", 2)],
    pizza.top_exclusion: [("Basil", 1)],
    pizza.store_delivery_report: [
        (101, 1, 7, 3, FRIDAY, parse_datetime("2021-01-01 12:10:30"), 10, 20, 30.0, 2),
        (102, 3, None, 1, SATURDAY, parse_datetime("2021-01-02 18:25"), 25, 0, None, 3),
    ],
    subs.total_customers: [(3,)],
    subs.plan_moves: [(0, 2, 2), (1, 4, 1), (2, 1, 2)],
    subs.downgrades: [(2, 1)],
    subs.trials_by_month_of_year: [(None, 1), (1, 2)],
    subs.trials_by_calendar_month: [(None, 1), (JAN_20, 1), (JAN_21, 1)],
    subs.events_after_year: [
        (0, "trial", JAN_21, 1),
        (1, "basic monthly", FEB_21, 1),
        (2, "pro monthly", JAN_21, 1),
        (4, "churn", FEB_21, 1),
    ],
    subs.churn_rate: [(1, 33.3)],
    subs.plan_after_trial: [("pro annual", 1, 33.3333), ("pro monthly", 2, 66.6667)],
    subs.annual_upgrades: [(3, 2, 1)],
    bank.total_nodes: [(3,)],
    bank.nodes_per_region: [(None, 0, 0), (0, 3, 2), (1, 1, 1)],
    bank.customers_per_region: [(None, 1), (0, 2), (1, 1)],
    bank.txn_summary: [
        (None, 1, None),
        ("deposit", 4, 32),
        ("purchase", 1, -5),
        ("withdrawal", 1, 2),
    ],
    bank.active_by_month_of_year: [("February", 1), ("January", 1)],
    bank.active_by_calendar_month: [(FEB_20, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_ROWS_BY_TABLE)


@pytest.mark.parametrize("query", EXPECTED_ROWS_BY_QUERY, ids=query_name)
def test_query_returns_expected_rows(spark, folder, query):
    assert rows(query(spark, folder)) == EXPECTED_ROWS_BY_QUERY[query]


def test_sales_audit_stores_flagged_rows(spark, folder, tmp_path):
    assert ("member_without_join_date", 0) in rows(
        diner.sales_audit(spark, folder, tmp_path)
    )
    assert rows(open_store(spark, tmp_path, "diner").read("audit_sales")) == [
        ("no_card", None, None, 9),
        ("not_on_menu", None, None, 9),
        ("undated", None, None, 9),
        ("unpriced", "A", FEB_21, 2),
    ]


def test_subscription_log_audit_stores_flagged_rows(spark, folder, tmp_path):
    assert ("unknown_plan", 0) in rows(subs.log_audit(spark, folder, tmp_path))
    assert rows(open_store(spark, tmp_path, "subscriptions").read("audit_log")) == [
        ("paid_without_trial", 3, 3, FEB_20, 2),
        ("repeated", 3, 3, FEB_20, 2),
        ("replaced_same_day", 2, 0, JAN_21, 1),
        ("undated", 3, 0, None, 1),
    ]


def test_bank_audit_stores_flagged_rows(spark, folder, tmp_path):
    assert {count for _, count in rows(bank.feed_audit(spark, folder, tmp_path))} == {1}
    store = open_store(spark, tmp_path, "bank")
    assert [
        rows(store.read(name), "check_name", "customer_id") for name in store.names()
    ] == [
        [("ends_before_start", 1), ("incomplete_period", 2), ("repeated_period", 1)],
        [("unallocated_customer", 3)],
        [
            ("negative_amount", 1),
            ("no_amount", 3),
            ("undated_transaction", 3),
            ("unknown_type", 3),
        ],
    ]
