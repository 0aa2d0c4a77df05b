"""Tests for the bank's business rules, using small cases that can be verified by hand."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from countinghouse.bank import balances, interest, nodes, transactions
from countinghouse.sources.schemas import CUSTOMER_NODES, CUSTOMER_TRANSACTIONS
from tests.support import parse_date, rows

OPEN_END_DATE = "9999-12-31"


@pytest.fixture
def ledger(table):
    """Return a factory that builds a transactions DataFrame from rows with ISO date strings."""
    return lambda *records: table(
        CUSTOMER_TRANSACTIONS,
        *(
            (customer_id, parse_date(txn_date), *rest)
            for customer_id, txn_date, *rest in records
        ),
    )


@pytest.fixture
def allocations(table):
    """Return a factory for customer 1's allocations in region 0, given (node, start, end) rows."""
    return lambda *records: table(
        CUSTOMER_NODES,
        *((1, 0, node_id, *map(parse_date, dates)) for node_id, *dates in records),
    )


@pytest.fixture
def winter(ledger):
    return ledger(
        (1, "2020-12-22", "Deposit", 100),
        (1, "2021-01-01", "purchase", 30),
        (1, "2021-03-11", "fee", 90),
    )


def test_balances_carry_forward_across_year_end_and_inactive_months(winter):
    closing_balances = rows(balances.closing_balance(winter))
    assert [row[4:] for row in closing_balances] == [
        (100, None, 100),
        (-30, 100, 70),
        (-90, -30, -20),
    ]
    assert [row[2:] for row in rows(balances.month_end_balances(winter))] == [
        (0, 100, 0),
        (100, 70, 70),
        (70, 70, 70),
        (70, -20, -20),
    ]


def test_interest_accrues_only_on_positive_balance_days(winter):
    assert [
        row[2:] for row in rows(interest.monthly_interest(winter, basis_points=3650))
    ] == [
        (100 * 10, Decimal("1.00")),
        (70 * 31, Decimal("2.17")),
        (70 * 28, Decimal("1.96")),
        (70 * 10, Decimal("0.70")),
    ]


def test_balance_growth_threshold_is_exclusive(ledger):
    january = [(customer_id, "2021-01-01", "deposit", 100) for customer_id in (1, 2)]
    february = [
        (customer_id, "2021-02-01", "deposit", amount)
        for customer_id, amount in [(1, 5), (2, 6), (3, -9)]
    ]
    growth = rows(balances.balance_growth(ledger(*january, *february)))
    assert [row[1:] for row in growth] == [(2, 0, 0, 0, None), (3, 1, 2, 1, 50.0)]


def test_avg_deposits_weights_customers_equally(ledger):
    deposits = [
        (customer_id, "2021-01-01", "deposit", amount)
        for customer_id, amount in [(1, 100), (1, 300), (2, 50)]
    ]
    assert rows(transactions.avg_deposits(ledger(*deposits))) == [(2, 125, 225)]


def test_avg_deposits_rounds_half_up_despite_repeating_decimals(ledger):
    amounts_by_customer = {1: [1, 0, 0], 2: [1, 0, 0], 3: [1, 0, 0], 4: [1]}
    deposits = [
        (customer_id, "2021-01-01", "deposit", amount)
        for customer_id, amounts in amounts_by_customer.items()
        for amount in amounts
    ]
    assert transactions.avg_deposits(ledger(*deposits)).first().avg_deposit_amount == 1


def test_multiple_allocations_do_not_duplicate_customer_months(ledger, allocations):
    customer_dates = [
        (1, "2020-01-01"),
        (1, "2021-01-09"),
        (1, "2020-02-01"),
        (2, "2020-03-01"),
    ]
    transactions_df = ledger(
        *((*customer_date, "deposit", 1) for customer_date in customer_dates)
    )
    allocations_df = allocations(
        (1, "2020-01-01", "2020-01-09"), (2, "2020-01-10", OPEN_END_DATE)
    )
    assert rows(transactions.customer_month_ratio(transactions_df, allocations_df)) == [
        (50.0,)
    ]


def test_allocations_are_deduplicated_and_merged_only_for_node_stays(allocations):
    allocations_df = allocations(
        (1, "2020-01-01", "2020-01-11"),
        (1, "2020-01-01", "2020-01-11"),
        (1, "2020-01-12", "2020-02-01"),
        (1, "2020-02-03", OPEN_END_DATE),
    )
    assert rows(nodes.avg_reallocation_days(allocations_df)) == [(15,)]
    assert [row[5:] for row in rows(nodes.node_stays(allocations_df))] == [
        (31, 2),
        (None, 1),
    ]


def test_older_allocation_resumes_when_newer_one_ends(ledger, allocations):
    allocations_df = allocations(
        (1, "2020-01-05", OPEN_END_DATE), (2, "2020-01-10", "2020-01-20")
    )
    transactions_df = ledger(
        *((1, f"2020-01-{day:02}", "deposit", day) for day in (4, 5, 10, 20, 21))
    )
    by_node_df = balances.txn_by_node(transactions_df, allocations_df)
    assert rows(by_node_df, "node_id", "net_amount") == [
        (None, 4),
        (1, 5 + 21),
        (2, 10 + 20),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_extra_input_columns_do_not_affect_results(winter, allocations):
    allocations_df = allocations(*[(1, "2021-01-01", "2021-01-11")] * 20)
    with_row_ids_df = allocations_df.withColumn("row_id", monotonically_increasing_id())
    for analysis in (
        nodes.reallocation_percentiles,
        partial(balances.txn_by_node, winter),
    ):
        assert rows(analysis(with_row_ids_df)) == rows(analysis(allocations_df))
