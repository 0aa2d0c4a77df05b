"""Tests that report jobs write the expected tables and can be rerun after a failure."""

import shutil
from pathlib import Path

import pytest

from countinghouse.pizza import ratings
from countinghouse.plans import sql
from countinghouse.plans.bank import bank_report
from countinghouse.plans.diner import diner_report
from countinghouse.plans.pizza import pizza_report
from countinghouse.plans.subscriptions import subscription_report
from countinghouse.sources import schemas
from countinghouse.sources.inputs import SchemaError, read_table
from countinghouse.sources.store import open_store
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    fail_after_version_write,
    write_tables,
)

REPORTS = {
    "diner": (diner_report, sql.DINER_TABLES, sql.DINER_ROW_COUNTS),
    "pizza": (pizza_report, sql.PIZZA_TABLES, sql.PIZZA_ROW_COUNTS),
    "subscriptions": (
        subscription_report,
        sql.SUBSCRIPTION_TABLES,
        sql.SUBSCRIPTION_ROW_COUNTS,
    ),
    "bank": (bank_report, sql.BANK_TABLES, sql.BANK_ROW_COUNTS),
}


@pytest.mark.parametrize("business", REPORTS)
def test_rerun_after_failure_writes_correct_tables(spark, odd_dir, tmp_path, business):
    report, sql_by_table, row_counts_sql = REPORTS[business]
    original_inputs = {path: path.read_bytes() for path in Path(odd_dir).iterdir()}
    with fail_after_version_write(f"/{list(sql_by_table)[5]}", number=1), pytest.raises(
        Stopped
    ):
        report(spark, odd_dir, tmp_path)

    assert_matches_sql(report(spark, odd_dir, tmp_path), odd_dir, row_counts_sql)
    store = open_store(spark, tmp_path, business)
    for name, statement in sql_by_table.items():
        assert_matches_sql(store.read(name), odd_dir, statement)
    assert {
        path: path.read_bytes() for path in Path(odd_dir).iterdir()
    } == original_inputs


@pytest.mark.parametrize("business", REPORTS)
def test_empty_results_are_stored_and_listed(spark, empty_dir, tmp_path, business):
    report, sql_by_table, row_counts_sql = REPORTS[business]
    assert_matches_sql(report(spark, empty_dir, tmp_path), empty_dir, row_counts_sql)
    assert set(open_store(spark, tmp_path, business).names()) >= set(sql_by_table)


@pytest.mark.usefixtures("nothing_is_small")
def test_diner_report_matches_sql_with_skewed_keys(spark, hot_dir, tmp_path):
    diner_report(spark, hot_dir, tmp_path)
    for name, statement in sql.DINER_TABLES.items():
        assert_matches_sql(
            open_store(spark, tmp_path, "diner").read(name), hot_dir, statement
        )


def test_duplicate_runner_orders_are_counted_once(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables[schemas.RUNNER_ORDERS] = tables[schemas.RUNNER_ORDERS] * 2
    data_dir = write_tables(tmp_path / "in", tables)
    pizza_report(spark, data_dir, tmp_path)
    store = open_store(spark, tmp_path, "pizza")
    for result_name in (
        "order_totals",
        "largest_order",
        "prep_time_by_size",
        "delivery_report",
    ):
        name = f"pizza_{result_name}"
        assert_matches_sql(store.read(name), data_dir, sql.PIZZA_TABLES[name])


def test_subscription_report_accepts_custom_year_and_customers(
    spark, odd_dir, tmp_path
):
    subscription_report(spark, odd_dir, tmp_path, year=2021, customer_ids=[2])
    store = open_store(spark, tmp_path, "subscriptions")
    for name, statement in sql.SUBSCRIPTION_TABLES.items():
        next_year_sql = statement.replace("2021", "2022").replace("2020", "2021")
        assert_matches_sql(
            store.read(name), odd_dir, next_year_sql.replace("1, 87, 99, 290, 400", "2")
        )


def test_invalid_input_schema_fails_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {schemas.DINER_SALES: [], schemas.MEMBERS: []}
    )
    shutil.copy(schemas.MEMBERS.path(data_dir), schemas.MENU.path(data_dir))
    with pytest.raises(SchemaError, match="product_id is missing"):
        diner_report(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_every_rating_is_loaded_or_rejected_once(spark, odd_dir, tmp_path):
    submitted_df = read_table(spark, odd_dir, schemas.RUNNER_RATING)
    store = open_store(spark, tmp_path, "pizza")
    for _ in range(2):
        loaded_df = ratings.load_ratings(submitted_df, store)
        assert (
            loaded_df.count() + store.read(ratings.REJECTED_TABLE).count()
            == submitted_df.count()
        )
