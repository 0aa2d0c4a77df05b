"""Test the physical plan properties that the queries rely on to scale."""

import re
from threading import Lock
from unittest import mock

import pytest

from countinghouse.bank import queries as bank
from countinghouse.cli import BUSINESSES
from countinghouse.diner import queries as diner
from countinghouse.operators import skew
from countinghouse.operators.joins import BROADCAST_SETTING
from countinghouse.pizza import queries as pizza
from countinghouse.pizza.cleaning import DISPATCH_TABLE, LINES_TABLE
from countinghouse.plans.pizza import pizza_report
from countinghouse.subscriptions import queries as subs
from tests.support import plan_text, query_name, settings

ALL_QUERIES = [
    query for business in BUSINESSES.values() for query in business.queries.values()
]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Return a list that collects the plan of each DataFrame written during the test."""
    dataframe_class, plans = type(spark.range(0)), []
    original_write = dataframe_class.write.fget
    lock = Lock()

    def record_write(df):
        with lock:
            plans.append(plan_text(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(record_write))
    return plans


@pytest.mark.parametrize("query", ALL_QUERIES, ids=query_name)
@pytest.mark.usefixtures("nothing_is_small")
def test_no_python_udfs_or_keyless_joins(spark, hot_dir, written_plans, query):
    final_plan = plan_text(query(spark, hot_dir))
    for plan in (final_plan, *written_plans):
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "query",
    [
        diner.first_item,
        diner.member_ranking,
        diner.customer_profile,
        subs.plan_periods,
        subs.payments,
        bank.node_stays,
        bank.month_end_balances,
        bank.monthly_interest,
    ],
    ids=query_name,
)
def test_operations_on_same_key_share_one_shuffle(spark, sample_dir, query):
    with mock.patch.object(skew, "_search", return_value=None):
        assert (
            plan_text(query(spark, sample_dir)).count("Exchange hashpartitioning") == 1
        )


@pytest.mark.parametrize(
    "query",
    [subs.plan_periods, subs.payments, bank.node_stays, bank.month_end_balances],
    ids=query_name,
)
@pytest.mark.usefixtures("nothing_is_small")
def test_hot_keys_add_one_extra_shuffle(spark, hot_dir, query):
    assert plan_text(query(spark, hot_dir)).count("Exchange hashpartitioning") == 2


def test_favourite_item_does_not_shuffle_by_product_name(spark, sample_dir):
    plan = plan_text(diner.favourite_item(spark, sample_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert len(shuffle_keys) == 2 and "product_name" not in "".join(shuffle_keys)


@pytest.mark.usefixtures("nothing_is_small")
def test_favourite_item_joins_large_menu_once_without_broadcast(spark, sample_dir):
    with mock.patch.object(skew, "_search", return_value=None):
        plan = plan_text(diner.favourite_item(spark, sample_dir))
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin"]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (pizza.order_labels, 0),
        (pizza.ingredient_lists, 0),
        (pizza.ingredient_summaries, 1),
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_ticket_queries_use_single_scan_at_any_size(
    spark, hot_dir, written_plans, query, shuffles
):
    plan = plan_text(query(spark, hot_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), written_plans) == (
        1,
        shuffles,
        [],
    )
    assert "from_json" not in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_pizza_report_detects_hot_order_ids_once(spark, hot_dir):
    with mock.patch.object(skew, "_search", wraps=skew._search) as search_spy:
        pizza_report(spark, hot_dir)
    assert [call.args[1] for call in search_spy.call_args_list].count(["order_id"]) == 1


def test_pizza_report_shares_scans_of_cleaned_tables(spark, odd_dir, written_plans):
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(spark, full_paths_conf), mock.patch.object(
        skew, "_search", return_value=None
    ):
        pizza_report(spark, odd_dir)
    plans = "".join(written_plans)
    assert (plans.count(f"/{LINES_TABLE}/"), plans.count(f"/{DISPATCH_TABLE}/")) == (
        12,
        8,
    )


@pytest.mark.parametrize(
    "query", [bank.txn_by_node, pizza.usage_by_list], ids=query_name
)
def test_fanned_out_join_side_is_shuffled_regardless_of_file_size(
    spark, sample_dir, query
):
    last_join = re.search(r"\w+Join", plan_text(query(spark, sample_dir)))
    assert last_join[0] == "SortMergeJoin"


def test_delivery_report_shuffles_orders_dispatch_and_ratings_once_each(
    spark, sample_dir, written_plans
):
    with settings(spark, {BROADCAST_SETTING: "-1"}):
        pizza.store_delivery_report(spark, sample_dir)
    assert [plan.count("Exchange") for plan in written_plans] == [3]


@pytest.mark.parametrize(
    ("query", "in_scan"),
    [
        (subs.journeys, "In(customer_id"),
        (subs.annual_upgrades, "LessThanOrEqual(start_date,2020-12-31)"),
        (subs.events_after_year, "GreaterThan(start_date,2020-12-31)"),
        (pizza.hourly_volume, "ReadSchema: struct<order_time:timestamp_ntz>"),
        (pizza.duration_range, "ReadSchema: struct<duration:string>"),
        (pizza.revenue, "ReadSchema: struct<order_id:bigint,cancellation:string>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, query, in_scan
):
    assert in_scan in plan_text(query(spark, sample_dir), "formatted")
