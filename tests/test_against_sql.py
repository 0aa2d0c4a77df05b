"""Check every exact-result query against its DuckDB reference SQL in each input scenario."""

from functools import partial

import pytest

from countinghouse.bank import queries as bank
from countinghouse.bank import sql as bank_sql
from countinghouse.cli import BUSINESSES
from countinghouse.diner import queries as diner
from countinghouse.diner import sql as diner_sql
from countinghouse.pizza import queries as pizza
from countinghouse.pizza import sql as pizza_sql
from countinghouse.session import run_concurrently
from countinghouse.streaming import queries as streams
from countinghouse.streaming import sql as stream_sql
from countinghouse.subscriptions import queries as subs
from countinghouse.subscriptions import sql as subs_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    create_session_with_config,
    query_name,
    sql_rows,
)

DINER_SQL_BY_QUERY = {
    diner.total_spend: diner_sql.TOTAL_SPEND,
    diner.visit_days: diner_sql.VISIT_DAYS,
    diner.first_item: diner_sql.FIRST_ITEM,
    diner.top_item: diner_sql.TOP_ITEM,
    diner.favourite_item: diner_sql.FAVOURITE_ITEM,
    diner.first_member_item: diner_sql.FIRST_MEMBER_ITEM,
    diner.last_premember_item: diner_sql.LAST_PREMEMBER_ITEM,
    diner.premember_spend: diner_sql.PREMEMBER_SPEND,
    diner.points: diner_sql.POINTS,
    diner.promo_points: diner_sql.PROMO_POINTS,
    diner.member_flag: diner_sql.MEMBER_FLAG,
    diner.member_ranking: diner_sql.MEMBER_RANKING,
    diner.membership_effect: diner_sql.MEMBERSHIP_EFFECT,
    diner.customer_profile: diner_sql.CUSTOMER_PROFILE,
    diner.sales_audit: diner_sql.SALES_AUDIT,
}
PIZZA_SQL_BY_QUERY = {
    pizza.store_clean_lines: pizza_sql.CLEAN_LINES,
    pizza.store_clean_dispatch: pizza_sql.CLEAN_DISPATCH,
    pizza.store_order_changes: pizza_sql.ORDER_CHANGES,
    pizza.order_totals: pizza_sql.ORDER_TOTALS,
    pizza.delivered_by_type: pizza_sql.DELIVERED_BY_TYPE,
    pizza.types_by_customer: pizza_sql.TYPES_BY_CUSTOMER,
    pizza.largest_order: pizza_sql.LARGEST_ORDER,
    pizza.changes_by_customer: pizza_sql.CHANGES_BY_CUSTOMER,
    pizza.both_changes: pizza_sql.BOTH_CHANGES,
    pizza.hourly_volume: pizza_sql.HOURLY_VOLUME,
    pizza.weekday_volume: pizza_sql.WEEKDAY_VOLUME,
    pizza.signups_by_week: pizza_sql.SIGNUPS_BY_WEEK,
    pizza.deliveries_by_runner: pizza_sql.DELIVERIES_BY_RUNNER,
    pizza.success_by_runner: pizza_sql.SUCCESS_BY_RUNNER,
    pizza.avg_pickup_time: pizza_sql.AVG_PICKUP_TIME,
    pizza.avg_distance: pizza_sql.AVG_DISTANCE,
    pizza.duration_range: pizza_sql.DURATION_RANGE,
    pizza.delivery_speed: pizza_sql.DELIVERY_SPEED,
    pizza.prep_time_by_size: pizza_sql.PREP_TIME_BY_SIZE,
    pizza.revenue: pizza_sql.REVENUE,
    pizza.revenue_with_extras: pizza_sql.REVENUE_WITH_EXTRAS,
    pizza.net_revenue: pizza_sql.NET_REVENUE,
    pizza.monthly_payouts: pizza_sql.MONTHLY_PAYOUTS,
    pizza.top_extra: pizza_sql.TOP_EXTRA,
    pizza.top_exclusion: pizza_sql.TOP_EXCLUSION,
    pizza.order_labels: pizza_sql.ORDER_LABELS,
    pizza.feed_audit: pizza_sql.FEED_AUDIT,
    pizza.ingredient_summaries: pizza_sql.INGREDIENT_SUMMARIES,
    pizza.ingredient_lists: pizza_sql.INGREDIENT_LISTS,
    pizza.usage_by_list: pizza_sql.USAGE_BY_LIST,
    pizza.portions_used: pizza_sql.PORTIONS_USED,
    pizza.store_standard_ingredients: pizza_sql.STANDARD_INGREDIENTS,
    pizza.store_extended_menu: pizza_sql.EXTENDED_MENU,
    pizza.store_ratings: pizza_sql.RATINGS,
    pizza.store_rating_loads: pizza_sql.RATING_LOADS,
    pizza.store_delivery_report: pizza_sql.DELIVERY_REPORT,
    pizza.scorecard_by_runner: pizza_sql.SCORECARD_BY_RUNNER,
}
SUBSCRIPTIONS_SQL_BY_QUERY = {
    subs.total_customers: subs_sql.TOTAL_CUSTOMERS,
    subs.journeys: subs_sql.JOURNEYS,
    subs.plan_periods: subs_sql.PLAN_PERIODS,
    subs.plan_moves: subs_sql.PLAN_TRANSITIONS,
    subs.events_after_year: subs_sql.EVENTS_AFTER_YEAR,
    subs.churn_rate: subs_sql.CHURN_RATE,
    subs.churn_after_trial: subs_sql.CHURN_AFTER_TRIAL,
    subs.plan_after_trial: subs_sql.PLAN_AFTER_TRIAL,
    subs.plan_snapshot: subs_sql.PLAN_SNAPSHOT,
    subs.downgrades: subs_sql.DOWNGRADES,
    subs.annual_upgrades: subs_sql.ANNUAL_UPGRADES,
    subs.days_to_annual: subs_sql.DAYS_TO_ANNUAL,
    subs.days_to_annual_bins: subs_sql.DAYS_TO_ANNUAL_BINS,
    subs.cohort_retention: subs_sql.COHORT_RETENTION,
    subs.trials_by_month_of_year: subs_sql.TRIALS_BY_MONTH_OF_YEAR,
    subs.trials_by_calendar_month: subs_sql.TRIALS_BY_CALENDAR_MONTH,
    subs.store_current_plans: subs_sql.CURRENT_PLANS,
    subs.payments: subs_sql.PAYMENTS,
    subs.revenue_bridge: subs_sql.REVENUE_BRIDGE,
    subs.log_audit: subs_sql.LOG_AUDIT,
}
BANK_SQL_BY_QUERY = {
    bank.total_nodes: bank_sql.TOTAL_NODES,
    bank.nodes_per_region: bank_sql.NODES_PER_REGION,
    bank.customers_per_region: bank_sql.CUSTOMERS_PER_REGION,
    bank.avg_reallocation_days: bank_sql.AVG_REALLOCATION_DAYS,
    bank.node_stays: bank_sql.NODE_STAYS,
    bank.txn_summary: bank_sql.TXN_SUMMARY,
    bank.avg_deposits: bank_sql.AVG_DEPOSITS,
    bank.customer_month_ratio: bank_sql.CUSTOMER_MONTH_RATIO,
    bank.closing_balance: bank_sql.CLOSING_BALANCE,
    bank.month_end_balances: bank_sql.MONTH_END_BALANCES,
    bank.balance_growth: bank_sql.BALANCE_GROWTH,
    bank.monthly_interest: bank_sql.MONTHLY_INTEREST,
    bank.txn_by_node: bank_sql.TXN_BY_NODE,
    bank.node_holdings: bank_sql.NODE_HOLDINGS,
    bank.active_by_month_of_year: bank_sql.ACTIVE_BY_MONTH_OF_YEAR,
    bank.active_by_calendar_month: bank_sql.ACTIVE_BY_CALENDAR_MONTH,
    bank.feed_audit: bank_sql.FEED_AUDIT,
}
STREAMS_SQL_BY_QUERY = {
    streams.balances: stream_sql.BALANCES,
    streams.hourly_orders: stream_sql.HOURLY_ORDERS,
    streams.plan_moves: subs_sql.PLAN_TRANSITIONS,
    streams.pickup_waits: stream_sql.PICKUP_WAITS,
}
ORDERED_QUERIES = {
    diner.membership_effect,
    pizza.hourly_volume,
    pizza.weekday_volume,
    pizza.portions_used,
    subs.events_after_year,
    subs.plan_snapshot,
    subs.days_to_annual_bins,
    subs.revenue_bridge,
    bank.nodes_per_region,
    bank.customers_per_region,
    bank.txn_summary,
    bank.balance_growth,
    bank.active_by_month_of_year,
    bank.active_by_calendar_month,
}
SQL_BY_QUERY = (
    DINER_SQL_BY_QUERY
    | PIZZA_SQL_BY_QUERY
    | SUBSCRIPTIONS_SQL_BY_QUERY
    | BANK_SQL_BY_QUERY
)
# These return estimates or unrounded values, so they are tested separately below and in test_models.
APPROXIMATE_QUERIES = {
    diner.basket_rules,
    diner.recommendations,
    pizza.demand_forecast,
    pizza.speed_trend,
    pizza.prep_time_fit,
    pizza.predicted_durations,
    subs.churn_scores,
    subs.plan_mix_forecast,
    bank.customer_segments,
    bank.monthly_customers,
    bank.node_flow_rank,
    bank.reallocation_percentiles,
}


@pytest.fixture(scope="module")
def situations(spark, sample_dir, odd_dir, hot_dir, empty_dir):
    """Map each scenario to its session and data directory; config overrides get their own session."""
    return {
        "sample": (spark, sample_dir),
        "odd rows": (spark, odd_dir),
        "odd rows, ANSI mode off": (
            create_session_with_config(spark, {"spark.sql.ansi.enabled": False}),
            odd_dir,
        ),
        "hot keys, treated as large": (
            create_session_with_config(spark, LARGE_DATA_SETTINGS),
            hot_dir,
        ),
        "empty": (spark, empty_dir),
    }


def test_all_registered_queries_are_covered():
    registered_queries = {
        query for business in BUSINESSES.values() for query in business.queries.values()
    }
    assert registered_queries == SQL_BY_QUERY.keys() | APPROXIMATE_QUERIES


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=query_name)
def test_query_matches_reference_sql(spark, situations, query):
    def check_scenario(scenario):
        session, data_dir = situations[scenario]
        result_df = query(session, data_dir)
        try:
            assert_matches_sql(
                result_df,
                data_dir,
                SQL_BY_QUERY[query],
                ordered=query in ORDERED_QUERIES,
            )
        except AssertionError as error:
            pytest.fail(f"{scenario}: {error}")

    run_concurrently(
        spark, [partial(check_scenario, scenario) for scenario in situations]
    )


@pytest.mark.parametrize("stream", STREAMS_SQL_BY_QUERY, ids=query_name)
def test_final_stream_result_matches_reference_sql(spark, data_dir, stream):
    assert_matches_sql(stream(spark, data_dir), data_dir, STREAMS_SQL_BY_QUERY[stream])


def test_prep_time_regression_matches_reference_sql(spark, data_dir):
    (expected,) = sql_rows(data_dir, pizza_sql.PREP_TIME_FIT)
    (actual,) = pizza.prep_time_fit(spark, data_dir).collect()
    assert list(actual) == [
        value and pytest.approx(value, rel=1e-10) for value in expected
    ]
