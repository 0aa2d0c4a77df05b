"""The row counts that the report jobs return, as DuckDB SQL. The tests compare the two."""

from countinghouse.bank import sql as bank
from countinghouse.diner import sql as diner
from countinghouse.pizza import sql as pizza
from countinghouse.subscriptions import sql as subs

DINER_TABLES = {
    "diner_total_spend": diner.TOTAL_SPEND,
    "diner_visit_days": diner.VISIT_DAYS,
    "diner_first_item": diner.FIRST_ITEM,
    "diner_top_item": diner.TOP_ITEM,
    "diner_favourite_item": diner.FAVOURITE_ITEM,
    "diner_first_member_item": diner.FIRST_MEMBER_ITEM,
    "diner_last_premember_item": diner.LAST_PREMEMBER_ITEM,
    "diner_premember_spend": diner.PREMEMBER_SPEND,
    "diner_points": diner.POINTS,
    "diner_promo_points": diner.PROMO_POINTS,
    "diner_member_flag": diner.MEMBER_FLAG,
    "diner_member_ranking": diner.MEMBER_RANKING,
}

PIZZA_TABLES = {
    "prep_customer_orders": pizza.CLEAN_LINES,
    "prep_runner_orders": pizza.CLEAN_DISPATCH,
    "prep_order_changes": pizza.ORDER_CHANGES,
    "pizza_order_totals": pizza.ORDER_TOTALS,
    "pizza_deliveries_by_runner": pizza.DELIVERIES_BY_RUNNER,
    "pizza_delivered_by_type": pizza.DELIVERED_BY_TYPE,
    "pizza_types_by_customer": pizza.TYPES_BY_CUSTOMER,
    "pizza_largest_order": pizza.LARGEST_ORDER,
    "pizza_changes_by_customer": pizza.CHANGES_BY_CUSTOMER,
    "pizza_both_changes": pizza.BOTH_CHANGES,
    "pizza_hourly_volume": pizza.HOURLY_VOLUME,
    "pizza_weekday_volume": pizza.WEEKDAY_VOLUME,
    "pizza_signups_by_week": pizza.SIGNUPS_BY_WEEK,
    "pizza_avg_pickup_time": pizza.AVG_PICKUP_TIME,
    "pizza_prep_time_by_size": pizza.PREP_TIME_BY_SIZE,
    "pizza_avg_distance": pizza.AVG_DISTANCE,
    "pizza_duration_range": pizza.DURATION_RANGE,
    "pizza_delivery_speed": pizza.DELIVERY_SPEED,
    "pizza_success_by_runner": pizza.SUCCESS_BY_RUNNER,
    "pizza_revenue": pizza.REVENUE,
    "pizza_revenue_with_extras": pizza.REVENUE_WITH_EXTRAS,
    "pizza_net_revenue": pizza.NET_REVENUE,
    "pizza_standard_ingredients": pizza.STANDARD_INGREDIENTS,
    "pizza_top_extra": pizza.TOP_EXTRA,
    "pizza_top_exclusion": pizza.TOP_EXCLUSION,
    "pizza_order_labels": pizza.ORDER_LABELS,
    "pizza_ingredient_lists": pizza.INGREDIENT_SUMMARIES,
    "pizza_ingredient_usage": pizza.USAGE_BY_LIST,
    "pizza_ratings": pizza.RATINGS,
    "pizza_delivery_report": pizza.DELIVERY_REPORT,
    "pizza_add_menu_item": pizza.EXTENDED_MENU,
}

SUBSCRIPTION_TABLES = {
    "subs_total_customers": subs.TOTAL_CUSTOMERS,
    "subs_journeys": subs.JOURNEYS,
    "subs_trials_by_month": subs.TRIALS_BY_MONTH_OF_YEAR,
    "subs_events_after_year": subs.EVENTS_AFTER_YEAR,
    "subs_churn_rate": subs.CHURN_RATE,
    "subs_churn_after_trial": subs.CHURN_AFTER_TRIAL,
    "subs_plan_after_trial": subs.PLAN_AFTER_TRIAL,
    "subs_plan_snapshot": subs.PLAN_SNAPSHOT,
    "subs_annual_upgrades": subs.ANNUAL_UPGRADES,
    "subs_days_to_annual": subs.DAYS_TO_ANNUAL,
    "subs_days_to_annual_bins": subs.DAYS_TO_ANNUAL_BINS,
    "subs_downgrades": subs.DOWNGRADES,
}

BANK_TABLES = {
    "bank_total_nodes": bank.TOTAL_NODES,
    "bank_nodes_per_region": bank.NODES_PER_REGION,
    "bank_customers_per_region": bank.CUSTOMERS_PER_REGION,
    "bank_avg_reallocation_days": bank.AVG_REALLOCATION_DAYS,
    "bank_txn_summary": bank.TXN_SUMMARY,
    "bank_avg_deposits": bank.AVG_DEPOSITS,
    "bank_active_customers": bank.ACTIVE_BY_MONTH_OF_YEAR,
    "bank_closing_balance": bank.CLOSING_BALANCE,
    "bank_customer_month_ratio": bank.CUSTOMER_MONTH_RATIO,
}


def _build_row_counts_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result, count(*) AS row_count FROM ({statement})"
        for name, statement in tables.items()
    )


DINER_ROW_COUNTS = _build_row_counts_sql(DINER_TABLES)
PIZZA_ROW_COUNTS = _build_row_counts_sql(PIZZA_TABLES)
SUBSCRIPTION_ROW_COUNTS = _build_row_counts_sql(SUBSCRIPTION_TABLES)
BANK_ROW_COUNTS = _build_row_counts_sql(BANK_TABLES)
