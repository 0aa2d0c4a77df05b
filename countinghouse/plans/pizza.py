"""Pizza delivery report job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countinghouse.functions.dates import truncate_to_hour
from countinghouse.operators.counting import compute_value_counts
from countinghouse.operators.skew import sharing_hot_keys
from countinghouse.pizza import (
    DOMAIN,
    INPUTS,
    cleaning,
    delivery,
    ingredients,
    menu,
    orders,
    ratings,
    takings,
    tickets,
)
from countinghouse.plans.summary import count_table_rows
from countinghouse.session import run_concurrently
from countinghouse.sources.inputs import read_tables
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import open_store

ResultBuilders = dict[str, Callable[[], DataFrame]]


def pizza_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw feeds, load the ratings, write all result tables, and extend the menu.

    Queries read the stored cleaned tables to avoid reparsing free-text fields. The extended menu
    is written last, to a separate table that no other result depends on.
    """
    raw_lines, raw_dispatch, runners, raw_ratings, recipes, toppings = read_tables(
        spark, data_dir, *INPUTS
    )
    store = open_store(spark, output_dir, DOMAIN)

    lines, dispatch, valid_ratings, standard_ingredients = run_concurrently(
        spark,
        [
            lambda: store.replace(
                cleaning.LINES_TABLE, cleaning.clean_lines(raw_lines)
            ),
            lambda: store.replace(
                cleaning.DISPATCH_TABLE, cleaning.clean_dispatch(raw_dispatch)
            ),
            lambda: ratings.load_ratings(raw_ratings, store),
            lambda: menu.store_standard_ingredients(recipes, toppings, store),
        ],
    )
    output_tables = {
        cleaning.LINES_TABLE: lines,
        cleaning.DISPATCH_TABLE: dispatch,
        ratings.RATINGS_TABLE: valid_ratings,
        menu.STANDARD_INGREDIENTS_TABLE: standard_ingredients,
    }

    write_actions = [
        lambda: store.replace_all(
            _get_order_summary_builders(lines, dispatch, valid_ratings)
        ),
        lambda: store.replace_all(
            _get_order_builders(lines, dispatch, raw_dispatch, recipes)
        ),
        lambda: store.replace_all(
            _get_runner_builders(lines, dispatch, raw_dispatch, runners)
        ),
        lambda: store.replace_all(
            _get_ingredient_builders(lines, dispatch, recipes, toppings)
        ),
        lambda: store.replace_all(_get_revenue_builders(lines, dispatch, recipes)),
        lambda: store.replace_all(_get_popularity_builders(lines, toppings)),
    ]
    with sharing_hot_keys(spark):
        for written_tables in run_concurrently(spark, write_actions):
            output_tables |= written_tables

    output_tables[menu.EXTENDED_MENU_TABLE] = menu.extend_menu(recipes, toppings, store)
    return count_table_rows(output_tables)


def _get_order_summary_builders(
    lines: DataFrame, dispatch: DataFrame, valid_ratings: DataFrame
) -> ResultBuilders:
    order_summaries = materialize(
        orders.join_dispatch_reports(orders.summarize_orders(lines), dispatch), "orders"
    )
    return {
        "pizza_order_totals": lambda: orders.order_totals(
            order_summaries.filter(~col("repeated"))
        ),
        "pizza_largest_order": lambda: orders.largest_order(order_summaries),
        "pizza_prep_time_by_size": lambda: delivery.prep_time_by_size(order_summaries),
        ratings.DELIVERY_REPORT_TABLE: lambda: ratings.delivery_report(
            order_summaries, valid_ratings
        ),
    }


def _get_order_builders(
    lines: DataFrame, dispatch: DataFrame, raw_dispatch: DataFrame, recipes: DataFrame
) -> ResultBuilders:
    change_counts = materialize(
        orders.count_changes_by_type(lines, dispatch), "change-counts"
    )
    return {
        "pizza_delivered_by_type": lambda: orders.count_delivered_by_type(
            lines, raw_dispatch, recipes
        ),
        "pizza_types_by_customer": lambda: orders.count_types_by_customer(lines),
        "pizza_changes_by_customer": lambda: orders.count_changes_by_customer(
            change_counts
        ),
        "pizza_both_changes": lambda: orders.count_pizzas_with_both_changes(
            change_counts
        ),
    }


def _get_popularity_builders(lines: DataFrame, toppings: DataFrame) -> ResultBuilders:
    hour = truncate_to_hour(col("order_time")).alias("order_time")
    hour_counts, extra_counts, exclusion_counts = compute_value_counts(
        lines.select(hour, "extras", "exclusions")
    ).values()
    return {
        "pizza_hourly_volume": lambda: orders.compute_hourly_volume(
            hour_counts, "count"
        ),
        "pizza_weekday_volume": lambda: orders.compute_weekday_volume(
            hour_counts, "count"
        ),
        "pizza_top_extra": lambda: ingredients.find_top_extra(
            extra_counts, toppings, "count"
        ),
        "pizza_top_exclusion": lambda: ingredients.find_top_exclusion(
            exclusion_counts, toppings, "count"
        ),
    }


def _get_runner_builders(
    lines: DataFrame, dispatch: DataFrame, raw_dispatch: DataFrame, runners: DataFrame
) -> ResultBuilders:
    return {
        "pizza_avg_pickup_time": lambda: delivery.compute_avg_pickup_time(
            lines, dispatch
        ),
        "pizza_avg_distance": lambda: delivery.compute_avg_distance(
            lines, raw_dispatch
        ),
        "pizza_signups_by_week": lambda: delivery.count_signups_by_week(runners),
        "pizza_deliveries_by_runner": lambda: delivery.count_deliveries_by_runner(
            raw_dispatch
        ),
        "pizza_success_by_runner": lambda: delivery.compute_success_by_runner(dispatch),
        "pizza_duration_range": lambda: delivery.compute_duration_range(dispatch),
        "pizza_delivery_speed": lambda: delivery.compute_delivery_speed(dispatch),
    }


def _get_ingredient_builders(
    lines: DataFrame, dispatch: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> ResultBuilders:
    menu_tables = recipes, toppings
    return {
        cleaning.CHANGES_TABLE: lambda: cleaning.explode_topping_changes(lines),
        "pizza_ingredient_lists": lambda: tickets.build_ingredient_summaries(
            lines, *menu_tables
        ),
        "pizza_ingredient_usage": lambda: ingredients.compute_usage_by_list(
            lines, dispatch, *menu_tables
        ),
        "pizza_order_labels": lambda: tickets.build_order_labels(lines, *menu_tables),
    }


def _get_revenue_builders(
    lines: DataFrame, dispatch: DataFrame, recipes: DataFrame
) -> ResultBuilders:
    sold_orders = takings.build_sold_orders(lines, dispatch, recipes)
    totals = materialize(takings.compute_grand_totals(sold_orders), "grand-totals")
    return {
        "pizza_revenue": lambda: takings.revenue(totals),
        "pizza_revenue_with_extras": lambda: takings.revenue_with_extras(totals),
        "pizza_net_revenue": lambda: takings.net_revenue(totals),
    }
