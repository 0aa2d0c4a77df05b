"""Entry points for the pizza delivery queries, each run on a directory of input tables.

Queries that take ``output_dir`` write their result to its ``pizza`` subdirectory and return the
table as read back. If it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from countinghouse.pizza import (
    DOMAIN,
    audit,
    cleaning,
    delivery,
    demand,
    duration_model,
    ingredients,
    menu,
    orders,
    ratings,
    scorecards,
    takings,
    tickets,
)
from countinghouse.sources.inputs import read_table, read_tables
from countinghouse.sources.schemas import (
    CUSTOMER_ORDERS,
    PIZZA_RECIPES,
    PIZZA_TOPPINGS,
    RUNNER_ORDERS,
    RUNNER_RATING,
    RUNNERS,
    InputTable,
)
from countinghouse.sources.store import open_store

# Default start date for the demand forecast and for the second batch of ratings.
LATEST_MONTH = datetime.date(2021, 6, 1)


def store_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order lines with empty lists normalized to null."""
    lines = cleaning.clean_lines(read_table(spark, data_dir, CUSTOMER_ORDERS))
    return open_store(spark, output_dir, DOMAIN).replace(cleaning.LINES_TABLE, lines)


def store_clean_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dispatch reports with times, distances and durations parsed into typed columns."""
    dispatch = cleaning.clean_dispatch(read_table(spark, data_dir, RUNNER_ORDERS))
    return open_store(spark, output_dir, DOMAIN).replace(
        cleaning.DISPATCH_TABLE, dispatch
    )


def store_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order lines exploded into individual exclusions and extras."""
    changes = cleaning.explode_topping_changes(
        *_read_cleaned_tables(spark, data_dir, CUSTOMER_ORDERS)
    )
    return open_store(spark, output_dir, DOMAIN).replace(
        cleaning.CHANGES_TABLE, changes
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of pizzas and orders."""
    return orders.order_totals(_load_order_summaries(spark, data_dir))


def delivered_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas by pizza name."""
    tables = read_tables(spark, data_dir, CUSTOMER_ORDERS, RUNNER_ORDERS, PIZZA_RECIPES)
    return orders.count_delivered_by_type(*tables)


def types_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the meat and vegetarian pizzas ordered by each customer."""
    return orders.count_types_by_customer(read_table(spark, data_dir, CUSTOMER_ORDERS))


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order with the most pizzas, both including and excluding cancelled orders."""
    uncancelled = cleaning.filter_uncancelled(
        *_read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    )
    return orders.largest_order(
        orders.join_dispatch_reports(
            _load_order_summaries(spark, data_dir), uncancelled
        )
    )


def changes_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas with and without topping changes."""
    counts = orders.count_changes_by_type(
        *_read_cleaned_tables(spark, data_dir, CUSTOMER_ORDERS, RUNNER_ORDERS)
    )
    return orders.count_changes_by_customer(counts)


def both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas that have both exclusions and extras."""
    counts = orders.count_changes_by_type(
        *_read_cleaned_tables(spark, data_dir, CUSTOMER_ORDERS, RUNNER_ORDERS)
    )
    return orders.count_pizzas_with_both_changes(counts)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered by hour of the day."""
    return orders.compute_hourly_volume(read_table(spark, data_dir, CUSTOMER_ORDERS))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered by day of the week."""
    return orders.compute_weekday_volume(read_table(spark, data_dir, CUSTOMER_ORDERS))


def signups_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runner signups by week of the year."""
    return delivery.count_signups_by_week(read_table(spark, data_dir, RUNNERS))


def deliveries_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each runner's orders that have a recorded pickup time, regardless of its format."""
    return delivery.count_deliveries_by_runner(
        read_table(spark, data_dir, RUNNER_ORDERS)
    )


def success_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each runner's orders that were picked up."""
    return delivery.compute_success_by_runner(
        *_read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    )


def avg_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average time to pickup for each runner."""
    return delivery.compute_avg_pickup_time(
        *_read_cleaned_tables(spark, data_dir, CUSTOMER_ORDERS, RUNNER_ORDERS)
    )


def avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delivery distance for each customer."""
    return delivery.compute_avg_distance(
        *read_tables(spark, data_dir, CUSTOMER_ORDERS, RUNNER_ORDERS)
    )


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum delivery durations."""
    return delivery.compute_duration_range(
        *_read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    )


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each uncancelled delivery."""
    return delivery.compute_delivery_speed(
        *_read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    )


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each runner's delivery speed over time."""
    return delivery.compute_speed_trend(
        *_read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, day: datetime.date = LATEST_MONTH
) -> DataFrame:
    """Forecast hourly demand per pizza for the four weeks from ``day``, using earlier orders."""
    lines, recipes = read_tables(spark, data_dir, CUSTOMER_ORDERS, PIZZA_RECIPES)
    return demand.forecast_hourly_demand(lines, recipes, day)


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preparation time by order size."""
    (dispatch,) = _read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    return delivery.prep_time_by_size(
        orders.join_dispatch_reports(_load_order_summaries(spark, data_dir), dispatch)
    )


def prep_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression estimating the preparation minutes added by each additional pizza."""
    return delivery.fit_prep_time_regression(
        *_read_cleaned_tables(spark, data_dir, CUSTOMER_ORDERS, RUNNER_ORDERS)
    )


def predicted_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the durations of recent deliveries with a model trained on earlier ones."""
    return duration_model.predict_durations(
        *_read_cleaned_tables(spark, data_dir, RUNNER_ORDERS)
    )


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pizza revenue, excluding charges for extras."""
    return takings.revenue(
        takings.compute_grand_totals(_load_sold_orders(spark, data_dir))
    )


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, including charges for extras."""
    return takings.revenue_with_extras(
        takings.compute_grand_totals(_load_sold_orders(spark, data_dir))
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of runner pay."""
    return takings.net_revenue(
        takings.compute_grand_totals(_load_sold_orders(spark, data_dir))
    )


def monthly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's monthly payout statement."""
    return takings.compute_monthly_payouts(_load_sold_orders(spark, data_dir))


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently added topping."""
    return ingredients.find_top_extra(
        *read_tables(spark, data_dir, CUSTOMER_ORDERS, PIZZA_TOPPINGS)
    )


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently excluded topping."""
    return ingredients.find_top_exclusion(
        *read_tables(spark, data_dir, CUSTOMER_ORDERS, PIZZA_TOPPINGS)
    )


def portions_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portions used of each topping."""
    tables = CUSTOMER_ORDERS, RUNNER_ORDERS, PIZZA_RECIPES, PIZZA_TOPPINGS
    return ingredients.count_portions_used(
        *_read_cleaned_tables(spark, data_dir, *tables)
    )


def usage_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topping usage, attributing each list of changes to its first topping ID."""
    tables = CUSTOMER_ORDERS, RUNNER_ORDERS, PIZZA_RECIPES, PIZZA_TOPPINGS
    return ingredients.compute_usage_by_list(
        *_read_cleaned_tables(spark, data_dir, *tables)
    )


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label listing the topping changes for each pizza ordered."""
    tables = CUSTOMER_ORDERS, PIZZA_RECIPES, PIZZA_TOPPINGS
    return tickets.build_order_labels(*_read_cleaned_tables(spark, data_dir, *tables))


def ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ingredient list for each pizza ordered."""
    tables = CUSTOMER_ORDERS, PIZZA_RECIPES, PIZZA_TOPPINGS
    return tickets.build_ingredient_lists(
        *_read_cleaned_tables(spark, data_dir, *tables)
    )


def ingredient_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short ingredient summary for each pizza type in an order."""
    tables = CUSTOMER_ORDERS, PIZZA_RECIPES, PIZZA_TOPPINGS
    return tickets.build_ingredient_summaries(
        *_read_cleaned_tables(spark, data_dir, *tables)
    )


def store_standard_ingredients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the recipes exploded into rows, along with each pizza's ingredient names."""
    recipes, toppings = read_tables(spark, data_dir, PIZZA_RECIPES, PIZZA_TOPPINGS)
    store = open_store(spark, output_dir, DOMAIN)
    return menu.store_standard_ingredients(recipes, toppings, store)


def store_extended_menu(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the menu extended with a new pizza that has every topping."""
    recipes, toppings = read_tables(spark, data_dir, PIZZA_RECIPES, PIZZA_TOPPINGS)
    return menu.extend_menu(recipes, toppings, open_store(spark, output_dir, DOMAIN))


def store_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw ratings into a typed table, quarantining rejected rows."""
    raw_ratings = read_table(spark, data_dir, RUNNER_RATING)
    return ratings.load_ratings(raw_ratings, open_store(spark, output_dir, DOMAIN))


def store_rating_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: datetime.date = LATEST_MONTH,
) -> DataFrame:
    """Append the ratings in two batches, before and from ``day``, then replay the second batch."""
    raw_ratings = read_table(spark, data_dir, RUNNER_RATING)
    earlier, recent = ratings.split_by_order_day(
        raw_ratings, _load_order_summaries(spark, data_dir), day
    )
    store = open_store(spark, output_dir, DOMAIN)
    for batch_id, batch in (1, earlier), (2, recent), (2, recent):
        stored_ratings = ratings.append_ratings(batch, batch_id, store)
    return stored_ratings


def store_delivery_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report with one row per rated delivery."""
    dispatch, raw_ratings = _read_cleaned_tables(
        spark, data_dir, RUNNER_ORDERS, RUNNER_RATING
    )
    accepted_ratings = ratings.filter_accepted_ratings(raw_ratings)
    orders_with_dispatch = orders.join_dispatch_reports(
        _load_order_summaries(spark, data_dir), dispatch
    )
    report = ratings.delivery_report(orders_with_dispatch, accepted_ratings)
    return open_store(spark, output_dir, DOMAIN).replace(
        ratings.DELIVERY_REPORT_TABLE, report
    )


def scorecard_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per runner with order, cancellation, wait time, speed and rating metrics."""
    tables = CUSTOMER_ORDERS, RUNNER_ORDERS, RUNNER_RATING
    lines, dispatch, raw_ratings = _read_cleaned_tables(spark, data_dir, *tables)
    return scorecards.build_runner_scorecards(
        lines, dispatch, ratings.filter_accepted_ratings(raw_ratings)
    )


def feed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that fail cross-table consistency checks and return counts per check."""
    tables = CUSTOMER_ORDERS, RUNNER_ORDERS, RUNNER_RATING, RUNNERS, PIZZA_RECIPES
    store = open_store(spark, output_dir, DOMAIN)
    return audit.audit_feeds(*_read_cleaned_tables(spark, data_dir, *tables), store)


def _read_cleaned_tables(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read the tables in the given order, cleaning the order lines and dispatch reports."""
    cleaners = {
        CUSTOMER_ORDERS: cleaning.clean_lines,
        RUNNER_ORDERS: cleaning.clean_dispatch,
    }
    return [
        cleaners[table](df) if table in cleaners else df
        for table, df in zip(tables, read_tables(spark, data_dir, *tables))
    ]


def _load_order_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.summarize_orders(read_table(spark, data_dir, CUSTOMER_ORDERS))


def _load_sold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = CUSTOMER_ORDERS, RUNNER_ORDERS, PIZZA_RECIPES
    return takings.build_sold_orders(*_read_cleaned_tables(spark, data_dir, *tables))
