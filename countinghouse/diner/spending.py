"""Customer spend, visit frequency and product preference metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc

from countinghouse.operators.joins import get_broadcast_threshold, lookup_join
from countinghouse.operators.ranking import select_top_per_group
from countinghouse.operators.skew import deduplicate_hot_keys
from countinghouse.sources.filesystem import get_input_bytes


def total_spend(items: DataFrame) -> DataFrame:
    """Return each customer's total spend on menu products, or null if all prices are null."""
    return (
        items.filter("on_menu")
        .groupBy("customer_id")
        .agg(F.sum("price").alias("amt_spent"))
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Return the number of distinct order dates per customer."""
    return sales.groupBy("customer_id").agg(
        count_distinct("order_date").alias("total_visits")
    )


def first_item(items: DataFrame) -> DataFrame:
    """Return the distinct menu items each customer bought on their first order date.

    Sales have no time component, so all items on that date tie for first.
    """
    dated_items = items.filter(col("on_menu") & col("order_date").isNotNull()).select(
        "customer_id", "order_date", col("product_name").alias("first_ordered_item")
    )
    deduplicated_items = deduplicate_hot_keys(dated_items, ["customer_id"])
    return select_top_per_group(
        deduplicated_items, ["customer_id"], asc("order_date")
    ).distinct()


def top_item(items: DataFrame) -> DataFrame:
    """Return the best-selling menu item and its count. Ties go to the name that sorts first."""
    return (
        items.filter("on_menu")
        .groupBy(col("product_name").alias("most_purchased_item"))
        .agg(count("*").alias("cnt_orders"))
        .orderBy(desc("cnt_orders"), "most_purchased_item")
        .limit(1)
    )


def favourite_item(items: DataFrame, menu: DataFrame | None = None) -> DataFrame:
    """Return each customer's most purchased menu items, including ties.

    Products with the same name are counted together. Passing ``menu`` is an optimization that
    does not affect the result: if it can be broadcast and has unique IDs, the minimum product ID
    for each name is shuffled instead of the name itself.
    """
    menu_sales = items.filter("on_menu")
    if menu is None or not _is_small_with_unique_ids(menu):
        return _get_top_products_per_customer(menu_sales, "product_name")
    name_id = (
        F.min("product_id").over(Window.partitionBy("product_name")).alias("name_id")
    )
    name_ids = menu.coalesce(1).select("product_id", name_id)
    favourites = _get_top_products_per_customer(
        lookup_join(menu_sales, name_ids, ["product_id"]), "name_id"
    )
    result_df = lookup_join(
        favourites, menu.withColumnRenamed("product_id", "name_id"), ["name_id"]
    )
    return result_df.select("customer_id", "product_name", "num_orders")


def _get_top_products_per_customer(items: DataFrame, product_col: str) -> DataFrame:
    order_counts = items.groupBy("customer_id", product_col).agg(
        count("*").alias("num_orders")
    )
    return select_top_per_group(order_counts, ["customer_id"], desc("num_orders"))


def _is_small_with_unique_ids(menu: DataFrame) -> bool:
    if get_input_bytes(menu) > get_broadcast_threshold(menu.sparkSession):
        return False
    return (
        menu.coalesce(1)
        .groupBy("product_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )
