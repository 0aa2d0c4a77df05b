"""Analyses of member purchases before and after joining the loyalty scheme."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, when

from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import sum_or_zero
from countinghouse.operators.joins import lookup_join


def premember_spend(purchases: DataFrame) -> DataFrame:
    """Return each member's menu item count and total spend before joining."""
    return (
        purchases.filter(col("on_menu") & ~col("joined"))
        .groupBy("customer_id")
        .agg(count("*").alias("cnt"), F.sum("price").alias("total"))
    )


def first_member_item(history: DataFrame) -> DataFrame:
    """Return all menu items each member bought on their first visit as a member."""
    return _get_sales_nearest_join_date(history.filter(col("joined")))


def last_premember_item(history: DataFrame) -> DataFrame:
    """Return all menu items each member bought on their last visit before joining."""
    return _get_sales_nearest_join_date(history.filter(~col("joined")))


def member_flag(purchases: DataFrame) -> DataFrame:
    """Return all sales, on the menu or not, flagged ``Y`` if the customer was a member that day."""
    return purchases.select(*_member_flag_columns())


def member_ranking(history: DataFrame) -> DataFrame:
    """Return the :func:`member_flag` output with each customer's ``Y`` sales ranked by date.

    Sales on the same date tie and leave a gap in the ranking (1, 1, 3).
    """
    ranking = when(col("joined"), col("date_rank")).cast("bigint")
    return history.select(*_member_flag_columns(), ranking.alias("ranking"))


def membership_effect(
    items: DataFrame, members: DataFrame, days: int = 28
) -> DataFrame:
    """Compare visits and spend in the ``days`` before and after joining, by monthly cohort.

    The "after" period includes the join date. To keep the periods comparable, a member is only
    included if both fall entirely within the date range of the sales data.
    """
    min_date, max_date = (
        items.agg(agg_func("order_date")).scalar() for agg_func in (F.min, F.max)
    )
    eligible_members = members.filter(
        (datediff("join_date", min_date) >= days)
        & (datediff(max_date, "join_date") >= days - 1)
    )
    day_offset = datediff("order_date", "join_date")
    is_before = day_offset.between(-days, -1)
    is_after = day_offset.between(0, days - 1)
    sales = items.select("customer_id", "order_date", "price")
    join_dates = members.select("customer_id", "join_date")
    period_sales = lookup_join(sales, join_dates, ["customer_id"]).filter(
        is_before | is_after
    )
    visits = period_sales.groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("spent")
    )
    return (
        eligible_members.join(visits, "customer_id", "left")
        .groupBy(month_start("join_date").alias("join_month"))
        .agg(
            count_distinct("customer_id").alias("members"),
            count_if(is_before).alias("visits_before"),
            count_if(is_after).alias("visits_after"),
            sum_or_zero(when(is_before, col("spent"))).alias("spend_before"),
            sum_or_zero(when(is_after, col("spent"))).alias("spend_after"),
        )
        .orderBy("join_month")
    )


def _get_sales_nearest_join_date(history: DataFrame) -> DataFrame:
    nearest_sales = history.filter(col("on_menu") & (col("nearness_rank") == 1))
    return nearest_sales.select(
        "customer_id", "product_name", "order_date", "join_date"
    )


def _member_flag_columns() -> list[Column | str]:
    member_col = when(col("joined"), "Y").otherwise("N").alias("member")
    return ["customer_id", "order_date", "product_name", "price", member_col]
