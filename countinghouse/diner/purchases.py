"""Enrich sales with menu and membership data.

These DataFrames are the inputs to the analyses. Each extends the columns of the previous one, so a
job that runs many analyses can materialize :func:`build_purchase_history` once and reuse it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, rank, struct

from countinghouse.operators.joins import lookup_join
from countinghouse.operators.skew import route_hot_keys
from countinghouse.sources.scratch import materialize


def join_menu(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Left join sales to the menu, adding ``product_name``, ``price`` and an ``on_menu`` flag."""
    enriched_sales = lookup_join(sales, menu, ["product_id"], "left")
    return enriched_sales.withColumn("on_menu", col("product_name").isNotNull())


def with_membership(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Extend :func:`join_menu` with ``enrolled``, ``join_date`` and ``joined`` for member sales.

    ``joined`` is true on or after the join date, false before it, and null if either the order
    date or the join date is null.
    """
    enriched_sales = lookup_join(
        sales, _add_enrolled_flag(members), ["customer_id"], "left"
    )
    return join_menu(
        enriched_sales.withColumn("joined", _is_on_or_after_join_date()), menu
    )


def build_purchase_history(
    sales: DataFrame, members: DataFrame, menu: DataFrame
) -> DataFrame:
    """Extend :func:`with_membership` with two ranks, partitioned by customer and ``joined``.

    ``date_rank`` orders by date. ``nearness_rank`` orders by distance from the join date and is
    also partitioned by ``on_menu``. Sales on the same date tie and leave a gap in the ranking.

    To handle skew, hot customer keys are ranked from pre-aggregated daily counts, so no single
    task has to sort all of their sales.
    """
    partition_cols = ["customer_id", "joined"]
    days_from_join = F.abs(datediff("order_date", "join_date"))
    rank_windows = {
        "date_rank": Window.partitionBy(*partition_cols).orderBy("order_date"),
        "nearness_rank": Window.partitionBy(*partition_cols, "on_menu").orderBy(
            days_from_join
        ),
    }

    def add_ranks(
        df: DataFrame, rank_func: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        return (
            df.join(_add_enrolled_flag(members), "customer_id", "left")
            .withColumn("joined", _is_on_or_after_join_date())
            .withColumns(
                {name: rank_func(window) for name, window in rank_windows.items()}
            )
        )

    def rank_regular_keys(regular_df: DataFrame) -> DataFrame:
        return add_ranks(regular_df, rank().over)

    def rank_hot_keys(hot_df: DataFrame) -> DataFrame:
        group_cols = ["customer_id", "order_date", "on_menu"]
        # Use a struct as the join key so that null customer IDs and dates also match.
        keyed_df = hot_df.withColumn("_tie", struct(*group_cols))
        daily_counts = (
            hot_df.groupBy(*group_cols).count().withColumn("_tie", struct(*group_cols))
        )
        daily_ranks = add_ranks(daily_counts, _rank_from_counts).drop(
            *group_cols, "count"
        )
        return lookup_join(
            keyed_df, materialize(daily_ranks, "daily-ranks"), ["_tie"]
        ).drop("_tie")

    # Join product names and prices after ranking to keep them out of the shuffle.
    flagged_sales = join_menu(sales, menu).select(*sales.columns, "on_menu")
    ranked_sales = route_hot_keys(
        flagged_sales, ["customer_id"], rank_regular_keys, rank_hot_keys
    )
    return lookup_join(ranked_sales, menu, ["product_id"], "left")


def _rank_from_counts(window: WindowSpec) -> Column:
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum("count").over(window) - F.sum("count").over(peer_window) + 1


def _add_enrolled_flag(members: DataFrame) -> DataFrame:
    return members.withColumn("enrolled", lit(True))


def _is_on_or_after_join_date() -> Column:
    return col("order_date") >= col("join_date")
