"""Customer profiles with one summary row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, mode, size, when

from countinghouse.diner.loyalty import DEFAULT_POINTS_SCHEME, PointsScheme
from countinghouse.functions.numbers import sum_or_zero


def customer_profile(
    purchases: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = DEFAULT_POINTS_SCHEME,
) -> DataFrame:
    """Return visits, spend, points and favourite item for every identified customer or member.

    Visits include all sales; the other metrics only include products on the menu. Counts and sums
    default to 0 rather than null. Ties for favourite item go to the name that sorts first.
    """
    identified_purchases = purchases.filter(col("customer_id").isNotNull())
    # Union in the member rows so that members with no purchases are retained.
    combined_df = identified_purchases.unionByName(members, allowMissingColumns=True)
    # Aggregation state is bounded: collect_set by the number of dates, and mode by the menu size.
    return combined_df.groupBy("customer_id").agg(
        F.min("join_date").alias("join_date"),
        size(collect_set("order_date")).cast("bigint").alias("total_visits"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
        sum_or_zero("price").alias("amt_spent"),
        sum_or_zero(when(col("joined"), col("price"))).alias("member_spend"),
        sum_or_zero(scheme.everyday_points()).alias("points"),
        mode("product_name", deterministic=True).alias("favourite_item"),
    )
