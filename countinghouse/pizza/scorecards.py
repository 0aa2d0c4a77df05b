"""Per-runner performance scorecards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from countinghouse.functions.numbers import rounded_mean
from countinghouse.pizza.cleaning import is_completed_trip
from countinghouse.pizza.delivery import speed_kmh, wait_minutes
from countinghouse.pizza.orders import summarize_orders
from countinghouse.pizza.ratings import get_min_rating_per_order


def build_runner_scorecards(
    lines: DataFrame, dispatch: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Aggregate each runner's orders, cancellations, mean wait, overall speed and mean rating.

    Orders are weighted equally regardless of size. Speed is total distance divided by total
    duration across completed trips, so a short trip cannot skew it. ``ratings`` must contain only
    accepted ratings.
    """

    def sum_completed_trips(col_name: str) -> Column:
        return F.sum(when(is_completed_trip(), col(col_name)))

    return (
        dispatch.filter(col("runner_id").isNotNull())
        .join(summarize_orders(lines), "order_id", "left")
        .join(get_min_rating_per_order(ratings), "order_id", "left")
        .groupBy("runner_id")
        .agg(
            count("*").alias("total_orders"),
            count("cancellation").alias("cancelled_orders"),
            count_if(is_completed_trip()).alias("completed_trips"),
            rounded_mean(wait_minutes(), 2).alias("avg_wait_minutes"),
            speed_kmh(
                sum_completed_trips("distance"), sum_completed_trips("duration")
            ).alias("speed"),
            count("rating").alias("rated_orders"),
            rounded_mean("rating", 2).alias("avg_rating"),
        )
    )
