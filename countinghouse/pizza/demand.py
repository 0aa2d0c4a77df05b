"""Forecast hourly demand for each pizza."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    hour,
    least,
    lit,
    make_dt_interval,
    sequence,
    weekday,
)

from countinghouse.functions.dates import truncate_to_hour

# Lookback window for a pizza's mean weekly demand. A shorter history is used in full.
BASELINE_WEEKS = 4


def forecast_hourly_demand(
    lines: DataFrame,
    recipes: DataFrame,
    start_date: datetime.date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return the actual ``pizza_count`` and the ``predicted_count`` per menu pizza and hour.

    The prediction is the pizza's recent weekly demand multiplied by that hour's share of weekly
    volume. Shares are pooled across all pizzas and the full history, because per-pizza hourly
    counts are too noisy. Data on or after ``start_date`` does not affect predictions, and a pizza
    without recent orders is predicted as 0.
    """
    hourly_counts = (
        lines.filter(col("order_time").isNotNull())
        .groupBy("pizza_id", truncate_to_hour(col("order_time")).alias("hour_start"))
        .agg(count("*").alias("pizza_count"))
        .join(recipes, "pizza_id", "left_semi")
    )
    days_ago = datediff(lit(start_date), col("hour_start").cast("date"))
    history = hourly_counts.filter(days_ago > 0)
    lookback_days = 7 * BASELINE_WEEKS
    num_weeks = history.agg(least(F.max(days_ago), lit(lookback_days)) / 7).scalar()
    recent_demand = history.filter(days_ago <= lookback_days).groupBy("pizza_id")
    recent_demand = recent_demand.agg(F.sum("pizza_count").alias("recent"))
    hour_of_week = weekday(col("hour_start").cast("date")) * 24 + hour("hour_start")
    # The unpartitioned window and the broadcast are safe: there is one row per hour of the week.
    hourly_shares = (
        history.groupBy(hour_of_week.alias("hour_of_week"))
        .agg(F.sum("pizza_count").alias("ordered"))
        .withColumn(
            "share", col("ordered") / F.sum("ordered").over(Window.partitionBy())
        )
    )

    start_ts = lit(start_date).cast("timestamp_ntz")
    predicted = coalesce(col("share") * col("recent") / num_weeks, lit(0.0))
    return (
        recipes.select(
            "pizza_id", explode(sequence(lit(0), lit(24 * horizon_days - 1))).alias("n")
        )
        .withColumn("hour_start", start_ts + make_dt_interval(hours="n"))
        .withColumn("hour_of_week", hour_of_week)
        .join(broadcast(hourly_shares), "hour_of_week", "left")
        .join(recent_demand, "pizza_id", "left")
        .join(hourly_counts, ["pizza_id", "hour_start"], "left")
        .fillna(0, "pizza_count")
        .select(
            "pizza_id", "hour_start", "pizza_count", predicted.alias("predicted_count")
        )
    )
