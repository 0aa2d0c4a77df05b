"""Runner performance and customer wait time metrics.

Wait time is the number of whole minutes from order to pickup. Negative values are included, and
it is null if either timestamp is missing. Dispatch records without a runner are grouped under a
null ``runner_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, when

from countinghouse.functions.dates import sunday_week_of_year, whole_minutes_between
from countinghouse.functions.numbers import (
    least_squares,
    weighted_mean_from_parts,
    percent,
    rounded_mean,
    rounded_ratio,
)
from countinghouse.functions.text import parse_number_parts, starts_with_nonzero
from countinghouse.operators.joins import lookup_join
from countinghouse.pizza.cleaning import filter_uncancelled
from countinghouse.pizza.orders import summarize_orders, join_dispatch_reports


def wait_minutes() -> Column:
    """Return the whole minutes between ``order_time`` and ``pickup_time``."""
    return whole_minutes_between(col("order_time"), col("pickup_time"))


def speed_kmh(distance_km: Column, duration_minutes: Column) -> Column:
    """Return km/h to 2 decimals from a 2-decimal distance, or null if the duration is zero."""
    km_hundredths = (distance_km * 100).cast("bigint")
    return rounded_ratio(km_hundredths * 60, duration_minutes.cast("bigint") * 100, 2)


def count_signups_by_week(runners: DataFrame) -> DataFrame:
    """Count runner signups by week of the year (starting on Sunday), combining all years."""
    week = sunday_week_of_year("registration_date").alias("registration_week")
    return runners.groupBy(week).agg(count("*").alias("no_runner"))


def count_deliveries_by_runner(raw_dispatch: DataFrame) -> DataFrame:
    """Count each runner's orders whose raw ``pickup_time`` starts with a non-zero number.

    This accepts pickup times in any format, whereas :func:`compute_success_by_runner`
    requires a valid timestamp.
    """
    return (
        raw_dispatch.filter(starts_with_nonzero("pickup_time"))
        .groupBy("runner_id")
        .agg(count("*").alias("successful_orders"))
    )


def compute_success_by_runner(dispatch: DataFrame) -> DataFrame:
    """Compute the count and whole-number percentage of each runner's orders that were picked up."""
    pickup_count = count("pickup_time")
    assigned_count = count("*")
    return dispatch.groupBy("runner_id").agg(
        pickup_count.alias("delivered_orders"),
        assigned_count.alias("total_orders"),
        percent(pickup_count, assigned_count).alias("delivery_success_percentage"),
    )


def compute_avg_pickup_time(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Compute each runner's mean wait time per pizza and per order (from its earliest line)."""
    order_waits = (
        lookup_join(lines, dispatch, ["order_id"])
        .withColumn("wait", wait_minutes())
        .groupBy("order_id", "runner_id")
        .agg(
            F.sum("wait").alias("line_waits"),
            count("wait").alias("timed_lines"),
            F.max("wait").alias("order_wait"),
        )
    )
    return order_waits.groupBy("runner_id").agg(
        rounded_ratio(F.sum("line_waits"), F.sum("timed_lines"), 2).alias(
            "avg_runner_pick_time"
        ),
        rounded_mean("order_wait", 2).alias("avg_per_order"),
    )


def compute_avg_distance(lines: DataFrame, raw_dispatch: DataFrame) -> DataFrame:
    """Compute each customer's mean distance per pizza and per order, for non-zero-duration trips.

    Distances keep their raw precision; only the means are rounded. Non-numeric text is treated as
    0 km, and only SQL nulls are skipped.
    """
    trips = raw_dispatch.filter(starts_with_nonzero("duration")).select(
        "order_id", "distance"
    )
    order_distances = (
        lookup_join(lines, trips, ["order_id"])
        .groupBy("order_id", "customer_id", "distance")
        .agg(count("distance").alias("measured_lines"))
        .withColumn("km", parse_number_parts("distance"))
    )
    km = col("km")
    line_weight = col("measured_lines")
    return order_distances.groupBy("customer_id").agg(
        weighted_mean_from_parts(km, line_weight).alias("avg_distance_travelled"),
        weighted_mean_from_parts(km, least(line_weight, lit(1))).alias("avg_per_order"),
    )


def compute_duration_range(dispatch: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and range of non-zero delivery durations."""
    minutes = when(col("duration") != 0, col("duration")).cast("bigint")
    return dispatch.agg(
        F.min(minutes).alias("minimum_duration"),
        F.max(minutes).alias("maximum_duration"),
        (F.max(minutes) - F.min(minutes)).alias("maximum_difference"),
    )


def compute_delivery_speed(dispatch: DataFrame) -> DataFrame:
    """Compute the distance (km), duration (hours) and speed of each uncancelled order."""
    return filter_uncancelled(dispatch).select(
        "order_id",
        "runner_id",
        col("distance").cast("double").alias("distance_km"),
        rounded_ratio(col("duration"), lit(60), 2).alias("duration_hr"),
        speed_kmh(col("distance"), col("duration")).alias("speed"),
    )


def compute_speed_trend(dispatch: DataFrame) -> DataFrame:
    """Compute each runner's mean speed, least-squares slope per day and speed-time correlation.

    Only uncancelled orders with a pickup time and a speed are included. The slope is null if
    pickup times are constant, and the correlation is null if pickup times or speeds are constant.
    """
    epoch = lit("2000-01-01").cast("timestamp_ntz")
    days_since_epoch = (col("pickup_time") - epoch).cast("bigint") / 86_400
    speed = speed_kmh(col("distance"), col("duration"))
    slope, _, correlation = least_squares(col("speed"), col("days"))
    return (
        filter_uncancelled(dispatch)
        .select("runner_id", days_since_epoch.alias("days"), speed.alias("speed"))
        .dropna(subset=["days", "speed"])
        .groupBy("runner_id")
        .agg(
            count("*").alias("delivery_count"),
            avg("speed").alias("mean_speed"),
            slope.alias("slope_per_day"),
            correlation.alias("correlation"),
        )
    )


def prep_time_by_size(orders: DataFrame) -> DataFrame:
    """Compute the mean wait time by pizza count from :func:`join_dispatch_reports` output."""
    return (
        _compute_order_waits(orders)
        .groupBy(col("line_count").alias("pizza_order_count"))
        .agg(rounded_mean("wait", 2).alias("avg_prep_time"))
    )


def fit_prep_time_regression(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Fit a linear regression of order wait time on pizza count, and compute their correlation.

    The slope and intercept are null if order sizes are constant, and the correlation is null if
    sizes or wait times are constant.
    """
    order_waits = _compute_order_waits(
        join_dispatch_reports(summarize_orders(lines), dispatch)
    ).dropna()
    regression = order_waits.agg(
        count("*"), *least_squares(col("wait"), col("line_count"))
    )
    return regression.toDF("order_count", "slope", "intercept", "correlation")


def _compute_order_waits(orders: DataFrame) -> DataFrame:
    return orders.filter("reported").select("line_count", wait_minutes().alias("wait"))
