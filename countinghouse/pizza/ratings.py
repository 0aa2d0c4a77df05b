"""Validate, load and report on customer ratings of runners."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, trim, when

from countinghouse.operators.joins import lookup_join
from countinghouse.pizza.delivery import speed_kmh, wait_minutes
from countinghouse.sources.store import TableStore

MAX_REVIEW_LENGTH = 100
RATINGS_TABLE = "pizza_ratings"
RATINGS_COLUMNS = f"order_id BIGINT, rating INT, review VARCHAR({MAX_REVIEW_LENGTH})"
REJECTED_TABLE = "pizza_ratings_rejected"
RATING_LOADS_TABLE = "pizza_rating_loads"
REJECTED_LOADS_TABLE = "pizza_rating_loads_rejected"
DELIVERY_REPORT_TABLE = "pizza_delivery_report"


def filter_accepted_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the ratings that pass validation, with ``rating`` cast to an integer."""
    return raw_ratings.filter(_rejection_reason().isNull()).select(
        "order_id", trim("rating").try_cast("int").alias("rating"), "review"
    )


def filter_rejected_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the invalid ratings unmodified, with the first failed check as ``reason``."""
    return raw_ratings.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def load_ratings(raw_ratings: DataFrame, store: TableStore) -> DataFrame:
    """Load valid ratings into a new typed table, quarantine the rest, and read the table back.

    The table has no primary key, so duplicate submissions are kept. It replaces the previous
    table only once fully written, so a rerun never loads the input twice.
    """
    store.replace(REJECTED_TABLE, filter_rejected_ratings(raw_ratings))
    return store.create_and_load(
        RATINGS_TABLE, RATINGS_COLUMNS, filter_accepted_ratings(raw_ratings)
    )


def append_ratings(
    raw_ratings: DataFrame, load_no: int, store: TableStore
) -> DataFrame:
    """Append an incremental load of ratings, quarantine its invalid rows, and read all loads back.

    Earlier loads are not modified. The append is idempotent on ``load_no``: replaying a completed
    load is a no-op, and replaying an interrupted load completes it.
    """
    load_no_col = lit(load_no).cast("bigint").alias("load_no")
    store.append(
        REJECTED_LOADS_TABLE,
        load_no,
        filter_rejected_ratings(raw_ratings).select("*", load_no_col),
    )
    store.append(
        RATING_LOADS_TABLE,
        load_no,
        filter_accepted_ratings(raw_ratings).select("*", load_no_col),
    )
    return store.read_loads(RATING_LOADS_TABLE)


def split_by_order_day(
    raw_ratings: DataFrame, orders: DataFrame, cutoff_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into ``(earlier, recent)`` by the order date in the order summaries.

    Ratings of orders placed on or after ``cutoff_date`` are recent. All others count as earlier,
    including those with no matching order or no order time.
    """
    recent_order_ids = orders.filter(
        col("order_time").cast("date") >= cutoff_date
    ).select("order_id")
    earlier_ratings = lookup_join(
        raw_ratings, recent_order_ids, ["order_id"], "left_anti"
    )
    return earlier_ratings, lookup_join(
        raw_ratings, recent_order_ids, ["order_id"], "left_semi"
    )


def get_min_rating_per_order(ratings: DataFrame) -> DataFrame:
    """Deduplicate accepted ratings to one row per order, keeping the lowest ``rating``."""
    return ratings.groupBy("order_id").agg(F.min("rating").alias("rating"))


def delivery_report(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report the customer, runner, timings, speed and size of each rated, dispatched order.

    ``orders`` is the output of ``join_dispatch_reports``.
    """
    return (
        orders.filter("reported")
        .join(get_min_rating_per_order(ratings), "order_id")
        .select(
            "customer_id",
            "order_id",
            "runner_id",
            "rating",
            "order_time",
            "pickup_time",
            wait_minutes().alias("pick_up_time"),
            col("duration").alias("delivery_duration"),
            speed_kmh(col("distance"), col("duration")).alias("average_speed"),
            col("named_pizzas").alias("total_pizza_count"),
        )
    )


def _rejection_reason() -> Column:
    is_valid_rating = coalesce(trim("rating").isin("1", "2", "3", "4", "5"), lit(False))
    return (
        when(col("order_id").isNull(), "no order id")
        .when(~is_valid_rating, "rating is not 1 to 5")
        .when(length("review") > MAX_REVIEW_LENGTH, "review is too long")
    )
