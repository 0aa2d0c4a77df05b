"""Upgrades to the annual plan and time to upgrade.

Time to upgrade is measured over every pair of a dated trial row and a dated annual row for the same
customer, including duplicates and negative intervals. Pairs are counted without a self-join,
because their number grows quadratically with a customer's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    format_string,
    greatest,
    lit,
    size,
    transform,
    unix_date,
    when,
)

from countinghouse.functions.dates import is_in_year
from countinghouse.functions.numbers import WIDE_INTEGER_TYPE, rounded_ratio
from countinghouse.subscriptions.history import PRO_ANNUAL, REPORT_YEAR, TRIAL

FLOOR, RIGHT_CLOSED = "floor", "right_closed"


def annual_upgrades(events_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count annual plans started in ``year``, including duplicates, and their distinct customers."""
    return events_df.filter(
        (col("plan_id") == PRO_ANNUAL) & is_in_year(col("start_date"), year)
    ).agg(
        F.min("plan_id").alias("plan_id"),
        count("*").alias("annual_plan_customers"),
        count_distinct("customer_id").alias("distinct_customers"),
    )


def compute_days_to_annual(events_df: DataFrame) -> DataFrame:
    """Compute the mean number of days from trial to annual plan over all pairs.

    A customer's intervals sum to (trials x sum of annual days) - (annuals x sum of trial days).
    """
    trials = col("trials")
    annuals = col("annuals")
    epoch_day = col("day")
    customer_totals_df = (
        _select_trial_and_annual_events(events_df)
        .groupBy("customer_id")
        .agg(
            F.sum(trials).cast(WIDE_INTEGER_TYPE).alias("trials"),
            F.sum(annuals).cast(WIDE_INTEGER_TYPE).alias("annuals"),
            F.sum(trials * epoch_day).alias("trial_days"),
            F.sum(annuals * epoch_day).alias("annual_days"),
        )
    )
    total_days = trials * col("annual_days") - annuals * col("trial_days")
    return customer_totals_df.filter(annuals > 0).agg(
        rounded_ratio(F.sum(total_days), F.sum(trials * annuals), 2).alias(
            "average_days"
        )
    )


def bin_days_to_annual(events_df: DataFrame, bin_width: int = 30) -> DataFrame:
    """Compute the pair count and mean interval per ``bin_width``-day bin, using two binning schemes.

    With ``floor``, an interval of exactly 30 days falls in "31 - 60 days", matching the existing
    report. With ``right_closed``, bins match their labels, and the first bin also includes
    intervals of zero or fewer days.
    """
    is_floor = col("scheme") == FLOOR
    bin_index = col("band")
    bin_start = when(is_floor | (bin_index > 0), bin_index * bin_width + 1).otherwise(0)
    trials = col("trials").cast(WIDE_INTEGER_TYPE)
    pair_count = F.sum(trials * col("annuals"))
    total_days = F.sum(trials * (col("annual_days") - col("annuals") * col("day")))
    return (
        _aggregate_annuals_by_bin(events_df, bin_width)
        .withColumn(
            "band", when(is_floor, bin_index).otherwise(greatest(bin_index, lit(0)))
        )
        .groupBy("scheme", "band")
        .agg(
            format_string("%d - %d days", bin_start, (bin_index + 1) * bin_width).alias(
                "days"
            ),
            pair_count.cast("bigint").alias("total_customers"),
            rounded_ratio(total_days, pair_count, 2).alias("average_days"),
        )
        .orderBy("scheme", "band")
        .drop("band")
    )


def _select_trial_and_annual_events(events_df: DataFrame) -> DataFrame:
    """Select dated trial and annual rows, with the epoch day and a 0/1 indicator for each plan."""
    plan_id = col("plan_id")
    return events_df.filter(
        plan_id.isin(TRIAL, PRO_ANNUAL) & col("start_date").isNotNull()
    ).select(
        "customer_id",
        unix_date("start_date").alias("day"),
        (plan_id == TRIAL).cast("bigint").alias("trials"),
        (plan_id == PRO_ANNUAL).cast("bigint").alias("annuals"),
    )


def _aggregate_annuals_by_bin(events_df: DataFrame, bin_width: int) -> DataFrame:
    """Count annual rows and sum their epoch days per customer, trial day, scheme and bin.

    Each bin is a marker row interleaved with the customer's annual rows, with ``at`` set to the
    bin's last day. A range window over the ``bin_width`` days ending at the marker aggregates the
    bin. Rows are pre-aggregated by day, so the date range bounds each customer's partition size.
    """
    customer_window = Window.partitionBy("customer_id")
    annual_day = when(col("annuals") > 0, col("day"))
    daily_counts_df = (
        _select_trial_and_annual_events(events_df)
        .groupBy("customer_id", "day")
        .agg(F.sum("trials").alias("trials"), F.sum("annuals").alias("annuals"))
        .withColumn("upgrade_days", collect_list(annual_day).over(customer_window))
        .filter(size("upgrade_days") > 0)
    )
    # Right-closed bins are the floor bins shifted one day later.
    origin = col("day") + (col("scheme") == RIGHT_CLOSED).cast("int")
    bin_indexes = array_distinct(
        transform("upgrade_days", lambda d: floor((d - origin) / bin_width))
    )

    # Rows with a null scheme carry the day's annual count; the others become bin markers.
    is_marker = col("scheme").isNotNull()
    timeline_df = (
        daily_counts_df.withColumn("scheme", explode(lit([None, FLOOR, RIGHT_CLOSED])))
        .filter(when(is_marker, col("trials")).otherwise(col("annuals")) > 0)
        .withColumn("band", explode_outer(when(is_marker, bin_indexes)))
        .withColumn("at", coalesce(origin + (col("band") + 1) * bin_width - 1, "day"))
    )
    annuals = when(~is_marker, col("annuals"))
    bin_window = customer_window.orderBy("at").rangeBetween(
        1 - bin_width, Window.currentRow
    )
    bin_totals = {
        "annuals": F.sum(annuals).over(bin_window),
        "annual_days": F.sum(annuals * col("day")).over(bin_window),
    }
    return timeline_df.withColumns(bin_totals).filter(is_marker)
