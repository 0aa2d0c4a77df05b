"""Operators for possibly overlapping periods, from ``start_date`` to ``end_date`` inclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    dayofmonth,
    explode,
    getbit,
    greatest,
    lag,
    least,
    lit,
)

from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import bit_mask
from countinghouse.operators.skew import deduplicate_hot_keys


def merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's duplicate, overlapping or adjacent periods.

    Returns the keys, ``start_date``, ``end_date`` and ``period_count``, the number of distinct
    periods merged. Hot keys are deduplicated first, so the number of distinct date ranges bounds
    their task size.
    """
    date_cols = ["start_date", "end_date"]
    window = Window.partitionBy(*keys).orderBy(*date_cols)
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_id = count_if("_after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    same_start, same_end = (
        lag(name).over(window).eqNullSafe(col(name)) for name in date_cols
    )
    after_gap = datediff("start_date", max_prior_end) > 1
    return (
        deduplicate_hot_keys(periods.select(*keys, *date_cols), keys)
        .withColumns({"_after_gap": after_gap, "_repeat": same_start & same_end})
        .withColumn("_run", island_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            count_if(~col("_repeat")).alias("period_count"),
        )
        .drop("_run")
    )


def resolve_effective_periods(
    periods: DataFrame, keys: list[str], months: DataFrame, precedence: list[Column]
) -> DataFrame:
    """Resolve which of a key's overlapping periods is effective on each day of the given months.

    When several periods cover a day, the first by ``precedence`` applies. A period produces one row
    per ``month_start`` in which it is effective, with its effective days in the bitmask ``days``.
    ``months`` is a single column of distinct month start dates, and prevents an open-ended period
    from exploding into thousands of unneeded months.
    """
    first_day = dayofmonth(greatest("start_date", "month_start"))
    last_day = dayofmonth(least("end_date", F.last_day("month_start")))
    preceding_window = (
        Window.partitionBy(*keys, "month_start")
        .orderBy(*precedence)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overridden_days = coalesce(bit_or("_covered").over(preceding_window), lit(0))
    all_months = months.agg(collect_list(*months.columns)).scalar()
    overlapping_months = F.filter(
        "_months", lambda month: month.between(col("_first"), col("end_date"))
    )
    return (
        periods.filter(col("start_date") <= col("end_date"))
        .withColumns({"_months": all_months, "_first": month_start("start_date")})
        .select(*periods.columns, explode(overlapping_months).alias("month_start"))
        .withColumn("_covered", bit_mask(last_day + 1) - bit_mask(first_day))
        .withColumn("days", col("_covered").bitwiseAND(bitwise_not(overridden_days)))
        .filter(col("days") != 0)
        .drop("start_date", "end_date", "_covered")
    )


def join_effective_periods(
    events: DataFrame, effective_periods: DataFrame, keys: list[str], date_col: str
) -> DataFrame:
    """Add ``month_start`` and the columns of the period effective on each event's date.

    ``effective_periods`` comes from :func:`resolve_effective_periods`, so an event is compared with
    at most 31 periods, rather than every period of its key, and matches at most one. Unmatched
    events get null period columns. Each key and month goes to one task, so pre-aggregate hot keys
    first.
    """
    join_keys = [*keys, "month_start"]
    period_cols = [
        name for name in effective_periods.columns if name not in (*join_keys, "days")
    ]
    key_conditions = [
        col(f"event.{name}") == col(f"period.{name}") for name in join_keys
    ]
    is_effective = getbit("period.days", dayofmonth(date_col)) == 1
    # Force a sort-merge join: Spark's size estimate ignores the explode and would allow a broadcast.
    return (
        events.withColumn("month_start", month_start(date_col))
        .alias("event")
        .join(
            effective_periods.hint("merge").alias("period"),
            [*key_conditions, is_effective],
            "left",
        )
        .select("event.*", *(f"period.{name}" for name in period_cols))
    )
