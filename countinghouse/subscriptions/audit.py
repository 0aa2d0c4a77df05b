"""Data quality checks for subscription events that the analyses skip, double-count or tie-break."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from countinghouse.operators.checks import find_check_failures, store_check_failures
from countinghouse.sources.store import TableStore
from countinghouse.subscriptions.history import (
    PAID_PLANS,
    TRIAL,
    has_plan_and_date,
    is_named_plan,
)

CHECK_NAMES = (
    "repeated",
    "undated",
    "unknown_plan",
    "replaced_same_day",
    "paid_without_trial",
)


def audit_log(events_df: DataFrame, store: TableStore) -> DataFrame:
    """Write failing rows to a table and return the number of distinct rows failing each check."""
    return store_check_failures(
        store, {"audit_log": lambda: find_invalid_changes(events_df)}, CHECK_NAMES
    )


def find_invalid_changes(events_df: DataFrame) -> DataFrame:
    """Return each distinct row once per failed check, with its occurrence count in ``copies``.

    A paid plan with no trial on or before its start date suggests that the trial row is missing.
    """
    plan_id = col("plan_id")
    date_window = Window.partitionBy("customer_id").orderBy("start_date")
    context_columns = {
        "had_trial": bool_or(has_plan_and_date() & (plan_id == TRIAL)).over(
            date_window
        ),
        "plan_that_night": F.max(plan_id).over(date_window.rangeBetween(0, 0)),
    }
    distinct_df = events_df.groupBy(*events_df.columns).agg(count("*").alias("copies"))
    return find_check_failures(
        distinct_df.withColumns(context_columns),
        distinct_df.columns,
        repeated=col("copies") > 1,
        undated=col("start_date").isNull(),
        unknown_plan=plan_id.isNull() | ~is_named_plan(),
        replaced_same_day=has_plan_and_date() & (plan_id != col("plan_that_night")),
        paid_without_trial=has_plan_and_date()
        & plan_id.isin(*PAID_PLANS)
        & ~col("had_trial"),
    )
