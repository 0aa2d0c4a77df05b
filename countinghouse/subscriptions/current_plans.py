"""Maintain a table of each customer's current plan by upserting changes into a snapshot."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, max_by, when

from countinghouse.sources.store import TableStore
from countinghouse.subscriptions.history import (
    YEAR_END,
    history_sort_key,
    has_plan_and_date,
)

CURRENT_PLANS_TABLE = "subs_current_plan"


def update_current_plans(
    events_df: DataFrame, store: TableStore, snapshot_date: datetime.date = YEAR_END
) -> DataFrame:
    """Upsert events into the stored table and return the updated table.

    The first run initializes the table from events up to ``snapshot_date`` and merges the rest.
    Later runs merge all their input, which may be a full or incremental load. Each merge is
    atomic for readers, and rerunning completes an interrupted merge.
    """
    if store.exists(CURRENT_PLANS_TABLE):
        current_df = store.read(CURRENT_PLANS_TABLE)
        changes_df = events_df
    else:
        in_snapshot = col("start_date") <= snapshot_date
        snapshot_df = _get_latest_records(events_df.filter(in_snapshot), snapshot_date)
        current_df = store.replace(CURRENT_PLANS_TABLE, snapshot_df)
        changes_df = events_df.filter(~in_snapshot)
    merged_df = merge_changes(current_df, changes_df, snapshot_date)
    return store.replace(CURRENT_PLANS_TABLE, merged_df).drop("snapshot_date")


def merge_changes(
    current_df: DataFrame, changes_df: DataFrame, snapshot_date: datetime.date
) -> DataFrame:
    """Merge a batch of events into the table, keeping the latest record for each customer.

    ``outcome`` is the row's status relative to the snapshot: ``kept``, ``updated`` or ``inserted``.
    The table also stores the date of the snapshot record, so late-arriving events from before the
    snapshot can correct it. The merge is therefore idempotent and independent of batch order.
    """
    latest_df = current_df.select("customer_id", "plan_id", "start_date")
    snapshot_df = current_df.select("customer_id", "snapshot_plan_id", "snapshot_date")
    combined_df = latest_df.union(snapshot_df).union(
        changes_df.select(latest_df.columns)
    )
    return _get_latest_records(combined_df, snapshot_date)


def _get_latest_records(
    events_df: DataFrame, snapshot_date: datetime.date
) -> DataFrame:
    in_snapshot = col("start_date") <= snapshot_date
    outcome = when(bool_and(in_snapshot), "kept").when(bool_or(in_snapshot), "updated")
    return (
        events_df.filter(has_plan_and_date())
        .groupBy("customer_id")
        .agg(
            max_by("plan_id", history_sort_key()).alias("plan_id"),
            F.max("start_date").alias("start_date"),
            max_by("plan_id", when(in_snapshot, history_sort_key())).alias(
                "snapshot_plan_id"
            ),
            F.max(when(in_snapshot, col("start_date"))).alias("snapshot_date"),
            outcome.otherwise("inserted").alias("outcome"),
        )
    )
