"""Subscription plan transition counts, from plan changes that arrive in any order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, last, when

from countinghouse.sources.schemas import SUBSCRIPTIONS
from countinghouse.streaming.job import StreamJob
from countinghouse.streaming.tables import StateTable, TotalsTable
from countinghouse.subscriptions.history import has_plan_and_date


class PlanMoves(StreamJob):
    """Count direct transitions from one plan to another.

    A late row can fall between two existing rows and invalidate the transition between them. Each
    batch therefore retracts the previous transitions of the customers it contains, then adds those
    of their updated history. History is deduplicated within each append and compaction.
    """

    name = "plan_moves"
    inputs = (SUBSCRIPTIONS,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        history_ddl = "customer_id bigint, plan_id int, start_date date"
        self.history = StateTable(
            spark, f"{self.folder}/history", history_ddl, key="customer_id"
        )
        self.counts = TotalsTable(
            spark,
            f"{self.folder}/move_counts",
            "from_plan_id int, to_plan_id int, move_count bigint",
            keys=["from_plan_id", "to_plan_id"],
        )

    def prepare(self, subscriptions_df: DataFrame) -> DataFrame:
        return subscriptions_df.filter(has_plan_and_date())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.append(batch_df.distinct(), batch_id)
        self.history.merge(batch_id, lambda df: df.distinct())
        new_df = self.history.read(since=batch_id)
        existing_df = self.history.near(new_df, batch_id).join(
            new_df, "customer_id", "left_semi"
        )
        self.counts.add(_compute_transition_deltas(existing_df, new_df), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _compute_transition_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return +1 for each transition that the new rows add and -1 for each one they retract."""
    combined_df = existing_df.withColumn("known_plan_id", col("plan_id")).unionByName(
        new_df, allowMissingColumns=True
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    last_known_plan_id = last("known_plan_id", ignorenulls=True).over(preceding_window)
    return (
        combined_df.select(
            col("plan_id").alias("to_plan_id"),
            lag("plan_id").over(customer_window).alias("now"),
            when(col("known_plan_id").isNotNull(), last_known_plan_id).alias("before"),
        )
        .filter(~col("now").eqNullSafe(col("before")))
        .unpivot("to_plan_id", ["now", "before"], "history", "from_plan_id")
        .filter(col("from_plan_id") != col("to_plan_id"))
        .withColumn("move_count", when(col("history") == "now", 1).otherwise(-1))
    )
