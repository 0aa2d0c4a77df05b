"""Pickup wait time per pizza, from order lines and dispatch reports that arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countinghouse.operators.joins import lookup_join
from countinghouse.pizza.cleaning import clean_dispatch
from countinghouse.pizza.delivery import wait_minutes
from countinghouse.session import run_concurrently
from countinghouse.sources.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS
from countinghouse.streaming.job import StreamJob
from countinghouse.streaming.tables import AppendTable, StateTable


class PickupWaits(StreamJob):
    """Compute the wait in minutes for each order line with an order time and a valid pickup.

    New lines are joined to all pickups so far, and new pickups to all earlier lines. An order is
    reported only once, so each line matches once. Both sides are kept in state tables because a
    native stream-stream join would hold them in executor state indefinitely and send a very large
    order to a single task. Matched lines are evicted whenever their table is compacted.
    """

    name = "pickup_waits"
    inputs = (CUSTOMER_ORDERS, RUNNER_ORDERS)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.lines = StateTable(
            spark,
            f"{self.folder}/lines",
            "order_id bigint, pizza_id bigint, order_time timestamp_ntz",
            key="order_id",
        )
        self.pickups = StateTable(
            spark,
            f"{self.folder}/pickups",
            "order_id bigint, runner_id bigint, pickup_time timestamp_ntz",
            key="order_id",
        )
        self.waits = AppendTable(
            spark,
            f"{self.folder}/waits",
            "order_id bigint, pizza_id bigint, runner_id bigint, "
            "order_time timestamp_ntz, pickup_time timestamp_ntz, wait_minutes bigint",
        )

    def prepare(
        self, customer_orders_df: DataFrame, dispatch_df: DataFrame
    ) -> DataFrame:
        """Union both streams; only lines have ``order_time`` and only pickups ``pickup_time``."""
        lines_df = customer_orders_df.select(self.lines.schema.names)
        pickups_df = clean_dispatch(dispatch_df).select(self.pickups.schema.names)
        return lines_df.unionByName(pickups_df, allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.filter(col("order_time").isNotNull())
        pickups_df = batch_df.filter(col("pickup_time").isNotNull())
        run_concurrently(
            self.spark,
            [
                lambda: self.lines.append(lines_df, batch_id),
                lambda: self.pickups.append(pickups_df, batch_id),
            ],
        )
        self.pickups.merge(batch_id, lambda df: df)
        self.lines.merge(batch_id, lambda df: self._unmatched(df, batch_id))
        new_lines_df = self.lines.read(since=batch_id)
        new_pickups_df = self.pickups.read(since=batch_id)
        all_pickups_df = self.pickups.near(new_lines_df, before=batch_id + 1)
        earlier_lines_df = self.lines.near(new_pickups_df, before=batch_id)
        matched_df = lookup_join(
            new_lines_df, all_pickups_df, ["order_id"]
        ).unionByName(lookup_join(earlier_lines_df, new_pickups_df, ["order_id"]))
        self.waits.append(
            matched_df.withColumn("wait_minutes", wait_minutes()), batch_id
        )

    def result(self) -> DataFrame:
        return self.waits.read()

    def _unmatched(self, lines_df: DataFrame, before: int) -> DataFrame:
        return lookup_join(
            lines_df, self.pickups.near(lines_df, before), ["order_id"], "left_anti"
        )
