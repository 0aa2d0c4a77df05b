"""Entry points that run each streaming job until all available input has been processed.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. Without ``output_dir``,
it starts over in a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.streaming.balances import Balances
from countinghouse.streaming.hourly_orders import HourlyOrders
from countinghouse.streaming.pickup_waits import PickupWaits
from countinghouse.streaming.plan_moves import PlanMoves


def balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each bank customer's balance from the ledger stream."""
    return Balances(spark, output_dir).catch_up(data_dir)


def hourly_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count pizzas and orders per hour from the order line stream."""
    return HourlyOrders(spark, output_dir).catch_up(data_dir)


def pickup_waits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each pizza's pickup wait time by joining the order line and dispatch streams."""
    return PickupWaits(spark, output_dir).catch_up(data_dir)


def plan_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count plan transitions from the subscription log stream."""
    return PlanMoves(spark, output_dir).catch_up(data_dir)
