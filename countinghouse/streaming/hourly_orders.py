"""Streaming aggregation of order lines into hourly pizza and order counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from countinghouse.functions.dates import truncate_to_hour
from countinghouse.sources.schemas import CUSTOMER_ORDERS
from countinghouse.streaming.job import StreamJob
from countinghouse.streaming.tables import StateTable, TotalsTable

# The day is stored alongside the hour so that a batch can skip files for days it does not contain.
ORDER_HOUR_KEYS = ["day", "hour_start", "order_id"]


class HourlyOrders(StreamJob):
    """Count order lines and exact distinct orders per hour, excluding lines with a null time.

    An order is counted on its first occurrence in each hour. Deduplication uses a state table
    rather than a streaming ``dropDuplicates``, which would shuffle every line of a very large order
    to one task and, without a watermark, keep all orders in executor state indefinitely.
    """

    name = "hourly_orders"
    inputs = (CUSTOMER_ORDERS,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        counts_ddl = "hour_start timestamp_ntz, pizza_count bigint, order_count bigint"
        seen_ddl = f"day date, order_id bigint, {counts_ddl}"
        self.seen = StateTable(spark, f"{self.folder}/seen_orders", seen_ddl, key="day")
        self.counts = TotalsTable(
            spark, f"{self.folder}/hourly_counts", counts_ddl, ["hour_start"]
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        time = col("order_time")
        return lines_df.filter(time.isNotNull()).select(
            time.cast("date").alias("day"),
            truncate_to_hour(time).alias("hour_start"),
            "order_id",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_first_occurrence = col("order_count") == 1
        self.seen.merge(batch_id, lambda df: df.filter(is_first_occurrence))
        already_counted_df = (
            self.seen.near(batch_df, before=batch_id)
            .filter(is_first_occurrence)
            .select(*ORDER_HOUR_KEYS, lit(True).alias("counted"))
        )
        batch_counts_df = (
            batch_df.groupBy(*ORDER_HOUR_KEYS)
            .agg(count("*").alias("pizza_count"))
            .join(already_counted_df, ORDER_HOUR_KEYS, "left")
            .withColumn("order_count", col("counted").isNull().cast("bigint"))
        )
        self.seen.append(batch_counts_df, batch_id)
        self.counts.add(self.seen.read(since=batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
