"""Streaming aggregation of ledger entries into a balance per bank customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from countinghouse.bank.balances import signed_amount
from countinghouse.sources.schemas import CUSTOMER_TRANSACTIONS
from countinghouse.streaming.job import StreamJob
from countinghouse.streaming.tables import UpsertTable


class Balances(StreamJob):
    """Maintain each customer's transaction count, balance and latest transaction date.

    Entries with a null date are included. The state store holds one row per customer, and partial
    aggregation reduces hot keys before the shuffle. Each batch upserts only changed customers.
    """

    name = "balances"
    inputs = (CUSTOMER_TRANSACTIONS,)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.balances = UpsertTable(
            spark,
            f"{self.folder}/balances",
            "customer_id bigint, txn_count bigint, balance bigint, last_txn_date date",
            keys=["customer_id"],
        )

    def prepare(self, ledger_df: DataFrame) -> DataFrame:
        return ledger_df.groupBy("customer_id").agg(
            count("*").alias("txn_count"),
            F.sum(signed_amount()).alias("balance"),
            F.max("txn_date").alias("last_txn_date"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.balances.upsert(batch_df, batch_id):
            # Spark commits state only when a batch is evaluated, so a replayed batch must run too.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.balances.read()
