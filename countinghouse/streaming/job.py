"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countinghouse.session import STATE_STORE_SETTINGS, apply_default_settings
from countinghouse.sources.schemas import InputTable
from countinghouse.sources.scratch import resolve_output_dir
from countinghouse.streaming.feeds import read_input_stream

# Minimum number of batches for a backlog, so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3


class StreamJob(ABC):
    """A job that incrementally maintains a table from streaming input.

    Its output, state tables and checkpoint are stored under ``<output_dir>/streams/<name>``.
    Without ``output_dir``, it starts over in a new directory under ``spark.checkpoint.dir``.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[InputTable, ...]]

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir, f"streams/{self.name}")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream that :meth:`apply_batch` consumes."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process the input files that have arrived since the last run and return the result."""
        self.start(*self._feeds(data_dir, BACKLOG_BATCHES)).awaitTermination()
        return self.result()

    def follow(self, data_dir: str, every: str) -> StreamingQuery:
        """Start a query that polls for new input files at an interval such as ``"5 minutes"``."""
        return self.start(*self._feeds(data_dir, min_batches=1), every=every)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on streams from any replayable source, one for each of :attr:`inputs`.

        Without ``every``, the query stops after processing all currently available data. Uses the
        RocksDB state store unless the session configures another provider.
        """
        apply_default_settings(self.spark, STATE_STORE_SETTINGS)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def _feeds(self, data_dir: str, min_batches: int) -> list[DataFrame]:
        return [
            read_input_stream(self.spark, data_dir, t, self.folder, min_batches)
            for t in self.inputs
        ]
