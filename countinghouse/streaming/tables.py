"""Parquet tables with exactly-once micro-batch writes.

Spark replays a batch through ``foreachBatch`` if the job stopped before committing it. Each batch
is therefore written with its batch ID as the version number, and skipped if that version exists.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, unix_date
from pyspark.sql.types import DateType, StructType

from countinghouse.operators.skew import Transform
from countinghouse.sources import versions
from countinghouse.sources.inputs import create_local_dataframe

# A batch's key range is split into this many buckets; lookups read only those that hold its keys.
KEY_BUCKETS = 128


class AppendTable:
    """An append-only table with one version per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema_ddl: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema_ddl)
        # Each table has a single writer, so the writer can cache the directory listing.
        self._written: dict[int, str] | None = None

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch. Return True if it was written, or False if it was already committed."""
        batch_dirs = self._folders()
        latest_batch_id = max(batch_dirs, default=-1)
        if batch_id not in (latest_batch_id, latest_batch_id + 1):
            raise RuntimeError(
                f"Batch {batch_id} does not follow on from {self.folder}. "
                "The table or the stream's checkpoint has been lost."
            )
        if latest_batch_id < batch_id:
            self._written = None
            batch_dir = versions.write_version(
                df.to(self.schema), self.folder, batch_id
            )
            self._written = batch_dirs | {batch_id: batch_dir}
        return latest_batch_id < batch_id

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._folders())

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the batches with IDs in ``[since, before)``, or all batches by default."""
        batch_dirs = [
            batch_dir
            for batch_id, batch_dir in self._folders().items()
            if batch_id >= since and (before is None or batch_id < before)
        ]
        return self._read(batch_dirs)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return versions.read_versions(self.spark, *paths, schema=self.schema)

    def _folders(self) -> dict[int, str]:
        return self._written or versions.list_committed_versions(
            self.spark, self.folder
        )


class StateTable(AppendTable):
    """An :class:`AppendTable` that supports key lookups against earlier batches.

    Uses LSM-style tiered compaction: every ``FAN_IN`` batches are merged into a run sorted by key,
    every ``FAN_IN`` runs into a larger run, and so on. The number of directories per lookup and of
    rewrites per row both grow logarithmically with the number of batches.
    """

    # Part of the storage format: changing it makes existing runs unreadable.
    FAN_IN = 8

    def __init__(self, spark: SparkSession, folder: str, schema_ddl: str, key: str):
        super().__init__(spark, folder, schema_ddl)
        self.key = key
        self._runs = versions.list_committed_versions(spark, f"{folder}_runs")

    def merge(self, batch_id: int, prune: Transform) -> None:
        """Compact earlier batches into a sorted run if one is due, applying ``prune`` first."""
        if batch_id and batch_id % self.FAN_IN == 0 and batch_id not in self._runs:
            df = prune(self.earlier(batch_id, since=self._run_start(batch_id))).to(
                self.schema
            )
            run_dir = versions.write_version(
                df.orderBy(self.key), f"{self.folder}_runs", batch_id
            )
            self._runs[batch_id] = run_dir

    def earlier(self, before: int, since: int = 0) -> DataFrame:
        """Read batches ``[since, before)`` from the fewest runs and batches covering that range."""
        batch_dirs, paths = self._folders(), []
        while before > since:
            paths.append(self._runs.get(before) or batch_dirs[before - 1])
            before = self._run_start(before) if before in self._runs else before - 1
        return self._read(paths)

    def near(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Read the :meth:`earlier` rows whose keys fall within the batch's key ranges.

        The bounds are literals, so predicate pushdown can use Parquet statistics to skip files and
        pages outside the ranges. A single very late row adds only its own range to the scan.
        """
        key = col(self.key)
        filters = (
            [key.between(*bounds) for bounds in self._stretches(batch_df)]
            if before
            else []
        )
        return self.earlier(before).filter(reduce(or_, filters, lit(False)))

    def _stretches(self, df: DataFrame) -> list[tuple]:
        is_date = isinstance(self.schema[self.key].dataType, DateType)
        numeric_key = (unix_date(self.key) if is_date else col(self.key)).cast("double")
        min_key, max_key = df.agg(F.min(numeric_key), F.max(numeric_key)).first()
        if min_key is None:
            return []
        bucket = floor((numeric_key - min_key) / (max_key - min_key + 1) * KEY_BUCKETS)
        bounds_df = (
            df.filter(numeric_key.isNotNull())
            .groupBy(bucket)
            .agg(F.min(self.key), F.max(self.key))
        )
        ranges_by_end_bucket = {}
        for bucket_id, lower, upper in sorted(bounds_df.collect()):
            ranges_by_end_bucket[bucket_id] = (
                ranges_by_end_bucket.pop(bucket_id - 1, (lower,))[0],
                upper,
            )
        return list(ranges_by_end_bucket.values())

    def _run_start(self, run_end: int) -> int:
        run_length = self.FAN_IN
        while run_end % (run_length * self.FAN_IN) == 0:
            run_length *= self.FAN_IN
        return run_end - run_length


class TotalsTable:
    """A small table of running totals by key, written as a full snapshot after each batch."""

    def __init__(
        self, spark: SparkSession, folder: str, schema_ddl: str, keys: list[str]
    ):
        self.snapshots = AppendTable(spark, folder, schema_ddl)
        self.keys = keys

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add signed deltas to the totals, dropping keys whose totals are all zero."""
        current_df = self.read()
        count_cols = [name for name in current_df.columns if name not in self.keys]
        totals_df = (
            current_df.union(deltas_df.select(current_df.columns))
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .filter(sum(F.abs(name) for name in count_cols) > 0)
        )
        self.snapshots.append(totals_df, batch_id)

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch."""
        latest_batch_id = max(self.snapshots.batches(), default=0)
        return self.snapshots.read(since=latest_batch_id, before=latest_batch_id + 1)


class UpsertTable:
    """A large merge-on-read table with one row per key, upserted by each batch.

    A batch writes only its own keys, and reads return the latest row per key. Every
    ``COMPACT_EVERY`` batches a full snapshot is written instead, which bounds read amplification.
    """

    # Part of the storage format: changing it makes existing tables unreadable.
    COMPACT_EVERY = 32

    def __init__(
        self, spark: SparkSession, folder: str, schema_ddl: str, keys: list[str]
    ):
        self.changes = AppendTable(spark, folder, f"{schema_ddl}, _batch bigint")
        self.keys = keys

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert a batch. Return True if it was written, or False if it was already committed."""
        df = df.withColumn("_batch", lit(batch_id))
        if batch_id and batch_id % self.COMPACT_EVERY == 0:
            df = self._newest(df.unionByName(self._since_compaction()))
        return self.changes.append(df, batch_id)

    def read(self) -> DataFrame:
        """Read the latest row for each key as of the last committed batch."""
        return self._newest(self._since_compaction()).drop("_batch")

    def _since_compaction(self) -> DataFrame:
        snapshot_ids = [
            i for i in self.changes.batches() if i % self.COMPACT_EVERY == 0
        ]
        return self.changes.read(since=max(snapshot_ids, default=0))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(max_by(c, "_batch").alias(c) for c in value_cols)
        )
