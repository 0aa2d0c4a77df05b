"""Versioned storage for named output tables."""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countinghouse.session import run_concurrently
from countinghouse.sources import versions
from countinghouse.sources.filesystem import qualify_path
from countinghouse.sources.scratch import resolve_output_dir

# Spark treats a table's location as a glob pattern unless this option is disabled.
GLOB_OPTION = "__globPaths__"

logger = logging.getLogger(__name__)


class TableStore:
    """Named Parquet tables under one root directory, each replaced atomically.

    Each write adds a version, and reads return the latest committed one. A job can therefore be
    interrupted at any point and rerun, and can read a table while replacing it.
    The store never deletes data; :meth:`superseded` lists the directories that are safe to remove.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, str(root))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the newly written version."""
        version_dir = versions.write_version(
            df, self._table_dir(name), self._next_number(name)
        )
        return versions.read_versions(self.spark, version_dir, schema=df.schema)

    def replace_all(
        self, tables: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and :meth:`replace` independent tables concurrently; return the new versions."""

        def write_table(name: str) -> DataFrame:
            return self.replace(name, tables[name]())

        written_dfs = run_concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, written_dfs))

    def create_and_load(self, name: str, schema_ddl: str, df: DataFrame) -> DataFrame:
        """Like :meth:`replace`, but create an empty table first and insert ``df`` into it.

        ``schema_ddl`` is DDL such as ``"id BIGINT, note VARCHAR(100)"``, matched to ``df`` by
        position. If a row violates the schema, the write fails and the previous version remains.
        """
        version_dir = versions.new_version_dir(
            self._table_dir(name), self._next_number(name)
        )
        staging_table = f"{name}_loading_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE `{staging_table}` ({schema_ddl}) USING parquet LOCATION :folder "
            f"OPTIONS ('{versions.SUCCESS_MARKER_OPTION}' = 'true', '{GLOB_OPTION}' = 'false')",
            {"folder": version_dir},
        )
        try:
            df.write.insertInto(staging_table)
            schema = self.spark.table(staging_table).schema
        finally:
            # The table is external, so this removes only its catalog entry.
            self.spark.sql(f"DROP TABLE `{staging_table}`")
        logger.info("Loaded %s", version_dir)
        return versions.read_versions(self.spark, version_dir, schema=schema)

    def append(self, name: str, load_number: int, df: DataFrame) -> None:
        """Append an incremental load to the table, skipping it if it is already committed."""
        if load_number < 0:
            raise ValueError(f"A load's number must be 0 or more, not {load_number}")
        if load_number not in self._versions(f"{name}/loads"):
            versions.write_version(df, self._table_dir(f"{name}/loads"), load_number)

    def read_loads(self, name: str) -> DataFrame:
        """Read all incremental loads committed by :meth:`append`."""
        if not (load_dirs := self._versions(f"{name}/loads")):
            raise LookupError(f"No loads of {name} in {self.root}")
        return versions.read_versions(self.spark, *load_dirs.values())

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions(name))

    def read(self, name: str) -> DataFrame:
        """Read the table's latest committed version."""
        return versions.read_versions(self.spark, self.location(name))

    def location(self, name: str) -> str:
        """Return the plain Parquet directory of the table's latest committed version."""
        version_dirs = self._versions(name)
        if not version_dirs:
            raise LookupError(f"No table {name} in {self.root}")
        return version_dirs[max(version_dirs)]

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return versions.list_committed_tables(self.spark, self.root)

    def superseded(self, name: str) -> list[str]:
        """List the directories of versions before the current one, including partial writes."""
        current_version = self._next_number(name) - 1
        return versions.list_older_version_dirs(
            self.spark, self._table_dir(name), current_version
        )

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> dict[int, str]:
        return versions.list_committed_versions(self.spark, self._table_dir(name))

    def _next_number(self, name: str) -> int:
        return max(self._versions(name), default=0) + 1


def open_store(
    spark: SparkSession, output_dir: str | None, business: str
) -> TableStore:
    """Open a business's table store under ``output_dir``, or in a new scratch directory if None."""
    return TableStore(spark, resolve_output_dir(spark, output_dir, business))
