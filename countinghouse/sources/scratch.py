"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from countinghouse.sources.filesystem import escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to the system temp directory.
    Paths are grouped by application ID so they are easy to clean up after the application ends.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/countinghouse-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, using a new scratch directory if ``output_dir`` is None."""
    root = (
        str(output_dir).rstrip("/") if output_dir else new_scratch_dir(spark, "output")
    )
    return f"{root}/{name}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and provides size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, label)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))
