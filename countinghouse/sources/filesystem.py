"""File system operations missing from the DataFrame API, for any file system Spark can read.

This is the only module that calls into the JVM directly.
"""

import re

from pyspark.sql import DataFrame, SparkSession

# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob, or [] if it does not exist."""
    file_system, path = _resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so a catalog resolves it to the same location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_file_fingerprint(spark: SparkSession, location: str) -> str | None:
    """Return an existing file's size and modification time, or None for a directory.

    The fingerprint changes when the file is replaced.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return (
        None
        if status.isDirectory()
        else f"{status.getLen()}-{status.getModificationTime()}"
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's sources without triggering a Spark job.

    A source without size statistics counts as :data:`UNKNOWN_BYTES`, which exceeds any threshold.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def get_plan_fingerprint(df: DataFrame) -> int:
    """Return the semantic hash of the optimised plan without triggering a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
