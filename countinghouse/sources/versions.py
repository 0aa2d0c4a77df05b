"""Versioned Parquet directories with atomic commits.

Every write goes to a new directory, ``<table>/v<number>-<attempt>``, and is committed once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten or renamed, so an interrupted write never
affects readers, even on object stores.
"""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countinghouse.sources.filesystem import escape_glob, find

# Clusters can disable the _SUCCESS marker, so every write enables it explicitly.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_VERSION_PATH = re.compile(
    r"(?P<folder>.*/(?P<table>[^/]+)/v(?P<number>[0-9]+)-[0-9a-f]+)(/_SUCCESS)?"
)

logger = logging.getLogger(__name__)


def list_committed_tables(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted names of the tables under ``root`` that have a committed version."""
    return sorted(
        {version["table"] for version in _find_versions(spark, root, "*/v*/_SUCCESS")}
    )


def list_committed_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Map each committed version number to its directory, in ascending order."""
    committed = _find_versions(spark, table_dir, "v*/_SUCCESS")
    return {int(version["number"]): version["folder"] for version in committed}


def list_older_version_dirs(
    spark: SparkSession, table_dir: str, number: int
) -> list[str]:
    """List the directories of all versions before ``number``, including uncommitted attempts."""
    attempts = _find_versions(spark, table_dir, "v*")
    return [
        version["folder"] for version in attempts if int(version["number"]) < number
    ]


def new_version_dir(table_dir: str, number: int) -> str:
    """Return a unique directory path for one attempt at writing a version."""
    return f"{table_dir}/v{number:010d}-{uuid.uuid4().hex[:12]}"


def write_version(
    rows: DataFrame, table_dir: str, number: int, **options: object
) -> str:
    """Write the DataFrame as version ``number`` and return its directory."""
    version_dir = new_version_dir(table_dir, number)
    rows.write.options(**options).option(SUCCESS_MARKER_OPTION, True).parquet(
        version_dir
    )
    logger.info("Stored %s", version_dir)
    return version_dir


def read_versions(
    spark: SparkSession, *folders: str, schema: StructType | None = None
) -> DataFrame:
    """Read one or more version directories. Pass ``schema`` to skip schema inference."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*map(escape_glob, folders))


def _find_versions(spark: SparkSession, folder: str, pattern: str) -> list[re.Match]:
    matches = map(_VERSION_PATH.fullmatch, find(spark, folder, pattern))
    return [match for match in matches if match]
