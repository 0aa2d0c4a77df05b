"""Read input tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from countinghouse.session import get_shuffle_partitions, get_size_setting
from countinghouse.sources import versions
from countinghouse.sources.filesystem import (
    escape_glob,
    get_file_fingerprint,
    get_input_bytes,
)
from countinghouse.sources.inputs import read_table
from countinghouse.sources.schemas import InputTable

# By default, Spark skips files that are more than a week older than the newest one.
MAX_FILE_AGE = "36500d"
# Cap the chunk size when splitting a single file, so that each batch runs across many tasks.
MAX_CHUNK_ROWS = 200_000


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    work_dir: str,
    min_batches: int = 1,
) -> DataFrame:
    """Read an input table as a stream with its declared schema, oldest files first.

    Each batch holds at most one file split per shuffle partition. The existing backlog is spread
    over at least ``min_batches`` batches, provided it has that many files.

    A directory is read in place, and files added later are picked up. Spark cannot stream part of
    a file, so a single-file table is first split into chunks under ``work_dir``, once.
    """
    df = read_table(spark, data_dir, table)
    source_path = table.path(data_dir)
    split_bytes = get_size_setting(spark, "spark.sql.files.maxPartitionBytes")
    batch_bytes = get_shuffle_partitions(spark) * split_bytes
    if fingerprint := get_file_fingerprint(spark, source_path):
        source_path = _write_chunks(
            df, f"{work_dir}/feeds/{table.name}", fingerprint, min_batches
        )
        df = versions.read_versions(spark, source_path, schema=table.schema)
    if min_batches > 1:
        # Files rarely fill a batch exactly, so leave half of the last batch as headroom.
        batch_bytes = min(
            batch_bytes, math.ceil(get_input_bytes(df) / (min_batches - 0.5))
        )
    return (
        spark.readStream.schema(table.schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE)
        .parquet(escape_glob(source_path))
    )


def _write_chunks(
    df: DataFrame, chunks_dir: str, fingerprint: str, min_chunks: int
) -> str:
    spark = df.sparkSession
    fingerprint_dir = f"{chunks_dir}/{fingerprint}"
    if existing_versions := versions.list_committed_versions(spark, fingerprint_dir):
        return existing_versions[0]
    if versions.list_committed_tables(spark, chunks_dir):
        raise RuntimeError(
            f"The file behind {chunks_dir} was replaced after the stream began. Start again in "
            "a new output folder, or keep the table as a folder to which files are added."
        )
    rows_per_chunk = min(math.ceil(df.count() / min_chunks), MAX_CHUNK_ROWS)
    return versions.write_version(
        df, fingerprint_dir, 0, maxRecordsPerFile=rows_per_chunk
    )
