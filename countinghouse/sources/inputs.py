"""Read input tables with their declared schemas."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countinghouse.session import run_concurrently
from countinghouse.sources.filesystem import escape_glob
from countinghouse.sources.schemas import InputTable


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a declared column, or has a type mismatch."""


def read_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read the table's declared columns in schema order, ignoring any extra columns.

    Spark would read a missing column as nulls, so the stored schema is validated first. As usual
    in Spark, a directory's schema is inferred from a single file.

    Raises:
        SchemaError: if the table does not exist, or has missing or mistyped columns. The message
            lists every such column.
    """
    path = escape_glob(table.path(data_dir))
    if errors := _find_schema_errors(spark, path, table.schema):
        raise SchemaError(f"{table.path(data_dir)}: {'; '.join(errors)}")
    return spark.read.schema(table.schema).parquet(path).select(table.schema.names)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read and validate several tables concurrently, returning them in the order given."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, t) for t in tables]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows.

    Uses Arrow so that Spark has size statistics and needs no Python worker to read the rows.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _find_schema_errors(
    spark: SparkSession, path: str, expected_schema: StructType
) -> list[str]:
    try:
        actual_types = {
            name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes
        }
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return ["the table is missing"]
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and field.name not in _get_partition_columns(
            spark, path
        ):
            errors.append(f"{field.name} is {actual}, not {expected}")
    return errors


def _get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition columns, whose types Spark can only infer from directory names."""
    return [
        name.lower() for name in spark.read.schema(StructType()).parquet(path).columns
    ]
