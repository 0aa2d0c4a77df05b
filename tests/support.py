"""Shared test helpers."""

import datetime
import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from countinghouse.operators.joins import BROADCAST_SETTING, TINY_LOOKUP_SETTING
from countinghouse.sources import versions
from countinghouse.sources.schemas import InputTable

parse_date = datetime.date.fromisoformat
parse_datetime = datetime.datetime.fromisoformat

# Force small inputs onto the large-data code paths: no broadcast joins, and multiple tasks.
LARGE_DATA_SETTINGS = {
    BROADCAST_SETTING: "-1",
    TINY_LOOKUP_SETTING: "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    collected = df.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def write_file(path: Path, table: InputTable, data: list[tuple]) -> None:
    """Write tuples as one Parquet file with the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in data]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(
    data_dir: Path, tables: dict[InputTable, list[tuple]], files: int = 1
) -> str:
    """Write each table under ``data_dir`` as one Parquet file or a directory of part files."""
    for table, data in tables.items():
        path = Path(table.path(str(data_dir)))
        if files == 1:
            write_file(path, table, data)
        else:
            for number in range(files):
                write_file(path / f"part-{number}.parquet", table, data[number::files])
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, statement: str, ordered=False
) -> None:
    """Assert that the DataFrame's column names, types and rows exactly match the DuckDB result."""
    with connect(data_dir) as connection:
        relation = connection.sql(statement)
        types = [
            _DUCKDB_TYPES.get(name, name)
            for name in (str(t).lower() for t in relation.types)
        ]
        columns = list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert df.dtypes == columns, f"{df.dtypes} should be {columns}"
    actual = [tuple(row) for row in df.collect()]
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:5]}, missing {list(missing)[:5]}"
    assert not ordered or actual == expected, "the rows are right but out of order"


def plan_text(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def query_name(query) -> str:
    """Return a test ID for the query, such as ``bank.total_nodes``."""
    return f"{query.__module__.split('.')[1]}.{query.__name__}"


def create_session_with_config(spark: SparkSession, values: dict) -> SparkSession:
    """Create a session with config overrides that can be used alongside the original."""
    session = spark.newSession()
    for name, value in values.items():
        session.conf.set(name, value)
    return session


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job crash in tests."""


def fail_after_version_write(table: str, number: int):
    """Return a patch that fails a job immediately after it writes the given table version."""
    write_version = versions.write_version

    def write_then_fail(df, table_dir, version, **options):
        version_dir = write_version(df, table_dir, version, **options)
        if table_dir.endswith(table) and version == number:
            raise Stopped(version_dir)
        return version_dir

    return mock.patch.object(versions, "write_version", write_then_fail)
