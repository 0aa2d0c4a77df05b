"""Register a business's input and result tables as views in a Spark catalog database."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from countinghouse.sources.filesystem import escape_glob, qualify_path
from countinghouse.sources.schemas import InputTable
from countinghouse.sources.store import TableStore


def publish_results(store: TableStore, database: str) -> None:
    """Create or replace a view in ``database`` over the current version of each stored table.

    After ``USE database`` the tables can be queried by name. Republish after each run.
    """
    _create_views(
        store.spark, database, {name: store.location(name) for name in store.names()}
    )


def publish_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[InputTable], database: str
) -> None:
    """Create or replace a view in ``database`` over each input table.

    The views also pick up files added later.
    """
    _create_views(
        spark, database, {t.name: qualify_path(spark, t.path(data_dir)) for t in tables}
    )


def _create_views(
    spark: SparkSession, database: str, locations: Mapping[str, str]
) -> None:
    # Use views rather than tables so that SQL statements cannot modify or delete the data files.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, location in locations.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} "
            f"AS SELECT * FROM parquet.{_quote_identifier(escape_glob(location))}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
