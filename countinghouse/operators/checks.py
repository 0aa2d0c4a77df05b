"""Data quality checks that retain failing rows for investigation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from countinghouse.operators.counting import count_by_label
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.store import TableStore


def flag_known_keys(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``lookup``, whose keys must be unique."""
    joined = lookup_join(
        df, lookup.select(key, lit(True).alias(flag_col)), [key], "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def find_check_failures(
    df: DataFrame, columns: Sequence[str], **checks: Column
) -> DataFrame:
    """Return ``check_name`` and ``columns`` once for each failure condition that a row meets."""
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    exploded = df.select(explode(failed_checks).alias("check_name"), *columns)
    return exploded.filter(col("check_name").isNotNull())


def store_check_failures(
    store: TableStore,
    tables: Mapping[str, Callable[[], DataFrame]],
    check_names: Sequence[str],
) -> DataFrame:
    """Write :func:`find_check_failures` tables and return ``failed_rows`` per ``check_name``."""
    failure_dfs = [
        table.select("check_name") for table in store.replace_all(tables).values()
    ]
    return count_by_label(failure_dfs, check_names).toDF("check_name", "failed_rows")
