"""Row count summary returned by the report jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from countinghouse.operators.counting import count_by_label


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each stored table, including empty tables."""
    labelled_dfs = [df.select(lit(name)) for name, df in tables.items()]
    return count_by_label(labelled_dfs, list(tables)).toDF("result", "row_count")
