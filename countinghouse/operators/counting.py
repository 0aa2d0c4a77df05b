"""Zero-filled label counts and single-pass value counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, grouping, lit

from countinghouse.sources.scratch import materialize


def count_by_label(dfs: Sequence[DataFrame], labels: Sequence[str]) -> DataFrame:
    """Return each ``label`` and its ``count`` across single-column DataFrames, 0 if absent."""
    one_row = dfs[0].sparkSession.range(1, numPartitions=1)
    zeros = one_row.select(
        explode(lit(list(labels))).alias("label"), lit(0).alias("count")
    )
    ones = reduce(DataFrame.union, dfs).withColumn("count", lit(1))
    return zeros.union(ones).groupBy("label").agg(F.sum("count").alias("count"))


def compute_value_counts(df: DataFrame) -> dict[str, DataFrame]:
    """Return each column's distinct values, including null, with the ``count`` of each.

    The input is scanned once, eagerly, and every returned DataFrame reads the materialized counts.
    """
    columns = df.columns
    grouping_flags = [(grouping(name) == 0).alias(f"_by_{name}") for name in columns]
    grouped = df.groupingSets([[name] for name in columns], *columns)
    counts = materialize(
        grouped.agg(count("*").alias("count"), *grouping_flags), "value-counts"
    )
    return {
        name: counts.filter(col(f"_by_{name}")).select(name, "count")
        for name in columns
    }
