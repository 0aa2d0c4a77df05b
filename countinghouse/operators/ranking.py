"""Rank and number rows within groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from countinghouse.operators.skew import route_hot_keys
from countinghouse.session import get_shuffle_partitions
from countinghouse.sources.scratch import materialize

# Duplicate rows are numbered in blocks of this size, which are distributed across tasks.
BLOCK_ROWS = 10_000


def select_top_per_group(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Return the top-ranked rows in each group, including ties.

    Each group is processed by one task, so aggregate the rows or pre-aggregate hot keys first.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def add_group_row_number(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number each group's rows from 1, in ascending order of all other columns, nulls first.

    Non-hot groups use a single window. To keep a hot group from landing in one task, its distinct
    rows are counted, assigned ranges of row numbers, and then exploded back out.
    """
    order_cols = [column for column in rows.columns if column not in keys]
    num_partitions = get_shuffle_partitions(rows.sparkSession)

    def number_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            name, row_number().over(Window.partitionBy(keys).orderBy(order_cols))
        )

    def number_with_counts(hot_df: DataFrame) -> DataFrame:
        counts = hot_df.groupBy(*rows.columns).agg(count("*").alias("_copies"))
        first = col("_last") - col("_copies") + 1
        last = col("_last")
        row_numbers = sequence("_block", least(col("_block") + BLOCK_ROWS - 1, last))
        return (
            _add_running_total(counts, keys, order_cols, "_copies", "_last")
            .withColumn("_block", explode(sequence(first, last, lit(BLOCK_ROWS))))
            .repartition(num_partitions, *keys, "_block")
            .select(*rows.columns, explode(row_numbers.cast("array<int>")).alias(name))
        )

    return route_hot_keys(rows, keys, number_with_window, number_with_counts)


def _add_running_total(
    rows: DataFrame, keys: list[str], order: list[str], value_col: str, name: str
) -> DataFrame:
    """Add a per-group running total of ``value_col``, for a few very large groups.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Spark resamples the range bounds on each execution, so materialize the partitions before use.
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order)
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )

    join_key = struct(*keys, "_range")
    preceding_total = F.sum(value_col).over(
        Window.partitionBy(keys).orderBy("_range")
    ) - col(value_col)
    # Small enough to broadcast: at most one row per range plus one per group.
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value_col).alias(value_col))
        .select(join_key.alias("_piece"), preceding_total.alias("_offset"))
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy("_range", *keys).orderBy(order)
    )
    with_offsets = partitioned.join(broadcast(offsets), join_key == col("_piece"))
    return with_offsets.select(
        *rows.columns, (col("_offset") + local_total).alias(name)
    )
