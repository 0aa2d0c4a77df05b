"""Operators for state logs, where each row sets a key's state until that key's next row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from countinghouse.functions.dates import month_index
from countinghouse.operators.skew import deduplicate_hot_keys


def detect_state_changes(
    log: DataFrame, keys: list[str], date_col: str, state_cols: list[str]
) -> DataFrame:
    """Return each key's first row and every row whose state differs from the previous row's.

    Rows are ordered by date, then by state. The prior state is added as the struct ``previous``,
    which is null on a key's first row.

    Hot keys are deduplicated before the window shuffle, so each sends at most one row per date and
    state to its task, regardless of skew.
    """
    current_state = struct(*state_cols)
    window = Window.partitionBy(*keys).orderBy(date_col, *state_cols)
    return (
        deduplicate_hot_keys(log.select(*keys, date_col, *state_cols), keys)
        .withColumn("previous", lag(current_state).over(window))
        .filter(~col("previous").eqNullSafe(current_state))
    )


def forward_fill_months(
    monthly: DataFrame, keys: list[str], month_col: str, last_month: Column
) -> DataFrame:
    """Forward-fill missing months in a table with one row per key and month.

    ``month_col`` holds month start dates. Each key is filled from its own first month through
    ``last_month``. The added column ``carried`` is true on filled rows.
    """
    next_month_index = lead(month_index(month_col)).over(
        Window.partitionBy(*keys).orderBy(month_col)
    )
    span = coalesce(next_month_index, month_index("_last_month") + 1) - month_index(
        month_col
    )
    return (
        monthly.withColumn("_last_month", last_month)
        .withColumn("_span", span)
        .withColumn("_offset", explode(sequence(lit(0), col("_span") - 1)))
        .withColumns(
            {month_col: add_months(month_col, "_offset"), "carried": col("_offset") > 0}
        )
        .drop("_last_month", "_span", "_offset")
    )
