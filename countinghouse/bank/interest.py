"""Interest accrued on daily account balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofmonth,
    greatest,
    last_day,
    lead,
    least,
    lit,
    max_by,
    when,
)

from countinghouse.bank.balances import running_balances, forward_fill_inactive_months
from countinghouse.functions.dates import month_start
from countinghouse.functions.numbers import (
    WIDE_INTEGER_TYPE,
    cents_to_dollars,
    rounded_ratio,
)

# Example annual rate of 6%; the ledger does not include the bank's actual rate.
DEFAULT_RATE_BASIS_POINTS = 600
DAYS_PER_YEAR = 365


def monthly_interest(
    ledger: DataFrame, basis_points: int = DEFAULT_RATE_BASIS_POINTS
) -> DataFrame:
    """Compute each customer's monthly interest through the ledger's last month.

    Positive end-of-day balances accrue simple interest, and ``dollar_days`` is their monthly sum.
    Months without one are omitted. Interest is rounded to cents and is not added to the balance.
    Each balance is weighted by the number of days it was held, which avoids generating daily rows.
    """
    next_txn_date = lead("txn_date").over(
        Window.partitionBy("customer_id").orderBy("txn_date")
    )
    days_held = datediff(
        least(next_txn_date, date_add(last_day("txn_date"), 1)), "txn_date"
    )
    closing = max_by("balance", "txn_date")
    opening = closing - F.sum("net_amount")
    opening_days_held = dayofmonth(F.min("txn_date")) - 1
    active_months = (
        running_balances(ledger)
        .withColumn("dollar_days", _dollar_days(col("balance"), days_held))
        .groupBy("customer_id", month_start("txn_date").alias("month"))
        .agg(
            closing.alias("closing_balance"),
            (_dollar_days(opening, opening_days_held) + F.sum("dollar_days")).alias(
                "dollar_days"
            ),
        )
    )

    month_end = last_day("month")
    full_month_dollar_days = _dollar_days(col("closing_balance"), dayofmonth(month_end))
    dollar_days = col("dollar_days")
    # A basis point of a dollar is a hundredth of a cent.
    cents = rounded_ratio(
        dollar_days.cast(WIDE_INTEGER_TYPE) * basis_points, lit(100 * DAYS_PER_YEAR)
    )
    return (
        forward_fill_inactive_months(active_months, ledger)
        .select(
            "customer_id",
            month_end.alias("month_end"),
            when(col("carried"), full_month_dollar_days)
            .otherwise(dollar_days)
            .alias("dollar_days"),
        )
        .filter(dollar_days > 0)
        .withColumn("interest", cents_to_dollars(cents))
    )


def _dollar_days(balance: Column, days: Column) -> Column:
    return greatest(balance, lit(0)) * days
