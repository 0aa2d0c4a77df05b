"""Numeric column functions for exact rounding, bitmasks and currency formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    concat,
    count,
    covar_pop,
    floor,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

# For integer products and sums that could overflow 64 bits.
WIDE_INTEGER_TYPE = "decimal(38,0)"


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, truncated toward zero, or null if the denominator is zero."""
    return call_function("div", numerator, when(denominator != 0, denominator))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 0) -> Column:
    """Return the ratio of two integers, rounded half away from zero.

    Rounding uses integer arithmetic because a double cannot distinguish 0.285 from 0.28499...
    The result is a bigint for ``digits=0`` and a double otherwise; a zero denominator gives null.
    """
    scale = 10**digits
    doubled_ratio = integer_divide(
        numerator * lit(2 * scale).cast("bigint"), denominator
    )
    scaled_ratio = doubled_ratio - call_function("div", doubled_ratio, lit(2))
    return scaled_ratio / scale if digits else scaled_ratio


def percent(part: Column, total: Column, digits: int = 0) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded with :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, total, digits)


def rounded_mean(value: Column | str, digits: int = 0) -> Column:
    """Aggregate function: return the mean of non-null integers, using :func:`rounded_ratio`."""
    return rounded_ratio(F.sum(value), count(value), digits)


def weighted_mean_from_parts(number_parts: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of ``parse_number_parts`` values to 2 decimals.

    The rounding direction depends only on the exact sum truncated to thousandths.
    """
    # A higher-precision weight would push the products past 38 digits, and Spark would lose scale.
    thousandths_sum, remainder_sum = (
        sum_or_zero(number_parts[field] * weight.cast("decimal(13,0)"))
        for field in ("thousandths", "rest")
    )
    floor_sum = thousandths_sum + floor(remainder_sum)
    ceil_sum = thousandths_sum + ceil(remainder_sum)
    exact_mean = rounded_ratio(
        when(floor_sum < 0, ceil_sum).otherwise(floor_sum), F.sum(weight) * 1000, 2
    )
    return exact_mean + F.round(
        try_divide(sum_or_zero(number_parts.huge * weight), F.sum(weight)), 2
    )


def least_squares(y: Column, x: Column) -> tuple[Column, Column, Column]:
    """Return aggregate expressions for the regression slope, intercept and correlation.

    All three are null if ``x`` is constant. The correlation is also null if ``y`` is constant.
    """
    # Spark's zero-variance check is unreliable because merging moments adds floating-point error.
    x_varies, y_varies = (F.min(column) < F.max(column) for column in (x, y))
    correlation = try_divide(covar_pop(y, x), stddev_pop(y) * stddev_pop(x))
    return (
        when(x_varies, regr_slope(y, x)),
        when(x_varies, regr_intercept(y, x)),
        when(x_varies & y_varies, correlation),
    )


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_count(weight_col: str | None = None) -> Column:
    """Aggregate function: return the row count, weighted by ``weight_col`` if provided."""
    return count("*") if weight_col is None else sum_or_zero(weight_col)


def bit_mask(position: Column) -> Column:
    """Return a bigint with only bit ``position`` (0 to 63) set. Use ``bit_or`` to form a bitset."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def cents_to_dollars(cents: Column) -> Column:
    """Convert integer cents to exact dollars with two decimal places."""
    return (cents.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast("decimal(18,2)")


def format_dollars(amount: Column) -> Column:
    """Format an amount as a string such as ``$1204`` or ``$-0.75``, keeping its type's scale."""
    return concat(lit("$"), amount.cast("string"))
