"""Loyalty points calculations."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lower, when

DEFAULT_STATEMENT_DATE = datetime.date(2021, 1, 31)


@dataclass(frozen=True)
class PointsScheme:
    """Rules for earning loyalty points. The defaults match the restaurant's scheme."""

    points_per_dollar: int = 10
    bonus_factor: int = 2
    bonus_product_id: int = 1
    bonus_product_name: str = "sushi"
    welcome_days: int = 7

    def earned(self, is_bonus: Column) -> Column:
        """Return the points for a sale's ``price``, times ``bonus_factor`` where ``is_bonus``."""
        multiplier = when(is_bonus, self.bonus_factor).otherwise(1)
        return col("price").cast("bigint") * self.points_per_dollar * multiplier

    def everyday_points(self) -> Column:
        """Return the points for a sale outside any promotion."""
        return self.earned(col("product_id") == self.bonus_product_id)


DEFAULT_POINTS_SCHEME = PointsScheme()


def points(items: DataFrame, scheme: PointsScheme = DEFAULT_POINTS_SCHEME) -> DataFrame:
    """Return total points per customer, regardless of membership."""
    total_points = F.sum(scheme.everyday_points()).alias("points")
    return items.filter("on_menu").groupBy("customer_id").agg(total_points)


def promo_points(
    purchases: DataFrame,
    scheme: PointsScheme = DEFAULT_POINTS_SCHEME,
    statement_day: datetime.date = DEFAULT_STATEMENT_DATE,
) -> DataFrame:
    """Return points per member, applying the bonus to all products during the welcome period.

    Outside that period, the bonus product is matched by name, case-insensitively. A sale with a
    null order date or join date earns no bonus. Sales before the join date also earn points.
    ``january_points`` only includes sales on or before ``statement_day``.
    """
    in_welcome_period = datediff("order_date", "join_date").between(
        0, scheme.welcome_days - 1
    )
    is_bonus_product = lower("product_name") == scheme.bonus_product_name.lower()
    sale_points = scheme.earned(
        in_welcome_period | (~in_welcome_period & is_bonus_product)
    )
    return (
        purchases.filter(col("on_menu") & col("enrolled"))
        .groupBy("customer_id")
        .agg(
            F.sum(sale_points).alias("total_points"),
            F.sum(when(col("order_date") <= statement_day, sale_points)).alias(
                "january_points"
            ),
        )
    )
