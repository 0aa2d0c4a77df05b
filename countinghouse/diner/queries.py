"""Entry points that run each restaurant analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.diner import (
    BUSINESS,
    audit,
    baskets,
    loyalty,
    membership,
    profiles,
    spending,
    tastes,
)
from countinghouse.diner.purchases import (
    join_menu,
    build_purchase_history,
    with_membership,
)
from countinghouse.sources.inputs import read_table, read_tables
from countinghouse.sources.schemas import DINER_SALES, MEMBERS, MENU
from countinghouse.sources.store import open_store


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend per customer."""
    return spending.total_spend(_load_items(spark, data_dir))


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct visit days per customer."""
    return spending.visit_days(read_table(spark, data_dir, DINER_SALES))


def first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each customer bought on their first visit."""
    return spending.first_item(_load_items(spark, data_dir))


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling item."""
    return spending.top_item(_load_items(spark, data_dir))


def favourite_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased items."""
    return spending.favourite_item(
        _load_items(spark, data_dir), read_table(spark, data_dir, MENU)
    )


def first_member_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each member bought on their first visit as a member."""
    return membership.first_member_item(_load_purchase_history(spark, data_dir))


def last_premember_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each member bought on their last visit before joining."""
    return membership.last_premember_item(_load_purchase_history(spark, data_dir))


def premember_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and total spend before joining."""
    return membership.premember_spend(_load_purchases(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's loyalty points under the standard rules."""
    return loyalty.points(_load_items(spark, data_dir))


def promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's loyalty points, including the first-week bonus."""
    return loyalty.promo_points(_load_purchases(spark, data_dir))


def member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, flagged by membership status on the order date."""
    return membership.member_flag(_load_purchases(spark, data_dir))


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, with member purchases ranked by date."""
    return membership.member_ranking(_load_purchase_history(spark, data_dir))


def membership_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare member visits and spend in the four weeks before and after joining."""
    sales, members, menu = read_tables(spark, data_dir, DINER_SALES, MEMBERS, MENU)
    return membership.membership_effect(join_menu(sales, menu), members)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with visits, spend, membership, points and favourite item."""
    sales, members, menu = read_tables(spark, data_dir, DINER_SALES, MEMBERS, MENU)
    return profiles.customer_profile(with_membership(sales, members, menu), members)


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products that each customer has not yet bought."""
    return tastes.recommend_products(*read_tables(spark, data_dir, DINER_SALES, MENU))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for products that are frequently bought together."""
    return baskets.mine_association_rules(
        *read_tables(spark, data_dir, DINER_SALES, MENU)
    )


def sales_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales that fail data quality checks and return the failure count per check."""
    return audit.audit_sales(
        _load_purchases(spark, data_dir), open_store(spark, output_dir, BUSINESS)
    )


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_menu(*read_tables(spark, data_dir, DINER_SALES, MENU))


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_membership(*read_tables(spark, data_dir, DINER_SALES, MEMBERS, MENU))


def _load_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_purchase_history(
        *read_tables(spark, data_dir, DINER_SALES, MEMBERS, MENU)
    )
