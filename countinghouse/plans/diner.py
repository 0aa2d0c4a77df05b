"""Restaurant report job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countinghouse.diner import BUSINESS, INPUTS, loyalty, membership, spending
from countinghouse.diner.purchases import build_purchase_history
from countinghouse.plans.summary import count_table_rows
from countinghouse.sources.inputs import read_tables
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import open_store

# Submit the slowest jobs first so that shorter ones can use the remaining capacity.
RESULT_BUILDERS = {
    "diner_favourite_item": spending.favourite_item,
    "diner_first_item": spending.first_item,
    "diner_member_ranking": membership.member_ranking,
    "diner_member_flag": membership.member_flag,
    "diner_visit_days": spending.visit_days,
    "diner_first_member_item": membership.first_member_item,
    "diner_last_premember_item": membership.last_premember_item,
    "diner_premember_spend": membership.premember_spend,
    "diner_promo_points": loyalty.promo_points,
    "diner_points": loyalty.points,
    "diner_total_spend": spending.total_spend,
    "diner_top_item": spending.top_item,
}


def diner_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the twelve result tables for spending, favourite items and loyalty.

    Sales are joined and ranked once into a materialized purchase history shared by all queries.
    """
    history = materialize(
        build_purchase_history(*read_tables(spark, data_dir, *INPUTS)), "history"
    )
    builders = {
        name: partial(builder, history) for name, builder in RESULT_BUILDERS.items()
    }
    return count_table_rows(
        open_store(spark, output_dir, BUSINESS).replace_all(builders)
    )
