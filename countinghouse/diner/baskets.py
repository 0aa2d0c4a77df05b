"""Market basket analysis of products bought together in one visit."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, sort_array

from countinghouse.operators.joins import lookup_join
from countinghouse.session import get_shuffle_partitions
from countinghouse.sources.inputs import create_local_dataframe
from countinghouse.sources.scratch import materialize

RULES_SCHEMA = (
    "bought_with string, product_id bigint, basket_count bigint, "
    "support double, confidence double, lift double"
)


def mine_association_rules(
    sales: DataFrame, menu: DataFrame, min_baskets: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Return association rules for each frequent itemset, with each product as the consequent.

    A basket is the distinct menu products one customer bought on one day, so its size is bounded
    by the menu. An itemset is frequent if it appears in at least ``min_baskets`` baskets and meets
    ``min_support``. FP-growth finds itemsets of any size without enumerating each basket's
    subsets. ``bought_with`` lists the antecedent product IDs.
    """
    visit_keys = ["customer_id", "order_date"]
    valid_sales = lookup_join(
        sales.dropna(subset=visit_keys), menu, ["product_id"], "left_semi"
    )
    baskets = (
        valid_sales.groupBy(visit_keys)
        .agg(collect_set("product_id").alias("items"))
        .select("items")
    )
    baskets = materialize(baskets, "baskets")
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets * Fraction(str(min_support))), 1)
    if num_baskets < min_count:
        return create_local_dataframe(sales.sparkSession, [], RULES_SCHEMA)
    # MLlib converts minSupport back to a count by rounding up, so subtracting 0.5 keeps it exact.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_baskets, minConfidence=0.0)
    model = fp_growth.setNumPartitions(get_shuffle_partitions(sales.sparkSession)).fit(
        baskets
    )
    return model.associationRules.select(
        array_join(sort_array("antecedent").cast("array<string>"), ", ").alias(
            "bought_with"
        ),
        col("consequent")[0].alias("product_id"),
        F.round(col("support") * num_baskets).cast("bigint").alias("basket_count"),
        "support",
        "confidence",
        "lift",
    )
