"""Recommend new products to customers based on what similar customers buy.

Customers are clustered by product mix, and the full menu is ranked within each cluster. Each
customer is recommended the top-ranked products in their cluster that they have not yet bought.
This avoids customer-customer and customer-product cross joins, and keeps array lengths on the
order of the menu size.
"""

import datetime

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
)

from countinghouse.diner.purchases import join_menu
from countinghouse.operators.clustering import assign_clusters
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize

TRAINING_CUTOFF_DATE = datetime.date(2021, 3, 31)
# Hash products into a fixed number of features so the model size is independent of the menu size.
NUM_FEATURES = 2048


def recommend_products(
    sales: DataFrame,
    menu: DataFrame,
    cutoff_date: datetime.date = TRAINING_CUTOFF_DATE,
    top_n: int = 5,
    num_clusters: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return ranked recommendations for each customer with a menu purchase up to ``cutoff_date``.

    Later sales are excluded from training, so they can serve as a holdout set for evaluation.
    """
    training_sales = sales.filter(
        col("customer_id").isNotNull() & (col("order_date") <= cutoff_date)
    )
    customers = cluster_customers(
        materialize(build_customer_baskets(training_sales, menu), "baskets"),
        num_clusters,
        seed,
    )
    rankings = materialize(
        rank_products_by_cluster(customers, menu, num_clusters), "group-rankings"
    )

    # The slice has enough new products even if all of the customer's past purchases rank highest.
    candidates = F.slice("ranking", 1, size("basket") + top_n)
    top_products = F.slice(array_except(candidates, "basket"), 1, top_n)
    return (
        lookup_join(customers, rankings, ["taste_group"])
        .select(
            "customer_id", posexplode(top_products).alias("suggestion_no", "product_id")
        )
        .withColumn("suggestion_no", col("suggestion_no") + 1)
    )


def build_customer_baskets(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Collect each customer's menu products into an array, weighted by purchase frequency.

    Each product is repeated ``floor(log2(count)) + 1`` times. Log scaling keeps the array short
    even for high-volume customers.
    """
    repeat_count = floor(log2(count("*"))).cast("int") + 1
    return (
        join_menu(sales, menu)
        .filter("on_menu")
        .groupBy("customer_id", "product_id")
        .agg(array_repeat("product_id", repeat_count).alias("copies"))
        .groupBy("customer_id")
        .agg(flatten(collect_list("copies")).alias("basket"))
    )


def cluster_customers(customers: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each customer a ``taste_group`` using k-means on L2-normalized basket vectors."""
    hashing_tf = HashingTF(
        inputCol="basket", outputCol="counts", numFeatures=NUM_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    features_df = normalizer.transform(hashing_tf.transform(customers)).drop("counts")
    return assign_clusters(
        features_df, "customer_id", num_clusters, "taste_group", seed
    )


def rank_products_by_cluster(
    customers: DataFrame, menu: DataFrame, num_clusters: int
) -> DataFrame:
    """Return a ``ranking`` of the full menu per cluster, by cluster buyers, then total buyers."""
    purchased_products = customers.select(
        "taste_group",
        explode(array_distinct("basket")).alias("product_id"),
        lit(1).alias("buyers"),
    )
    zero_counts = menu.select(
        explode(lit(list(range(num_clusters)))), "product_id", lit(0)
    )
    sort_key = struct(-col("buyers"), -col("all_buyers"), "product_id")
    return (
        purchased_products.union(zero_counts)
        .groupBy("taste_group", "product_id")
        .agg(F.sum("buyers").alias("buyers"))
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("product_id"))
        )
        .groupBy("taste_group")
        .agg(sort_array(collect_list(sort_key))["product_id"].alias("ranking"))
    )
