"""Customer segmentation by account usage."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from countinghouse.bank.transactions import TXN_TYPES, is_txn_type
from countinghouse.operators.clustering import assign_clusters
from countinghouse.sources.scratch import materialize

FEATURE_COLUMNS = ("deposit_count", "purchase_count", "withdrawal_count", "mean_amount")


def build_usage_features(ledger: DataFrame) -> DataFrame:
    """Compute each customer's transaction count per type and overall mean absolute amount."""
    return ledger.groupBy("customer_id").agg(
        *(
            count_if(is_txn_type(txn_type)).alias(f"{txn_type}_count")
            for txn_type in TXN_TYPES
        ),
        coalesce(avg(F.abs("txn_amount")), lit(0.0)).alias("mean_amount"),
    )


def customer_segments(
    ledger: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the output of :func:`build_usage_features` with each customer's k-means ``segment``.

    Counts and amounts span many orders of magnitude, so features are log-transformed and
    standardised. The ledger is scanned once; the model is fitted on materialized per-customer rows.
    """
    usage = materialize(build_usage_features(ledger), "account-usage")
    features = usage.withColumn(
        "features", array_to_vector(array(*_standardised_log_features(usage)))
    )
    return assign_clusters(features, "customer_id", num_segments, "segment", seed)


def _standardised_log_features(usage: DataFrame) -> list[Column]:
    """Return log features scaled to zero mean and unit variance. Constant features become 0."""
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = usage.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
