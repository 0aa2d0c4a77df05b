"""Cluster rows by similarity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

POINTS_PER_TASK = 50_000
MAX_TASKS = 20_000


def assign_clusters(
    points: DataFrame,
    key: str,
    num_clusters: int,
    output_col: str,
    seed: int,
    max_iter: int = 10,
) -> DataFrame:
    """Replace the ``features`` vector column with a zero-based k-means cluster id.

    K-means initialization samples each partition, so the points are first repartitioned and sorted
    by their unique ``key``. The result then depends only on the points and the seed, not on file
    layout or configuration. With fewer distinct points than clusters, some ids are unused.
    """
    num_partitions = min(math.ceil(points.count() / POINTS_PER_TASK), MAX_TASKS)
    if not num_partitions:
        return points.withColumn(output_col, lit(0)).drop("features")
    partitioned = points.repartition(num_partitions, key).sortWithinPartitions(key)
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iter,
        solver="row",
        predictionCol=output_col,
    )
    return k_means.fit(partitioned).transform(points).drop("features")
