"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize

_EDGE_SCHEMA = "node long, root long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``input_edges`` has two non-null id columns. Each task contracts its edges into stars centred on
    their smallest ids. Each iteration then replaces roots with their own roots (pointer jumping)
    and repartitions the edges by node, until convergence. A node has at most one edge per task, and
    edges are never partitioned by the centre of their star, so a huge component causes no skew.
    """
    edges = materialize(input_edges.mapInArrow(_contract_edges, _EDGE_SCHEMA), "stars")
    while not (
        unconverged := materialize(_find_unconverged_nodes(edges), "unsettled")
    ).isEmpty():
        relabelled = lookup_join(edges, unconverged, ["root"], "left")
        relabelled = relabelled.select(
            "node", coalesce("smallest", "root").alias("root")
        )
        edges = materialize(
            relabelled.repartition("node").mapInArrow(_contract_edges, _EDGE_SCHEMA),
            "stars",
        )
    return edges


def compute_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Compute :func:`connected_components` in memory for one task's edges, a 2 x n array of ids."""
    ids, node_indices = np.unique(edges, return_inverse=True)
    (left, right), roots = node_indices.reshape(2, -1), np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    is_non_root = ids[roots] != ids
    return pa.record_batch({"node": ids[is_non_root], "root": ids[roots[is_non_root]]})


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find ids that have multiple roots, or are both root and child, with their ``smallest`` root."""
    as_node = struct(col("node").alias("root"), col("root").alias("above"))
    as_root = struct("root", lit(None).cast("long").alias("above"))
    return (
        edges.select(inline(array(as_node, as_root)))
        .groupBy("root")
        .agg(F.min("above").alias("smallest"), count("*").alias("mentions"))
        .filter(col("smallest").isNotNull() & (col("mentions") > 1))
        .drop("mentions")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [[column.to_numpy() for column in batch.columns] for batch in batches]:
        yield compute_local_components(np.hstack(edges, dtype=np.int64))
