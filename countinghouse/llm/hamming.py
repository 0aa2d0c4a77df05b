"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, row_number, sequence

from countinghouse.llm.arrays import (
    split_by_size,
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    runs,
)
from countinghouse.llm.tasks import map_column
from countinghouse.session import run_concurrently
from countinghouse.sources.scratch import materialize

# Approximate number of codes indexed and queries searched per task.
SHARD_CODES, BLOCK_QUERIES = 250_000, 50_000
# Batch sizes for expanding the search radius (queries) and for verification (candidates).
QUERY_BATCH, CANDIDATE_BLOCK = 64, 1 << 18

_SEGMENT_VALUES = np.arange(1 << 16, dtype=np.uint16)
_NOT_FOUND = np.iinfo(np.int64).max


def binarise_embeddings(vectors: DataFrame) -> DataFrame:
    """Return each ``vec_id`` with a binary ``code``: one bit per ``embedding`` value, 1 if positive.

    Null and NaN values map to 0. A null or empty embedding produces a null code.
    """

    def encode(embeddings: pa.Array) -> list[pa.Array]:
        lengths = get_lengths(embeddings)
        offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], lengths)] = (
            embeddings.flatten().fill_null(0).to_numpy() > 0
        )
        return [pc.if_else(lengths > 0, pack_rows(np.packbits(bits), offsets), None)]

    return map_column(vectors, "embedding", encode, "code binary", ["vec_id"])


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    shard_codes: int = SHARD_CODES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the ``k`` nearest codes to each query by Hamming distance.

    Both inputs have a ``vec_id`` and a binary ``code``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``distance``, with ties broken by the smaller id. A query that is also in
    ``codes`` matches itself. Every query block is searched against every code shard and the
    per-shard results are merged, so the result is exact.

    Rows with a null id or code are dropped, and ids are deduplicated by keeping the smallest code.
    Shorter codes are zero-padded. If there are fewer than ``k`` codes, each query returns all of
    them; if there are none, the result is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be 1 or more, not {k}")
    spark = codes.sparkSession
    (queries, query_count), (codes, code_count) = run_concurrently(
        spark, [lambda: _deduplicate_by_id(queries), lambda: _deduplicate_by_id(codes)]
    )
    shard_count = code_count // shard_codes + 1
    min_blocks_for_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / shard_count
    )
    block_count = max(query_count // block_queries + 1, min_blocks_for_parallelism)

    def assign_bucket(bucket_count: int) -> Column:
        return pmod(F.hash("vec_id"), lit(bucket_count))

    def explode_buckets(bucket_count: int) -> Column:
        return explode(sequence(lit(0), lit(bucket_count - 1)))

    def search(query_block: pa.Table, code_shard: pa.Table) -> pa.Table:
        return _search_tile(query_block, code_shard, k)

    tiled_queries = queries.withColumns(
        {"shard": explode_buckets(shard_count), "block": assign_bucket(block_count)}
    )
    tiled_codes = codes.withColumns(
        {"shard": assign_bucket(shard_count), "block": explode_buckets(block_count)}
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        tiled_queries.groupBy("shard", "block")
        .cogroup(tiled_codes.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, distance int")
        .select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(col("rank") <= k)
    )


class MultiIndex:
    """Index of codes split into m 16-bit segments, with one value-to-rows table per segment.

    Step s of a search probes table ``s mod m`` at radius ``s div m``. A code not found by step s
    differs by more bits than each table's radius, and therefore by more than s bits in total. A
    query can stop once its k-th best distance is at most s, without missing any ties.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self.sizes = [np.bincount(segment, minlength=1 << 16) for segment in codes.T]
        self.starts = [lengths_to_offsets(sizes) for sizes in self.sizes]
        popcounts = np.bitwise_count(_SEGMENT_VALUES)
        self.flips = [_SEGMENT_VALUES[popcounts == radius] for radius in range(17)]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's ``k`` nearest codes.

        ``k`` must not exceed the number of indexed codes.
        """
        top_k = np.full((len(queries), k), _NOT_FOUND)
        pending, step = np.arange(len(queries)), 0
        while len(pending):
            radius, table = divmod(step, len(self.rows))
            probes = (queries[pending, table, None] ^ self.flips[radius]).ravel()
            hits = np.flatnonzero(self.sizes[table][probes])
            query_indices = pending[hits // len(self.flips[radius])]
            probes = probes[hits]
            starts = self.starts[table][probes]
            sizes = self.sizes[table][probes]
            for batch in split_by_size(sizes, CANDIDATE_BLOCK):
                rows = self.rows[table][concat_ranges(starts[batch], sizes[batch])]
                self._verify(
                    top_k,
                    queries,
                    np.repeat(query_indices[batch], sizes[batch]),
                    rows,
                    step,
                )
            pending = pending[top_k[pending, -1] >> 32 > step]
            step = step + 1
        return top_k & 0xFFFFFFFF, top_k >> 32

    def _verify(
        self,
        top_k: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        rows: np.ndarray,
        step: int,
    ) -> None:
        """Compute full distances and merge the candidates first seen at this step into ``top_k``."""
        table_count, k = len(self.rows), top_k.shape[1]
        segment_distances = np.bitwise_count(
            self.codes.take(rows, axis=0) ^ queries.take(query_indices, axis=0)
        )
        keys = sum(segment_distances.T, np.zeros(len(rows), np.int64)) << 32 | rows
        closer = np.flatnonzero(keys < top_k[query_indices, -1])
        first_seen_steps = (
            segment_distances[closer].astype(np.int64) * table_count
            + np.arange(table_count)
        ).min(axis=1)
        new_candidates = closer[first_seen_steps == step]
        merged_query_indices = np.concatenate(
            [np.repeat(np.arange(len(top_k)), k), query_indices[new_candidates]]
        )
        keys = np.concatenate([top_k.ravel(), keys[new_candidates]])
        order = np.lexsort((keys, merged_query_indices))
        top_k[:] = keys[order][
            runs(merged_query_indices[order])[1][:-1, None] + np.arange(k)
        ]


def _deduplicate_by_id(df: DataFrame) -> tuple[DataFrame, int]:
    non_null = df.select(col("vec_id").cast("long"), "code").dropna()
    deduplicated = materialize(
        non_null.groupBy("vec_id").agg(F.min("code").alias("code")), "codes"
    )
    return deduplicated, deduplicated.count()


def _search_tile(query_block: pa.Table, code_shard: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(query_block) and len(code_shard):
        code_shard = _limit_rows_per_code(
            code_shard.sort_by("vec_id").combine_chunks(), k
        )
        max_length = max(
            pc.max(pc.binary_length(table["code"])).as_py()
            for table in (query_block, code_shard)
        )
        queries, codes = (
            _split_into_segments(table["code"], max(max_length, 1))
            for table in (query_block, code_shard)
        )
        query_ids = query_block["vec_id"].to_numpy()
        ids = code_shard["vec_id"].to_numpy()
        index, k = MultiIndex(codes), min(k, len(codes))
        for start in range(0, len(queries), QUERY_BATCH):
            batch = slice(start, start + QUERY_BATCH)
            rows, distances = index.nearest(queries[batch], k)
            results.append(
                [np.repeat(query_ids[batch], k), ids[rows.ravel()], distances.ravel()]
            )
    query_ids, ids, distances = np.hstack(results)
    return pa.table(
        {"query_id": query_ids, "vec_id": ids, "distance": distances.astype(np.int32)}
    )


def _limit_rows_per_code(code_shard: pa.Table, k: int) -> pa.Table:
    """Keep the first ``k`` rows per distinct code, since later ones cannot be in a query's top k."""
    code_indices = code_shard["code"].chunk(0).dictionary_encode().indices.to_numpy()
    order = np.argsort(code_indices, kind="stable")
    _, offsets = runs(code_indices[order])
    return code_shard.take(
        np.sort(order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))])
    )


def _split_into_segments(codes: pa.ChunkedArray, max_length: int) -> np.ndarray:
    width, (data, offsets) = max_length + max_length % 2, flatten_bytes(codes)
    padded = np.zeros(len(codes) * width, np.uint8)
    padded[concat_ranges(np.arange(len(codes)) * width, np.diff(offsets))] = data
    return padded.view(np.uint16).reshape(len(codes), -1)
