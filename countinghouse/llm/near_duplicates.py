"""Cluster near-duplicate documents with MinHash LSH, Bayesian pruning and exact verification.

No step materializes all pairs in a cluster. Documents with identical shingle sets are deduplicated
first. Each member of an LSH bucket is then compared with the bucket's leader (its smallest id),
which connects most of a cluster in linear time. Only members still in different components are
compared pairwise, in bounded-size tiles that emit only edges, so no pair that could merge two
clusters is skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from countinghouse.llm.arrays import (
    split_by_size,
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from countinghouse.llm.components import compute_local_components, connected_components
from countinghouse.llm.minhash import MinHash, SequentialPairTest
from countinghouse.llm.tasks import map_column, slice_batches
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize

# Target number of documents per block. A tile compares two blocks of the same bucket.
DOCS_PER_BLOCK = 500
# When sizing blocks, a long document counts as one document per this many shingles.
SHINGLES_PER_DOC = 2000
# Number of pairs a task tests per batch.
PAIR_BATCH_SIZE = 50_000

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
_PAIR_SCHEMA = "doc_id long, other_id long"
_TILE_KEY_COLUMNS = ["bucket", "first", "second"]


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = DOCS_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Similar documents are
    connected by edges. ``component_id`` is the smallest id in the connected component, and that
    document is marked as kept.

    Texts that are null or have no words get no shingles and no edges. Texts are never truncated.
    Rows that share an id are treated as one document with the edges of all their texts. Rows with
    a null id are dropped, and other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sketches = map_column(docs, "text", minhash.sketch, _SKETCH_SCHEMA, ["doc_id"])
    sketches = materialize(sketches, "sketches")
    shingle_sets = materialize(_deduplicate_shingle_sets(sketches), "sets")
    members = materialize(_assign_lsh_buckets(shingle_sets, minhash), "members")
    candidates = materialize(
        _build_candidates(shingle_sets, members, docs), "candidates"
    )

    leader_pairs = members.select("doc_id", col("leader").alias("other_id"))
    leader_pairs = leader_pairs.filter(col("doc_id") != col("other_id")).distinct()
    likely_pairs = materialize(
        _prune_pairs(materialize(leader_pairs, "pairs"), candidates, minhash), "pairs"
    )
    roots = connected_components(
        materialize(_verify_pairs(likely_pairs, candidates, minhash), "links")
    )

    tile_members = _prune_tiles(
        _build_unresolved_tiles(members, roots, candidates, block_docs), minhash
    )
    tile_edges = materialize(
        _verify_tiles(tile_members, candidates, minhash), "bridges"
    )
    if not tile_edges.isEmpty():
        roots = connected_components(roots.union(tile_edges))

    canonical_ids = shingle_sets.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("node")
    )
    rows = lookup_join(sketches.drop("signature"), canonical_ids, ["digest"], "left")
    rows = rows.withColumn("node", coalesce("node", "doc_id"))
    rows = lookup_join(rows, roots, ["node"], "left")
    component_id = coalesce("root", "node")
    is_kept = component_id == col("doc_id")
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, with all columns unchanged.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows with no
    words or a null id belong to no cluster and are retained.
    """
    duplicate_ids = (
        find_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = duplicate_ids.filter(~col("kept") | (col("count") > 1)).select(
        "doc_id", "kept"
    )
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    duplicate_ids = materialize(duplicate_ids, "spare")
    unique_rows = lookup_join(wrapped, duplicate_ids, ["doc_id"], "left_anti")
    if (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        return unique_rows.select("row.*")
    deduplicated = lookup_join(wrapped, repeated_ids, ["doc_id"], "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(min_by("row", xxhash64("row.text")).alias("row"))
    return unique_rows.unionByName(deduplicated).select("row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest document id."""
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _assign_lsh_buckets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its ``band`` and ``leader``."""
    band_bytes = 2 * minhash.band_rows
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    banded = shingle_sets.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    banded = banded.select(
        "doc_id", "band", xxhash64("band", band_values).alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return lookup_join(banded, materialize(shared_buckets, "buckets"), ["bucket"])


def _build_candidates(
    shingle_sets: DataFrame, members: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the shingle count, signature and text of every document that shares a bucket."""
    candidate_ids = members.select("doc_id").distinct()
    texts = lookup_join(docs, candidate_ids, ["doc_id"], "left_semi").distinct()
    return shingle_sets.select("doc_id", "n_shingles", "signature").join(
        texts, "doc_id"
    )


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Join both documents' ``columns`` onto each pair, prefixing the second's with ``other_``."""
    left = candidates.select("doc_id", *columns)
    right = left.toDF("other_id", *(f"other_{name}" for name in columns))
    return lookup_join(pairs, right, ["other_id"]).join(left, "doc_id")


def _prune_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs that pass the sequential test."""
    min_matches = minhash.fewest_matches()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.concat_arrays([batch["n_shingles"], batch["other_n_shingles"]])
            signatures = pa.concat_arrays(
                [batch["signature"], batch["other_signature"]]
            )
            left, right = np.arange(len(sizes)).reshape(2, -1)
            passing_indices = SequentialPairTest(
                minhash, min_matches, sizes, signatures
            ).survivors(left, right)
            yield batch.select(["doc_id", "other_id"]).take(passing_indices)

    return _join_pair_columns(pairs, candidates, "n_shingles", "signature").mapInArrow(
        prune, _PAIR_SCHEMA
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            is_similar = minhash.are_similar(batch["text"], batch["other_text"])
            yield batch.select(["doc_id", "other_id"]).filter(is_similar)

    texts = _join_pair_columns(pairs, candidates, "text").select(
        "text", "other_text", "doc_id", "other_id"
    )
    return texts.mapInArrow(verify, _PAIR_SCHEMA)


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, candidates: DataFrame, block_docs: int
) -> DataFrame:
    """Build tiles of at most two blocks that cover every cross-component pair in each bucket.

    A bucket's largest component is assigned to the last blocks, which need not be compared with
    each other. Leaders are excluded because they have already been compared with every member.
    """
    doc_components = candidates.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("root", "doc_id").alias("root"),
        ceil(col("n_shingles") / SHINGLES_PER_DOC).alias("weight"),
    )
    non_leaders = members.filter((col("size") > 2) & (col("doc_id") != col("leader")))
    non_leaders = materialize(
        non_leaders.drop("size", "leader").join(doc_components, "doc_id"), "followers"
    )
    block_layouts = (
        non_leaders.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "root")).root.alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / block_docs).alias("outer"),
            ceil(F.max("weight") / block_docs).alias("inner"),
        )
        .filter(col("outer") > 0)
    )
    n_outer = col("outer")
    n_inner = col("inner")
    doc_hash = xxhash64("doc_id")
    in_largest = col("root") == col("largest")
    block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    member = struct("block", "doc_id", "root", "n_shingles", "signature")
    return (
        lookup_join(non_leaders, materialize(block_layouts, "layouts"), ["bucket"])
        .join(candidates.drop("text"), "doc_id")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .groupBy(
            "bucket",
            "band",
            least("block", "partner").alias("first"),
            greatest("block", "partner").alias("second"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
    )


def _prune_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the tile members that pass the sequential test with a member of another component.

    A pair counts only in its first matching band, so that its texts are shuffled only once.
    """
    min_matches = minhash.fewest_matches()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ids, roots, sizes, signatures = batch["members"].flatten().flatten()
            pair_test = SequentialPairTest(minhash, min_matches, sizes, signatures)
            tile_indices = lengths_to_row_indices(get_lengths(batch["members"]))
            keep_mask = np.zeros(len(ids), bool)
            roots = roots.to_numpy()
            bands = batch["band"].to_numpy()[tile_indices]
            for pairs in _generate_tile_pairs(batch):
                pairs = pairs[
                    :, (roots[pairs[0]] != roots[pairs[1]]) & ~keep_mask[pairs].all(0)
                ]
                pairs = pairs[:, pair_test.survivors(*pairs)]
                keep_mask[
                    pairs[:, pair_test.first_shared_band(*pairs) == bands[pairs[0]]]
                ] = True
            yield batch.select(_TILE_KEY_COLUMNS).take(tile_indices).append_column(
                "doc_id", ids
            ).filter(keep_mask)

    return tiles.mapInArrow(prune, "bucket long, first long, second long, doc_id long")


def _verify_tiles(
    tile_members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (node, root) edges connecting each tile's members by exact Jaccard similarity."""

    def verify(tile: pa.Table) -> pa.Table:
        edges = tile["doc_id"].to_numpy()[
            minhash.similar_pairs(tile["text"].combine_chunks())
        ]
        return pa.Table.from_batches([compute_local_components(edges)])

    texts = tile_members.join(candidates.select("doc_id", "text"), "doc_id")
    return texts.groupBy(_TILE_KEY_COLUMNS).applyInArrow(verify, "node long, root long")


def _generate_tile_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield batches of member index pairs across a tile's two blocks, or within its only block."""
    member_counts = get_lengths(tiles["members"])
    offsets = lengths_to_offsets(member_counts)
    tile_indices = lengths_to_row_indices(member_counts)
    first_block, second_block = (
        tiles[name].to_numpy()[tile_indices] for name in ("first", "second")
    )
    in_first = tiles["members"].flatten().field("block").to_numpy() == first_block
    member_indices = np.arange(len(tile_indices))
    ends = offsets[tile_indices + 1]
    second_starts = offsets[:-1] + np.bincount(
        tile_indices[in_first], minlength=len(member_counts)
    )
    starts = np.select(
        [first_block == second_block, in_first],
        [member_indices + 1, second_starts[tile_indices]],
        ends,
    )
    pair_counts = ends - starts
    for chunk in split_by_size(pair_counts, PAIR_BATCH_SIZE):
        left = np.repeat(member_indices[chunk], pair_counts[chunk])
        yield np.array([left, concat_ranges(starts[chunk], pair_counts[chunk])])
