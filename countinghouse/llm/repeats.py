"""Remove passages that also occur in an earlier document, using a depth-limited suffix sort.

Shuffling every window would move fifty times the corpus. Instead, documents are hash-partitioned
once into shards of a few megabytes, and only candidate duplicates are shuffled:

1. Each shard counts the anchors (minimizers) of its windows. Equal windows have equal anchors.
2. Each anchor bucket reports back to the shards which anchors recur and which are hot keys.
3. The shards send the text pieces with recurring anchors to those buckets. To avoid skew, windows
   with a hot anchor are bucketed by their own hash. Pieces are deduplicated before the shuffle.
4. Each bucket radix-sorts its suffixes up to the window length. Groups that remain tied are the
   duplicate windows, and the spans of all but the earliest are sent back to their shards.

Hashes are used only for partitioning, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    when,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from countinghouse.llm.arrays import (
    to_list_array,
    split_by_size,
    flatten_bytes,
    hash_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_rows,
    concat_ranges,
    find_row_indices,
    runs,
    is_run_start,
    unpack_rows,
)
from countinghouse.llm.suffixes import split_by_minimizer, flag_duplicate_windows
from countinghouse.llm.tasks import column
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.skew import Transform, find_hot_keys
from countinghouse.session import get_shuffle_partitions
from countinghouse.sources.scratch import materialize

WINDOW_BYTES = 50
# Approximate bounds on text per shard. Small inputs use smaller shards, four per shuffle partition.
SHARD_BYTES, MIN_SHARD_BYTES = 8 << 20, 256 << 10
# An anchor is hot once its piece count reaches both this minimum and this share of the number of
# distinct anchors in its bucket.
MIN_HOT_PIECES, HOT_SHARE = 256, 1 / 16

# Location of a text piece: its document and its byte range within the shard.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("shard", "<i4"), ("start", "<u4"), ("size", "<i4")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_MAX_DOC_ID = np.iinfo(np.int64).max
_REPORT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def find_repeated_spans(
    docs: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the UTF-8 byte spans of each row's ``text`` that also occur in an earlier document.

    A byte is repeated if it lies in a substring of ``length`` bytes that also occurs in a document
    with a smaller ``doc_id``. The result has ``doc_id``, ``n_bytes``, the maximal repeated ``spans``
    as ``start`` and exclusive ``end``, and the ``kept`` bytes, which may end mid-character.

    Null text is treated as empty, and text shorter than ``length`` is kept whole. Rows with the same
    id do not count as earlier than each other, and null ids sort last. Other columns are ignored.
    """

    def build_report(df: DataFrame) -> DataFrame:
        cogrouped, _ = _shards_with_spans(df, length, shard_bytes)
        fields = (
            df.drop("text").schema.fields + StructType.fromDDL(_REPORT_SCHEMA).fields
        )
        return cogrouped.applyInArrow(_build_shard_report, StructType(fields))

    return _apply_with_row_deduplication(
        docs.select(col("doc_id").cast("long"), "text"), build_report
    )


def remove_repeated_spans(
    docs: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving other columns.

    A character is removed if any of its bytes is, so the text stays valid UTF-8. Rows that lose all
    their text are dropped, while rows whose text was already null or empty are kept unchanged.
    """
    aliases = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    aliases |= {
        name: name.lower() for name in aliases if name.lower() in ("doc_id", "text")
    }
    renamed_df = docs.select(
        *(column(name).alias(alias) for name, alias in aliases.items())
    )

    def remove_spans(df: DataFrame) -> DataFrame:
        cogrouped, sharded_df = _shards_with_spans(df, length, shard_bytes)
        return cogrouped.applyInArrow(_remove_shard_repeats, sharded_df.schema).drop(
            "shard"
        )

    return _apply_with_row_deduplication(renamed_df, remove_spans).toDF(*aliases)


def _apply_with_row_deduplication(docs: DataFrame, transform: Transform) -> DataFrame:
    """Apply a transform that replaces ``text`` with its results and passes other columns through.

    Rows with the same id and text hash to the same shard, so many duplicates would skew one task.
    Rows with a hot id are deduplicated first, and the results are joined back to all of them.
    """
    is_hot = find_hot_keys(docs, ["doc_id"])
    if is_hot is None:
        return transform(docs)
    keyed_df = docs.withColumn(
        "key", when(is_hot, concat_ws(":", "doc_id", sha2("text", 256)))
    )
    cold_df = keyed_df.where(~is_hot)
    hot_df = keyed_df.where(is_hot)
    result_df = materialize(
        transform(cold_df.unionByName(hot_df.dropDuplicates(["key"]))), "repeats"
    )
    hot_result_df = result_df.where(is_hot).drop(*docs.drop("text").columns)
    restored_df = lookup_join(hot_df.drop("text"), hot_result_df, ["key"])
    return result_df.where(~is_hot).unionByName(restored_df).drop("key")


def _shards_with_spans(
    docs: DataFrame, length: int, shard_bytes: int
) -> tuple[PandasCogroupedOps, DataFrame]:
    """Return the shards cogrouped with their repeated spans, and ``docs`` with a ``shard`` column."""
    if length < 8:
        raise ValueError(f"length must be 8 bytes or more, not {length}")
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    min_shards = min(
        4 * get_shuffle_partitions(docs.sparkSession), total_bytes // MIN_SHARD_BYTES
    )
    search = _RepeatedSpanSearch(
        length, max(total_bytes // shard_bytes + 1, min_shards)
    )
    sharded_df = docs.withColumn(
        "shard", pmod(F.hash("doc_id", "text"), lit(search.shards))
    )

    def group_by_shard():
        # Each use needs distinct column references, but Spark still shuffles the documents only once.
        return sharded_df.toDF(*sharded_df.columns).groupBy("shard")

    def sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.sort_pieces(batches)

    anchor_counts_df = group_by_shard().applyInArrow(
        lambda shard: search.count_anchors(shard),
        "bucket int, shard int, anchors binary, counts binary",
    )
    anchor_classes_df = anchor_counts_df.groupBy("bucket").applyInArrow(
        lambda bucket: search.judge_anchors(bucket),
        "shard int, recurring binary, hot binary",
    )
    cogrouped = group_by_shard().cogroup(anchor_classes_df.groupBy("shard"))
    pieces_df = cogrouped.applyInArrow(
        lambda shard, anchor_classes: search.send_pieces(shard, anchor_classes),
        "bucket int, places binary, texts binary, known binary",
    )
    spans_df = pieces_df.groupBy("bucket").applyInArrow(
        sort_pieces, "shard int, spans binary"
    )
    return group_by_shard().cogroup(spans_df.groupBy("shard")), sharded_df


@dataclass(frozen=True)
class _Pieces:
    """Text pieces and their locations."""

    places: np.ndarray
    texts: pa.Array

    def take(self, selection: np.ndarray) -> "_Pieces":
        return _Pieces(
            self.places[selection],
            self.texts.take(np.arange(len(self.places))[selection]),
        )

    def without_copies(self) -> tuple["_Pieces", np.ndarray]:
        """Return pieces with no exact match in an earlier document, and the duplicates' locations."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        doc_ids = self.places["doc_id"]
        min_doc_ids = np.full(len(codes), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(doc_ids))
        is_duplicate = doc_ids > min_doc_ids[codes]
        return self.take(~is_duplicate), self.places[is_duplicate]


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """The four search stages for a fixed window length, using as many buckets as shards."""

    length: int
    shards: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        _, _, keys = self._runs(*flatten_bytes(_sort_shard_rows(docs)["text"]))
        keys, key_offsets = runs(np.sort(keys))
        buckets, offsets = runs((keys >> 32).astype(np.int32))
        return pa.table(
            {
                "bucket": buckets,
                "shard": pa.repeat(docs["shard"][0], len(buckets)),
                "anchors": pack_rows(keys.astype(np.uint32), offsets),
                "counts": pack_rows(np.diff(key_offsets).astype(np.uint32), offsets),
            }
        )

    def judge_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        anchors, offsets = unpack_rows(anchor_counts["anchors"], np.uint32)
        codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, unpack_rows(anchor_counts["counts"], np.uint32)[0])
        keys = np.uint64(anchor_counts["bucket"][0].as_py() << 32) | anchors

        def filter_keys(min_count: float) -> pa.Array:
            indices = np.flatnonzero(totals[codes] >= min_count)
            return pack_rows(keys[indices], np.searchsorted(indices, offsets))

        hot_keys = filter_keys(max(MIN_HOT_PIECES, HOT_SHARE * len(totals)))
        return pa.table(
            {
                "shard": anchor_counts["shard"],
                "recurring": filter_keys(2),
                "hot": hot_keys,
            }
        )

    def send_pieces(self, docs: pa.Table, anchor_classes: pa.Table) -> pa.Table:
        docs, shard = _sort_shard_rows(docs), docs["shard"][0].as_py()
        data, offsets = flatten_bytes(docs["text"])
        starts, sizes, keys = self._runs(data, offsets)
        locations = np.zeros(len(starts), _LOCATION_DTYPE)
        locations["shard"], locations["start"], locations["size"] = shard, starts, sizes
        doc_ids = docs["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        locations["doc_id"] = doc_ids[find_row_indices(offsets, starts)]

        def is_in_class(name: str) -> np.ndarray:
            return np.asarray(
                pc.is_in(
                    keys, pa.array(unpack_rows(anchor_classes[name], np.uint64)[0])
                )
            )

        is_hot = is_in_class("hot")
        cold, cold_dups = _extract_pieces(
            data, locations[is_in_class("recurring") & ~is_hot]
        ).without_copies()
        hot, hot_dups = _extract_pieces(data, locations[is_hot]).without_copies()
        windows, window_dups = _extract_pieces(
            data, self._windows(hot.places)
        ).without_copies()
        anchor_buckets = keys[np.searchsorted(starts, cold.places["start"])] >> 32
        buckets = np.concatenate(
            [anchor_buckets, hash_bytes(windows.texts) % self.shards]
        )
        # Spans already known to be duplicates pass through the bucket whose id equals the shard id.
        known = _locations_to_spans(np.concatenate([cold_dups, hot_dups, window_dups]))
        return _serialise_pieces(_concat_pieces([cold, windows]), buckets, shard, known)

    def sort_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Deduplicate batch by batch, so a piece that occurs in every shard needs no extra memory.
        buffered = []
        for batch in batches:
            pieces, duplicates = _concat_pieces(
                [*buffered, _deserialise_pieces(batch)]
            ).without_copies()
            buffered = [pieces]
            yield _group_spans_by_shard(duplicates)
            known = batch.filter(batch["known"].is_valid())
            yield pa.record_batch({"shard": known["bucket"], "spans": known["known"]})
        for pieces in buffered:
            data, offsets = flatten_bytes(pieces.texts)
            windows = self._windows(pieces.places)
            starts = concat_ranges(
                offsets[:-1], pieces.places["size"] - self.length + 1
            )
            is_duplicate = flag_duplicate_windows(
                data, starts, windows["doc_id"], self.length
            )
            yield _group_spans_by_shard(windows[is_duplicate])

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each run's start, size and key. A key packs the bucket and the anchor's low 32 bits."""
        starts, sizes, anchors = split_by_minimizer(data, offsets, self.length)
        return starts, sizes, (anchors >> 32) % self.shards << 32 | anchors & 0xFFFFFFFF

    def _windows(self, places: np.ndarray) -> np.ndarray:
        counts = places["size"] - self.length + 1
        windows = np.repeat(places, counts)
        windows["start"], windows["size"] = (
            concat_ranges(places["start"], counts),
            self.length,
        )
        return windows


def _sort_shard_rows(docs: pa.Table) -> pa.Table:
    """Sort a shard's rows deterministically, so byte offsets do not depend on arrival order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _extract_pieces(data: np.ndarray, places: np.ndarray) -> _Pieces:
    starts, sizes = places["start"], places["size"]
    parts = [
        data[concat_ranges(starts[block], sizes[block])]
        for block in split_by_size(sizes, 1 << 17)
    ]
    return _Pieces(
        places, pack_rows(np.concatenate([data[:0], *parts]), lengths_to_offsets(sizes))
    )


def _concat_pieces(parts: list[_Pieces]) -> _Pieces:
    locations = np.concatenate([part.places for part in parts])
    return _Pieces(locations, pa.concat_arrays([part.texts for part in parts]))


def _serialise_pieces(
    pieces: _Pieces, buckets: np.ndarray, shard: int, known: np.ndarray
) -> pa.Table:
    """Serialise pieces into one compressed row per bucket, plus one row of known duplicate spans."""
    order = np.argsort(buckets, kind="stable")
    pieces, (buckets, offsets) = pieces.take(order), runs(buckets[order])
    data, text_offsets = flatten_bytes(pieces.texts)
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_rows(rows: pa.Array) -> pa.Array:
        return pa.array([*map(compress, rows.to_pylist()), None], pa.binary())

    return pa.table(
        {
            "bucket": pa.array([*buckets.tolist(), shard], pa.int32()),
            "places": compress_rows(pack_rows(pieces.places, offsets)),
            "texts": compress_rows(pack_rows(data, text_offsets[offsets])),
            "known": pa.array([None] * len(buckets) + [known.tobytes()], pa.binary()),
        }
    )


def _deserialise_pieces(batch: pa.RecordBatch) -> _Pieces:
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_column(name: str, dtype) -> np.ndarray:
        rows = batch[name].drop_null().to_pylist()
        return np.frombuffer(b"".join(map(decompress, rows)), dtype)

    locations = decode_column("places", _LOCATION_DTYPE)
    return _Pieces(
        locations,
        pack_rows(
            decode_column("texts", np.uint8), lengths_to_offsets(locations["size"])
        ),
    )


def _locations_to_spans(places: np.ndarray) -> np.ndarray:
    spans = np.zeros(len(places), _SPAN_DTYPE)
    spans["start"], spans["end"] = places["start"], places["start"] + places["size"]
    return spans


def _group_spans_by_shard(places: np.ndarray) -> pa.RecordBatch:
    starts = places["shard"].astype(np.int64) << 32 | places["start"]
    starts, ends = _merge_spans(
        starts, starts + places["size"], np.zeros(len(starts), bool)
    )
    spans = np.zeros(len(starts), _SPAN_DTYPE)
    spans["start"], spans["end"] = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    shards, offsets = runs((starts >> 32).astype(np.int32))
    return pa.record_batch({"shard": shards, "spans": pack_rows(spans, offsets)})


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, is_mid_text: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge overlaps. Adjacent spans merge if the later one has ``is_mid_text`` set."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = starts - is_mid_text[order] >= np.append(-1, max_ends)[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def _merge_spans_within_texts(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    starts = starts.astype(np.int64)
    ends = ends.astype(np.int64)
    return _merge_spans(
        starts, ends, starts > offsets[find_row_indices(offsets, starts)]
    )


def _remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text's bytes with the spans removed. The spans must be sorted and disjoint."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return pack_rows(data[keep_mask], offsets - removed_before)


def _build_shard_report(docs: pa.Table, found: pa.Table) -> pa.Table:
    docs = _sort_shard_rows(docs)
    data, offsets = flatten_bytes(docs["text"])
    spans, _ = unpack_rows(found["spans"], _SPAN_DTYPE)
    starts, ends = _merge_spans_within_texts(spans["start"], spans["end"], offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[lengths_to_row_indices(np.diff(span_offsets))]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            **{
                name: docs[name]
                for name in docs.column_names
                if name not in ("text", "shard")
            },
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": _remove_byte_spans(data, offsets, starts, ends),
        }
    )


def _remove_shard_repeats(docs: pa.Table, found: pa.Table) -> pa.Table:
    docs = _sort_shard_rows(docs)
    data, offsets = flatten_bytes(docs["text"])
    spans, _ = unpack_rows(found["spans"], _SPAN_DTYPE)
    starts, ends = spans["start"], spans["end"]
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    kept_bytes = _remove_byte_spans(
        data, offsets, *_merge_spans_within_texts(starts, ends, offsets)
    )
    texts = pc.if_else(
        docs["text"].is_valid(), kept_bytes.cast(docs["text"].type), docs["text"]
    )
    keep_mask = (pc.binary_length(kept_bytes).to_numpy() > 0) | (np.diff(offsets) == 0)
    return docs.set_column(docs.column_names.index("text"), "text", texts).filter(
        keep_mask
    )
