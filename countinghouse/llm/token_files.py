"""Store a tokenised corpus as Parquet, in a layout that supports partial reads.

``tokens/`` has one row per document, sorted by id, with its token ids as a list column and its
offset within the shard. ``shards/`` stores each shard's start in the global token sequence. This
gives global offsets without tokenising twice, and offset filters are pushed down to Parquet row
groups and page indexes.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from countinghouse.llm.arrays import (
    to_list_array,
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    pack_rows,
)
from countinghouse.llm.chunks import TOKEN_LIST_TYPE, CachingChunkEncoder, is_word_start
from countinghouse.llm.tasks import broadcast_model, slice_batches
from countinghouse.sources.filesystem import escape_glob, find
from countinghouse.sources.versions import SUCCESS_MARKER_OPTION

# Bytes of text encoded per batch, and the number of uncached words joined into one tokenizer input.
SLICE_BYTES, WORDS_PER_CALL = 5 << 20, 32

_DOCUMENT_SCHEMA = "doc_id long, offset long, end_offset long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_docs long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet writer settings for token files.

    ``dictionary`` encoding bit-packs each id to the width needed for its row group's distinct ids.
    ``delta`` encoding needs no dictionary page, so each page can be decoded independently.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the layout as options for Spark's Parquet writer, which always writes page indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integer columns when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check page sizes more often than every 100 rows.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


class TokenFiles:
    """Reader for a folder written by :func:`write_token_files`."""

    def __init__(self, spark: SparkSession, folder: str):
        if not find(spark, str(folder), "shards/_SUCCESS"):
            raise LookupError(f"{folder} holds no complete set of token files")
        self._tokens = _read(
            spark, f"{folder}/tokens", f"{_DOCUMENT_SCHEMA}, shard int"
        )
        self._shards = _read(spark, f"{folder}/shards", _SHARD_SCHEMA)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        Filter on ``doc_id`` to skip pages, or omit ``ids`` to avoid reading any tokens.
        """
        return self._placed(self._tokens)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the token range ``[start, stop)``, trimmed to it."""
        shard_start = col("shard_start")
        overlapping_df = self._shards.filter(
            (shard_start < stop) & (shard_start + col("shard_tokens") > start)
        )
        min_shard, min_shard_start, max_shard, max_shard_start = overlapping_df.agg(
            F.min("shard"), F.min(shard_start), F.max("shard"), F.max(shard_start)
        ).first()
        in_range = lit(False)
        if min_shard is not None and start < stop:
            shard, offset = col("shard"), col("offset")
            ends_after_start = (shard > min_shard) | (
                col("end_offset") > start - min_shard_start
            )
            starts_before_stop = (shard < max_shard) | (offset < stop - max_shard_start)
            in_range = (
                shard.between(min_shard, max_shard)
                & ends_after_start
                & starts_before_stop
            )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        trimmed_cols = {"start": slice_start, "n_tokens": length, "ids": ids}
        return self._placed(self._tokens.filter(in_range)).withColumns(trimmed_cols)

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        # Safe to broadcast: there is at most one shard per shuffle partition of the write job.
        return tokens_df.join(broadcast(self._shards), "shard").select(
            "doc_id",
            (col("shard_start") + col("offset")).alias("start"),
            (col("end_offset") - col("offset")).alias("n_tokens"),
            "ids",
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str | Path,
    folder: str,
    end_id: int,
    layout: ParquetLayout = ParquetLayout(),
) -> TokenFiles:
    """Tokenise each ``text`` in full with a ``tokenizers`` file and write the ids to a new folder.

    ``end_id`` is appended to every document, so null or empty text yields only that id. No other
    special tokens are added, and special-token strings in the text are encoded as ordinary text.
    Documents are sorted by ``doc_id``, nulls first, and then by text. Duplicate rows are all
    written, other columns are ignored, and empty input produces an empty dataset. The folder can be
    opened only after the write completes.
    """
    spark = docs.sparkSession
    options = layout.options()
    encoder = broadcast_model(
        spark, _LazyEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, SLICE_BYTES):
            ids = encoder.value.encode(batch["text"])
            lengths = get_lengths(ids)
            terminated_ids = np.insert(
                ids.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            offsets = lengths_to_offsets(lengths + 1)
            offset_cols = {
                "offset": tokens_written + offsets[:-1],
                "end_offset": tokens_written + offsets[1:],
            }
            ids = to_list_array(terminated_ids, offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **offset_cols, "ids": ids}
            )
            tokens_written += offsets[-1]

    (
        docs.select("text", col("doc_id").cast("long"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_batches, _DOCUMENT_SCHEMA)
        .withColumn("shard", spark_partition_id())
        .write.options(**options)
        .parquet(f"{folder}/tokens")
    )
    tokens_df = _read(spark, f"{folder}/tokens", "shard int, end_offset long")
    size_aggs = [
        count("*").alias("shard_docs"),
        F.max("end_offset").alias("shard_tokens"),
    ]
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards_df = (
        tokens_df.groupBy("shard")
        .agg(*size_aggs)
        .withColumn("shard_start", shard_start)
    )
    shards_df.write.option(SUCCESS_MARKER_OPTION, True).parquet(f"{folder}/shards")
    return TokenFiles(spark, folder)


class _LazyEncoder:
    """A tokenizer that each worker builds from its JSON definition on first use."""

    def __init__(self, definition: str):
        self.definition, self.tokenizer = definition, None
        self.encode = self._encode_each
        config = json.loads(definition)
        if _is_plain_byte_level(config):
            self.encode = CachingChunkEncoder(self._encode_chunks).encode
            vocab = config["model"]["vocab"]
            self.token_bytes = np.bincount(
                list(vocab.values()), list(map(len, vocab))
            ).astype(int)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode words together to amortise call overhead, then split the ids by byte length."""
        data, offsets = flatten_bytes(chunks)
        joins_previous = is_word_start(data)[offsets] & (np.diff(offsets, append=0) > 1)
        joins_previous[::WORDS_PER_CALL] = False
        ids = self._encode_each(
            pack_rows(data, offsets[~joins_previous]).cast(pa.string())
        ).flatten()
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if self.tokenizer is None:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_LIST_TYPE)


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, for which :class:`CachingChunkEncoder` is exact."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(folder))
