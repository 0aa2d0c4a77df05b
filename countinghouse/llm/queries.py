"""Entry points that run each corpus operator on a data directory with production settings."""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, expr, length, lit, sha2, size

from countinghouse.llm import toxicity
from countinghouse.llm.bpe import BytePairCodec, encode_and_decode
from countinghouse.llm.contamination import find_contamination
from countinghouse.llm.hamming import find_nearest_codes, binarise_embeddings
from countinghouse.llm.language import fit_language_filter, identify_languages
from countinghouse.llm.licences import scan_licences
from countinghouse.llm.main_text import extract_main_text
from countinghouse.llm.near_duplicates import find_near_duplicates
from countinghouse.llm.repeats import find_repeated_spans
from countinghouse.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read_repartitioned,
)
from countinghouse.llm.tasks import map_column
from countinghouse.llm.token_files import write_token_files
from countinghouse.sources.inputs import read_table
from countinghouse.sources.scratch import resolve_output_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences detected in each document and the score of the best match."""
    return scan_licences(read_repartitioned(spark, sf_dir, DOCUMENTS))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the labels and holding out the rest."""
    held_out = _fold(4) == 2
    docs = read_repartitioned(spark, sf_dir, DOCUMENTS)
    labels = read_table(spark, sf_dir, LABELS)
    model = toxicity.fit_toxicity_model(
        toxicity.select_labelled_examples(docs, labels.filter(~held_out))
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    held_out = _fold(3) == 1
    docs = read_repartitioned(spark, sf_dir, DOCUMENTS)
    predictions = identify_languages(docs, fit_language_filter(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents, and hash the remainder."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeated_spans(read_table(spark, sf_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_repartitioned(spark, sf_dir, DOCUMENTS))


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return encode_and_decode(
        read_repartitioned(spark, sf_dir, DOCUMENTS), codec
    ).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_tokens(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    token_dir = resolve_output_dir(spark, output_dir, "tokens")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files = write_token_files(docs, tokenizer_path, token_dir, end_id=0)

    def compute_checksums(token_lists: pa.ListArray) -> list[list[int]]:
        return [
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists]
        ]

    passthrough_cols = ["doc_id", "start", "n_tokens"]
    return map_column(
        token_files.documents(),
        "ids",
        compute_checksums,
        "ids_crc32 long",
        passthrough_cols,
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_repartitioned(spark, sf_dir, PAGES))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their spans."""
    docs = read_repartitioned(spark, sf_dir, DOCUMENTS)
    return find_contamination(docs, read_table(spark, sf_dir, BENCHMARK))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 20th embedding by sign-bit Hamming distance."""
    codes = binarise_embeddings(read_table(spark, sf_dir, EMBEDDINGS))
    return find_nearest_codes(codes.filter(col("vec_id") % 20 == 0), codes)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
