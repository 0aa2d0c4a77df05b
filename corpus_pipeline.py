"""Five-stage pipeline from raw documents to training tokens. Each stage persists its output.

Every stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, including extra ones. Null and empty texts pass through and yield no
tokens, long texts are never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from countinghouse.llm.bpe import BytePairCodec, encode_texts
from countinghouse.llm.contamination import drop_contaminated
from countinghouse.llm.near_duplicates import drop_near_duplicates
from countinghouse.llm.queries import RANK_FILE, get_tokenizer_path
from countinghouse.llm.repeats import remove_repeated_spans
from countinghouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_repartitioned
from countinghouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    select_labelled_examples,
)
from countinghouse.sources.inputs import read_table
from countinghouse.sources.store import open_store


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop flagged rows. No-op without labels."""
    corpus = read_repartitioned(spark, sf_dir, DOCUMENTS)
    labels = read_table(spark, sf_dir, LABELS)
    return drop_toxic(
        docs, fit_toxicity_model(select_labelled_examples(corpus, labels))
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest id of each."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a lower-id document, drop emptied rows, update ``n_chars``."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark text. No-op if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with the BPE ranks in ``TOKENIZER_DIR``; return ``doc_id``, ``ids``, ``n_tokens``."""
    encoded = encode_texts(docs, BytePairCodec.from_file(get_tokenizer_path(RANK_FILE)))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("bpe", as_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the persisted token table.

    Each stage writes a Parquet table under ``<output_dir>/corpus``; ``output_dir`` defaults to the
    shared working directory. With ``resume``, the run restarts from the first incomplete stage.
    """
    store = open_store(spark, output_dir, "corpus")
    docs = read_repartitioned(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        resume = resume and store.exists(name)
        docs = (
            store.read(name)
            if resume
            else store.replace(name, stage(spark, docs, sf_dir))
        )
    return docs
