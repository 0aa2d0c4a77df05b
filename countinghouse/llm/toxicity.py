"""Score toxicity by comparing two Kneser-Ney bigram models, for toxic and non-toxic text.

Each class backs off from its bigrams to its own continuation counts, then to the continuation
counts pooled across both classes. Only n-grams that are significantly more frequent in toxic text
keep class-specific probabilities. All others fall back to the pooled counts, so rare expressions
and chance differences in topic or language do not count as evidence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from countinghouse.llm.arrays import runs, is_run_start
from countinghouse.llm.tasks import (
    map_batches,
    map_column,
    broadcast_model,
    slice_batches,
)
from countinghouse.llm.words import tokenize_letter_runs
from countinghouse.session import run_concurrently
from countinghouse.sources.scratch import materialize

# Texts scoring at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3
KNESER_NEY_DISCOUNT = 0.75
# Words below the minimum document frequency map to a stem shared by rare words with that prefix.
MIN_WORD_TEXTS = 8
MIN_STEM_TEXTS = 3
STEM_LETTERS = 5
# An n-gram is discriminative if a G-test at p = 0.001 finds it over 3x as frequent in toxic text.
MIN_RATE_RATIO, MIN_G_STATISTIC = 3.0, 10.83
# Cap on the word count used to weight a text's mean log-likelihood ratio.
EVIDENCE_WORDS = 100

CLASSES = ("ordinary", "toxic")
_START, _UNKNOWN = 0, 1


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models in back-off form. Log-probability arrays have one row per class."""

    vocabulary: pa.Array
    unigrams: np.ndarray
    backoffs: np.ndarray
    bigram_keys: pa.Array
    bigrams: np.ndarray
    prior_log_odds: float

    def log_probabilities(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return log P(token | previous) for each class."""
        indices = (
            pc.index_in(_pack_key(previous, tokens), self.bigram_keys)
            .fill_null(-1)
            .to_numpy()
        )
        result = self.backoffs[:, previous] + self.unigrams[:, tokens]
        result[:, indices >= 0] = self.bigrams[:, indices[indices >= 0]]
        return result

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's score, word count, and mean log-likelihood per class."""
        previous, tokens, text_indices = _extract_bigrams(texts, self.vocabulary)
        n_words = np.bincount(text_indices, minlength=len(texts))
        ordinary, toxic = (
            np.bincount(text_indices, log_probs, len(texts)) / np.maximum(n_words, 1)
            for log_probs in self.log_probabilities(previous, tokens)
        )
        log_odds = self.prior_log_odds + (toxic - ordinary) * np.minimum(
            n_words, EVIDENCE_WORDS
        )
        return [
            np.where(n_words > 0, np.exp(-np.logaddexp(0, -log_odds)), 0),
            n_words,
            ordinary,
            toxic,
        ]


def select_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of labelled documents, joined on ``doc_id``.

    At most ``max_examples`` ids are sampled by hash. This bounds the broadcast size, so the texts
    are not shuffled. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return (
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id").drop("doc_id")
    )


def fit_toxicity_model(
    examples: DataFrame, max_vocabulary: int = 200_000, max_bigrams: int = 200_000
) -> ToxicityModel:
    """Count the n-grams in ``text`` by ``toxic`` label in Spark, and fit both language models.

    The model keeps the top ``max_vocabulary`` words and stems by document frequency and the
    ``max_bigrams`` most discriminative bigrams. A bigram counts once per text. Rows without a label
    or words contribute no n-grams. If a class has no examples, the models are identical and only
    the prior odds apply, which are 1:9 with no training data.
    """
    spark = examples.sparkSession
    examples = examples.select("text", col("toxic").cast("boolean")).dropna()
    vocabulary, class_counts = _build_vocabulary(examples, max_vocabulary)
    counts = materialize(_count_bigrams(examples, vocabulary), "bigrams")

    type_counts = [
        count_if(col(label) > 0).alias(f"{label}_kinds") for label in CLASSES
    ]
    totals = [F.sum(label).alias(f"{label}_total") for label in CLASSES]
    continuations = counts.groupBy("token").agg(
        *type_counts, count("*").alias("shared")
    )
    contexts = counts.groupBy("previous").agg(*type_counts, *totals)
    g_statistic = _g_statistic(*map(col, [*CLASSES, "ordinary_total", "toxic_total"]))
    top_bigrams = (
        counts.join(broadcast(contexts), "previous")
        .filter(g_statistic >= MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "previous", "token")
        .limit(max_bigrams)
    )
    type_totals = [counts.agg(type_count).scalar() for type_count in type_counts]
    is_discriminative = (
        _g_statistic(col("ordinary_kinds"), col("toxic_kinds"), *type_totals)
        >= MIN_G_STATISTIC
    )
    continuations = continuations.withColumn("tells", is_discriminative)
    continuations, top_bigrams = run_concurrently(
        spark, [continuations.toArrow, top_bigrams.toArrow]
    )

    unigrams = _fit_unigram_models(continuations, len(vocabulary))
    bigrams, backoffs = _fit_bigram_models(top_bigrams, unigrams)
    return ToxicityModel(
        vocabulary=vocabulary,
        unigrams=np.log(unigrams),
        backoffs=np.log(backoffs),
        bigram_keys=pa.array(
            _pack_key(
                top_bigrams["previous"].to_numpy(), top_bigrams["token"].to_numpy()
            )
        ),
        bigrams=np.log(bigrams),
        prior_log_odds=float(
            np.log(
                (class_counts.get(True, 0) + 0.1) / (class_counts.get(False, 0) + 0.9)
            )
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full ``text`` for toxicity, passing through the columns in ``keep``.

    ``ordinary_log_likelihood`` and ``toxic_log_likelihood`` are averaged over ``n_words``, so long
    texts are scored by their density of abuse. ``score`` converts their difference to a probability
    from 0 to 1. Null texts and texts without words score 0. Duplicate rows are preserved, and a
    result column overwrites a kept column of the same name.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    likelihood_fields = ", ".join(f"{label}_log_likelihood double" for label in CLASSES)
    result_schema = f"score double, n_words long, {likelihood_fields}"
    return map_column(
        docs,
        "text",
        lambda texts: model_broadcast.value.score(texts),
        result_schema,
        keep,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(wrapped, model, ["row"])
        .filter(col("score") < threshold)
        .select("row.*")
    )


def _build_vocabulary(
    examples: DataFrame, limit: int
) -> tuple[pa.Array, dict[bool, int]]:
    """Return the vocabulary, indexed by token id, and the number of texts per class."""
    min_doc_freq = when(col("name").endswith("-"), MIN_STEM_TEXTS).otherwise(
        MIN_WORD_TEXTS
    )
    frequent_terms = (
        map_batches(examples, _count_document_frequencies, "name string, texts long")
        .groupBy("name")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") >= min_doc_freq)
        .orderBy(desc("texts"), "name")
        .limit(limit)
    )
    actions = [frequent_terms.toArrow, examples.groupBy("toxic").count().collect]
    terms, class_counts = run_concurrently(examples.sparkSession, actions)
    return pa.array(["<start>", "<unknown>", *terms["name"].to_pylist()]), dict(
        class_counts
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = tokenize_letter_runs(batch["text"])
        stems = _stem_words(words.vocabulary).dictionary_encode()
        stem_ids = stems.indices.to_numpy()[words.entries]
        for terms, term_ids in (words.vocabulary, words.entries), (
            stems.dictionary,
            stem_ids,
        ):
            unique_pairs, _ = runs(np.sort(_pack_key(term_ids, words.owners)))
            doc_freqs = np.bincount(unique_pairs >> 32, minlength=len(terms))
            yield pa.record_batch({"name": terms, "texts": doc_freqs})


def _count_bigrams(examples: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the per-class document frequency of each (``previous``, ``token``) bigram."""
    vocabulary_broadcast = broadcast_model(examples.sparkSession, vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            previous, tokens, text_indices = _extract_bigrams(
                batch["text"], vocabulary_broadcast.value
            )
            keys = pa.array(_pack_key(previous, tokens)).dictionary_encode()
            unique_pairs, _ = runs(
                np.sort(_pack_key(keys.indices.to_numpy(), text_indices))
            )
            is_toxic = np.asarray(batch["toxic"])[unique_pairs & 0xFFFFFFFF]
            bin_indices = 2 * (unique_pairs >> 32) + is_toxic
            counts_by_class = (
                np.bincount(bin_indices, minlength=2 * len(keys.dictionary))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                [keys.dictionary, *counts_by_class], names=["key", *CLASSES]
            )

    # Unpack the key after aggregating, to shuffle one less column.
    return (
        map_batches(examples, count_partition, "key long, ordinary long, toxic long")
        .groupBy("key")
        .agg(*(F.sum(label).alias(label) for label in CLASSES))
        .select(
            shiftright("key", 32).alias("previous"),
            col("key").bitwiseAND(0xFFFFFFFF).alias("token"),
            *CLASSES,
        )
    )


def _g_statistic(
    ordinary: Column, toxic: Column, ordinary_total: Column, toxic_total: Column
) -> Column:
    """Return the G statistic if the toxic/ordinary rate ratio exceeds ``MIN_RATE_RATIO``, else 0."""
    expected = try_divide(
        MIN_RATE_RATIO * toxic_total, MIN_RATE_RATIO * toxic_total + ordinary_total
    )
    observed = toxic / (toxic + ordinary)
    ordinary_term = when(
        ordinary > 0, ordinary * log(try_divide(1 - observed, 1 - expected))
    )
    statistic = 2 * (
        toxic * log(try_divide(observed, expected)) + ordinary_term.otherwise(0)
    )
    return when(observed > expected, statistic).otherwise(0)


def _fit_unigram_models(continuations: pa.Table, vocab_size: int) -> np.ndarray:
    """Estimate P(token) per class from continuation counts (distinct preceding words)."""
    tokens = continuations["token"].to_numpy()
    per_class = np.zeros((2, vocab_size))
    pooled = np.zeros(vocab_size)
    is_discriminative = np.zeros(vocab_size, bool)
    per_class[:, tokens] = _stack_class_columns(continuations, "{}_kinds")
    pooled[tokens], is_discriminative[tokens] = (
        continuations["shared"].to_numpy(),
        continuations["tells"].to_numpy(),
    )

    pooled_probs = _interpolate(
        pooled, pooled.sum(), np.count_nonzero(pooled), 1 / vocab_size
    )
    class_probs = _interpolate(
        per_class,
        per_class.sum(1, keepdims=True),
        (per_class > 0).sum(1, keepdims=True),
        pooled_probs,
    )
    backoff = (
        class_probs[:, ~is_discriminative].sum(1, keepdims=True)
        / pooled_probs[~is_discriminative].sum()
    )
    return np.where(is_discriminative, class_probs, backoff * pooled_probs)


def _fit_bigram_models(
    top_bigrams: pa.Table, unigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(token | previous) for discriminative bigrams, and each context's back-off weight."""
    previous = top_bigrams["previous"].to_numpy()
    lower_order = unigrams[:, top_bigrams["token"].to_numpy()]
    counts, totals, n_types = (
        _stack_class_columns(top_bigrams, template)
        for template in ("{}", "{}_total", "{}_kinds")
    )
    bigrams = _interpolate(counts, totals, n_types, lower_order)

    def remaining_mass(probabilities: np.ndarray) -> np.ndarray:
        return 1 - np.array(
            [np.bincount(previous, p, unigrams.shape[1]) for p in probabilities]
        )

    return bigrams, remaining_mass(bigrams) / remaining_mass(lower_order)


def _interpolate(counts, total, n_types, lower_order) -> np.ndarray:
    """Discount the counts and redistribute the discounted mass using the lower-order model."""
    smoothed = (
        np.maximum(counts - KNESER_NEY_DISCOUNT, 0)
        + KNESER_NEY_DISCOUNT * n_types * lower_order
    )
    return np.where(total > 0, smoothed / np.maximum(total, 1), lower_order)


def _stack_class_columns(table: pa.Table, template: str) -> np.ndarray:
    return np.array(
        [table[template.format(label)].to_numpy() for label in CLASSES], float
    )


def _extract_bigrams(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous token id, token id and text index for every word, in order."""
    words = tokenize_letter_runs(texts)
    terms = pa.concat_arrays([words.vocabulary, _stem_words(words.vocabulary)]).cast(
        vocabulary.type
    )
    term_ids = pc.index_in(terms, vocabulary)
    vocab_size = len(words.vocabulary)
    tokens = (
        pc.coalesce(term_ids[:vocab_size], term_ids[vocab_size:])
        .fill_null(_UNKNOWN)
        .to_numpy()[words.entries]
    )
    return (
        np.where(is_run_start(words.owners), _START, np.roll(tokens, 1)),
        tokens,
        words.owners,
    )


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.utf8_rpad(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), STEM_LETTERS + 1, "-"
    )


def _pack_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low
