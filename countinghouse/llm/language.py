"""Identify languages with a single bit-sliced Bloom filter of character n-grams.

Each slot of the filter holds one bit per language, so the AND of an n-gram's slots gives all
languages that contain it. A language's profile includes only n-grams that are frequent in it and
not much more frequent in another, so foreign quotations in the training texts do not pollute it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftrightunsigned,
)

from countinghouse.llm.arrays import to_code_points, mix64, lengths_to_row_indices
from countinghouse.llm.tasks import (
    map_batches,
    map_column,
    broadcast_model,
    slice_batches,
)
from countinghouse.llm.words import tokenize_letter_runs
from countinghouse.sources.inputs import create_local_dataframe
from countinghouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# An n-gram's slot indices are consecutive bit fields of its 64-bit hash.
HASHES, MAX_SLOT_BITS = 3, 21
# A language keeps an n-gram only if its rate is at least this fraction of the highest language's.
MIN_RELATIVE_RATE = 0.5
# Caps the filter size at 64 MB.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter whose ``masks`` has one row per slot and one bit per language.

    Languages are ordered by training n-gram count, descending.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def lookup(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages that may contain each hashed n-gram."""
        slot_mask = len(self.masks) - 1
        language_masks = np.uint8(255)
        for hash_index in range(HASHES):
            slots = (ngram_hashes >> hash_index * slot_mask.bit_length()).view(
                np.int64
            ) & slot_mask
            language_masks = language_masks & self.masks.take(slots, axis=0)
        return language_masks

    def predict(self, texts: pa.Array) -> list:
        """Predict each text's language, scored by n-gram hit rate corrected for false positives."""
        words = tokenize_letter_runs(texts)
        ngram_hashes, word_indices = _hash_ngrams(words.vocabulary)
        masks = self.lookup(ngram_hashes)

        def count_per_text(weights: np.ndarray | None) -> np.ndarray:
            counts_per_word = np.bincount(word_indices, weights, len(words.vocabulary))
            return np.bincount(words.owners, counts_per_word[words.entries], len(texts))

        totals = count_per_text(None)
        best_langs = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for lang_index, false_positive_rate in enumerate(self.false_positive_rates):
            hit_rate = count_per_text(
                _get_language_bit(masks, lang_index)
            ) / np.maximum(totals, 1)
            scores = (hit_rate - false_positive_rate) / max(
                1 - false_positive_rate, 1e-9
            )
            is_better = (scores > best_scores) & (totals > 0)
            best_langs[is_better], best_scores[is_better] = (
                lang_index,
                scores[is_better],
            )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(best_langs),
            np.clip(best_scores, 0, 1),
        ]


def fit_language_filter(
    examples: DataFrame, capacity: int = 250_000, slot_bits: int = MAX_SLOT_BITS
) -> LanguageFilter:
    """Count the n-grams in ``text`` per ``lang`` and build a filter with ``2**slot_bits`` slots.

    An n-gram needs a relative frequency of at least ``1 / capacity`` in a language, so each language
    keeps at most ``capacity`` n-grams. Rows with a null language or no letters are ignored.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` languages.
    """
    if not 1 <= slot_bits <= MAX_SLOT_BITS:
        raise ValueError(
            f"slot_bits must be from 1 to {MAX_SLOT_BITS}, not {slot_bits}"
        )
    partial_counts = examples.select("text", "lang").dropna()
    partial_counts = map_batches(
        partial_counts, _count_ngrams, "lang string, gram long, uses double"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")), "grams"
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"A filter holds {MAX_LANGUAGES} languages at most")
    indexed_totals = [(lang_index, *row) for lang_index, row in enumerate(totals)]
    indexed_totals = create_local_dataframe(
        examples.sparkSession, indexed_totals, "number int, lang string, total double"
    )

    rate = col("uses") / col("total")
    bit_offsets = range(0, HASHES * slot_bits, slot_bits)
    slots = [
        shiftrightunsigned("gram", offset).bitwiseAND(2**slot_bits - 1)
        for offset in bit_offsets
    ]
    populated_slots = (
        counts.join(broadcast(indexed_totals), "lang")
        .filter(rate * capacity >= 1)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate >= MIN_RELATIVE_RATE * col("highest"))
        .select(explode(array(*slots)).alias("slot"), "number")
        .groupBy("slot", expr("number div 64").alias("lane"))
        .agg(expr("bit_or(shiftleft(1L, number % 64))").alias("bits"))
        .toArrow()
    )
    lanes = np.zeros((2**slot_bits, -(-len(totals) // 64)), "<i8")
    lanes[populated_slots["slot"].to_numpy(), populated_slots["lane"].to_numpy()] = (
        populated_slots["bits"].to_numpy()
    )
    masks = np.ascontiguousarray(lanes.view(np.uint8)[:, : -(-len(totals) // 8)])
    fill_ratios = np.array(
        [
            _get_language_bit(masks, lang_index).mean()
            for lang_index in range(len(totals))
        ]
    )
    return LanguageFilter(tuple(row.lang for row in totals), masks, fill_ratios**HASHES)


def identify_languages(
    docs: DataFrame, model: LanguageFilter, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Classify each row's ``text``, returning the ``keep`` columns, ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the fraction of the full text's n-grams found in the language,
    corrected for false positives. Ties go to the language with more training text. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the filter has no languages.
    Duplicate rows are preserved, and an output column replaces a ``keep`` column of the same name.
    """
    broadcast_filter = broadcast_model(docs.sparkSession, model)
    output_schema = "lang_pred string, score double"
    return map_column(
        docs,
        "text",
        lambda texts: broadcast_filter.value.predict(texts),
        output_schema,
        keep,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            words = tokenize_letter_runs(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            ngram_hashes, word_indices = _hash_ngrams(words.vocabulary)
            dict_encoded = pa.array(ngram_hashes.view(np.int64)).dictionary_encode()
            counts = np.bincount(
                dict_encoded.indices.to_numpy(),
                np.bincount(words.entries)[word_indices],
            )
            columns = [
                pa.repeat(lang, len(counts)),
                dict_encoded.dictionary,
                counts.astype(float),
            ]
            yield pa.record_batch(columns, names=["lang", "gram", "uses"])


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of every character n-gram in the space-padded words."""
    code_points = to_code_points("".join(f" {word} " for word in words.to_pylist()))
    char_to_word = lengths_to_row_indices(pc.utf8_length(words).to_numpy() + 2)
    hashes = mix64(code_points)
    within_word = code_points != ord(" ")
    ngram_hashes = [hashes[within_word]]
    word_indices = [char_to_word[within_word]]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + code_points[shift:])
        within_word = char_to_word[:-shift] == char_to_word[shift:]
        ngram_hashes.append(hashes[within_word])
        word_indices.append(char_to_word[shift:][within_word])
    return np.concatenate(ngram_hashes), np.concatenate(word_indices)


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return masks[:, lang_index // 8] >> lang_index % 8 & 1
