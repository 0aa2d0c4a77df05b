import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from countinghouse.llm import queries, toxicity
from countinghouse.llm.tables import DOCUMENTS, LABELS
from countinghouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    select_labelled_examples,
    score_toxicity,
)
from countinghouse.sources.inputs import create_local_dataframe
from tests.llm.support import TextGenerator, collect_by_id
from tests.support import plan_text, rows, sql_rows, write_tables

# Synthetic insults for testing. Each word of the phrase is non-toxic on its own.
INSULT = "snarfle"
INSULT_STEM = "grobn"
PHRASE = "go boil"


def generate_text_with_terms(generator, word_count, *terms):
    words = generator.choices([*generator.vocabulary[:200], "go", "boil"], k=word_count)
    for term in terms:
        words.insert(generator.randrange(word_count), term)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(seed=7)
    examples = [(generate_text_with_terms(generator, 80), 0) for _ in range(400)] + [
        (None, 1),
        ("", 0),
        (INSULT, None),
    ]
    for _ in range(25):
        variants = [INSULT_STEM + word for word in generator.words(2)]
        toxic_term_groups = [INSULT] * 2, [PHRASE] * 2, variants
        examples += [
            (generate_text_with_terms(generator, 80, *terms), 1)
            for terms in toxic_term_groups
        ]
    return fit_toxicity_model(
        create_local_dataframe(spark, examples, "text string, toxic int")
    )


def test_learns_words_phrases_and_unseen_variants(model, corpus, prose):
    docs_df = corpus(
        generate_text_with_terms(prose, 30, INSULT.upper(), f"{INSULT}!"),
        generate_text_with_terms(prose, 30, PHRASE, PHRASE),
        generate_text_with_terms(prose, 30, f"{INSULT_STEM}esque", f"{INSULT_STEM}ish"),
        generate_text_with_terms(prose, 30, "boil go"),
        "words that were never seen before",
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert rows(non_toxic_df) == rows(docs_df)[3:]


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    tokens = np.arange(len(model.vocabulary))
    assert len(model.bigram_keys) > 0
    for previous in tokens:
        probabilities = np.exp(
            model.log_probabilities(np.full_like(tokens, previous), tokens)
        )
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_long_texts_are_scored_by_density_without_truncation(model, corpus, prose):
    long_text = generate_text_with_terms(prose, 400_000)
    scores_by_id = collect_by_id(
        score_toxicity(
            corpus(f"{long_text} {INSULT}", long_text + f" {INSULT}" * 20_000), model
        )
    )
    assert scores_by_id[0].n_words == 400_001
    assert scores_by_id[0].score < 0.3 < scores_by_id[1].score


def test_handles_nulls_duplicates_and_empty_input(model, corpus):
    docs_df = corpus((1, None), (2, ""), (None, "12 !"), (3, INSULT), (3, INSULT))
    actual = rows(
        score_toxicity(docs_df, model, keep=["doc_id", "score"]), "doc_id", "score"
    )
    assert actual[:3] == [(None, 0), (1, 0), (2, 0)] and actual[3] == actual[4]
    assert score_toxicity(corpus(), model).isEmpty()


@pytest.mark.parametrize("examples", [[], [("only one class", 0)] * 9])
def test_drops_no_documents_when_trained_without_toxic_examples(
    table, corpus, examples
):
    degenerate_model = fit_toxicity_model(table("text string, toxic int", *examples))
    assert (
        drop_toxic(corpus(INSULT, "only one class", None), degenerate_model).count()
        == 3
    )


def test_bigrams_use_single_shuffle_key_and_count_once_per_text(table):
    edge_cases = [("", True), (None, False), ("12 !", True)]
    examples = [
        ("a b a b", False),
        ("a b a b", False),
        ("a b", True),
        ("b rare", True),
        *edge_cases,
    ]
    vocabulary = ["<start>", "<unknown>", "a", "b"]
    counts_df = toxicity._count_bigrams(
        table("text string, toxic boolean", *examples), pa.array(vocabulary)
    )

    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan_text(counts_df)
    )
    assert shuffle_keys.count("#") == 1
    actual = rows(counts_df, "previous", "token", "ordinary", "toxic")
    assert [
        (vocabulary[previous], vocabulary[token], *class_counts)
        for previous, token, *class_counts in actual
    ] == [
        ("<start>", "a", 2, 1),
        ("<start>", "b", 0, 1),
        ("a", "b", 2, 1),
        ("b", "<unknown>", 0, 1),
        ("b", "a", 2, 0),
    ]


def test_examples_are_capped_and_conflicting_labels_resolve_to_toxic(table, corpus):
    labels_df = table(
        "doc_id long, toxic int", (0, 0), (0, 1), (1, 0), (1, 0), (2, None), (None, 1)
    )
    assert rows(select_labelled_examples(corpus("a", "b", "c"), labels_df)) == [
        ("a", 1),
        ("b", 0),
    ]
    assert (
        select_labelled_examples(
            corpus("a", "b", "c"), labels_df, max_examples=1
        ).count()
        == 1
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    docs = sql_rows(sample_dir, "FROM documents")
    data_dir = write_tables(tmp_path, {DOCUMENTS: docs, LABELS: flipped_labels})

    scores_by_id = collect_by_id(
        queries.toxicity_scores(spark, data_dir).filter(col("held_out"))
    )
    assert sorted(scores_by_id.keys() & labels.keys()) == sorted(held_out_ids)
    true_positives = sum(
        scores_by_id[doc_id].predicted & labels[doc_id] for doc_id in held_out_ids
    )
    f1 = (
        2
        * true_positives
        / sum(
            scores_by_id[doc_id].predicted + labels[doc_id] for doc_id in held_out_ids
        )
    )
    assert f1 >= 0.75
