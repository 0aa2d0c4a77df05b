import zlib

import pytest

from countinghouse.llm import queries
from countinghouse.llm.language import fit_language_filter, identify_languages
from tests.llm.support import collect_by_id
from tests.support import rows, sql_rows

EXAMPLES_SCHEMA = "text string, lang string"


def test_distinguishes_scripts_and_handles_edge_case_rows(table, corpus):
    examples = [
        ("the house and the garden", "en"),
        ("дом и сад у дома", "ru"),
        ("房子和花园", "zh"),
    ]
    model = fit_language_filter(
        table(EXAMPLES_SCHEMA, *examples, (None, "xx"), ("42", "yy"), ("hola", None))
    )
    docs_df = corpus(
        *[
            "THE Garden!",
            "Сад",
            "花园",
            "the " * 9 + "дом " * 500_000,
            None,
            "",
            "12 \u0301 !?",
        ],
        *[(7, "house"), (7, "house"), (None, "сад")],
    )
    predictions = rows(identify_languages(docs_df, model))
    assert [
        lang for _, lang, _ in predictions
    ] == "ru en ru zh ru und und und en en".split()
    assert [score for _, lang, score in predictions if lang == "und"] == [0, 0, 0]
    assert identify_languages(corpus(), model).isEmpty()


def test_breaks_ties_by_training_frequency(table, corpus):
    model = fit_language_filter(
        table(EXAMPLES_SCHEMA, ("same", "a"), ("same same", "b"))
    )
    assert rows(identify_languages(corpus("same"), model)) == [(0, "b", 1.0)]


def test_empty_training_set_predicts_undetermined(table, corpus):
    empty_model = fit_language_filter(table(EXAMPLES_SCHEMA))
    assert rows(identify_languages(corpus("word"), empty_model)) == [(0, "und", 0)]


def test_supports_more_than_64_languages(table, corpus):
    texts = [chr(0x4E00 + i) * 5 for i in range(70)]
    model = fit_language_filter(
        table(EXAMPLES_SCHEMA, *((text, f"l{n}") for n, text in enumerate(texts)))
    )
    predictions = rows(identify_languages(corpus(*texts), model), "doc_id", "lang_pred")
    assert predictions == [(n, f"l{n}") for n in range(70)]


def test_scores_correct_for_false_positives_of_saturated_filter(table, corpus, prose):
    def random_unicode_text(start_codepoint, count):
        return " ".join(
            chr(prose.randrange(start_codepoint, start_codepoint + 5000))
            for _ in range(count)
        )

    examples_df = table(EXAMPLES_SCHEMA, (prose.text(250), "big"), ("дом", "small"))
    model = fit_language_filter(examples_df, slot_bits=12)
    assert model.false_positive_rates[0] > 0.4
    unseen_text = random_unicode_text(0x4E00, 2000)
    predictions = collect_by_id(
        identify_languages(corpus(unseen_text, unseen_text + " дом" * 400), model)
    )
    assert predictions[0].score < 0.1
    assert predictions[1].lang_pred == "small"


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(sql_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    held_out = collect_by_id(queries.languages(spark, sample_dir).filter("held_out"))
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == labels[doc_id] for doc_id, row in held_out.items()
    ) >= 0.98 * len(held_out)
