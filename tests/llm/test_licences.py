import re
from itertools import combinations, pairwise

import pytest

from countinghouse.llm import queries
from countinghouse.llm.licence_templates import TEMPLATES
from countinghouse.llm.licences import scan_licences
from tests.llm.support import collect_by_id
from tests.support import plan_text, rows, sql_rows

FULL_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def brute_force_licence_matches(text, templates):
    """Match every span of lines and sentences to every template, without cue or size pruning."""
    segments = [
        segment
        for segment in re.split(r"\n|(?<=[.!?])\s", text)
        if re.search(r"[^\W_]", segment)
    ]
    matches, selected = [], []
    for start, stop in combinations(range(len(segments) + 1), 2):
        span_bigrams = bigrams(" ".join(segments[start:stop]))
        negated_dice, name, cost, shared = min(
            (
                -2 * len(overlap) / (len(span_bigrams) + len(template_bigrams)),
                name,
                len(span_bigrams ^ template_bigrams) - len(overlap),
                overlap,
            )
            for name, template_bigrams in templates
            for overlap in [span_bigrams & template_bigrams]
        )
        if -negated_dice >= 0.8:
            matches.append((cost, negated_dice, name, stop - start, start, shared))
    for _, _, name, length, start, shared in sorted(matches):
        span = set(range(start, start + length))
        if not any(
            span & other_span and 2 * len(shared & other_shared) > len(shared)
            for _, other_span, other_shared in selected
        ):
            selected.append((name, span, shared))
    names = sorted({name for name, _, _ in selected})
    best = min((match[1:3] for match in matches if match[2] in names), default=None)
    return (best[1], -best[0], names) if best else (None, None, [])


def test_detects_full_texts_headers_and_notices(corpus, prose):
    header = "\n".join(
        f" * {line.strip()}" for line in FULL_TEXTS["Apache-2.0"].splitlines()
    )
    docs_df = corpus(
        f"Copyright 2020 Somebody\n\n{FULL_TEXTS['MIT'].upper()}",
        f"/*\n{header}\n */\n\n{prose.text(500)}",
        FULL_TEXTS["BSD-2-Clause"],
        FULL_TEXTS["BSD-3-Clause"],
        f"{prose.text(60_000)}. Released under the MIT licence. {prose.text(9)}",
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
        "You need a license to drive, and permission to park.",
    )
    assert rows(scan_licences(docs_df), "doc_id", "licence", "licences") == [
        (0, "MIT", ["MIT"]),
        (1, "Apache-2.0", ["Apache-2.0"]),
        (2, "BSD-2-Clause", ["BSD-2-Clause"]),
        (3, "BSD-3-Clause", ["BSD-3-Clause"]),
        (4, "MIT", ["MIT"]),
        (5, "CC-BY-NC-4.0", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
        (6, None, []),
    ]


@pytest.mark.parametrize("licence", ["BSD-2-Clause", "BSD-3-Clause"])
def test_detects_multi_paragraph_licence_in_long_text(corpus, prose, licence):
    licence_text = re.sub(
        r"\n\s*(?=[123]\. |This software)", "\n\n", FULL_TEXTS[licence]
    )
    # The copyright holder is fictional.
    header = "Copyright 2020 Somebody\nAll rights reserved.\n"
    text_with_holder = licence_text.replace("the copyright holder nor", "Somebody nor")
    texts = licence_text, header + licence_text, text_with_holder
    docs_df = corpus(
        *(f"{prose.text(500)}\n\n{text}\n\n{prose.text(500)}" for text in texts)
    )
    actual = rows(scan_licences(docs_df))
    assert actual[0] == (0, licence, 1, [licence])
    assert actual[1] == (1, licence, 1, [licence, "LicenseRef-All-Rights-Reserved"])
    assert (actual[2][1], actual[2][3]) == (licence, [licence])


def test_detects_line_wrapped_adjacent_and_repeated_notices(corpus, prose):
    docs_df = corpus(
        f"{prose.text(50)}. This project is licensed\nunder the MIT License. {prose.text(50)}",
        "\n".join(FULL_TEXTS["BSD-3-Clause"].split()),
        "\n".join(
            FULL_TEXTS[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
        ),
        FULL_TEXTS["BSD-2-Clause"].replace(
            "This software", "All rights reserved.\nThis software"
        ),
        "Released under\nthe MIT License.\n" * 300,
    )
    assert rows(scan_licences(docs_df), "doc_id", "licences") == [
        (0, ["MIT"]),
        (1, ["BSD-3-Clause"]),
        (2, ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]),
        (3, ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"]),
        (4, ["MIT"]),
    ]


def test_multiline_spans_match_brute_force(corpus, prose):
    texts = []
    for template in TEMPLATES[:24] + TEMPLATES[24::6]:
        words = prose.words(prose.randint(0, 20))
        for _, template_text in template, prose.choice(TEMPLATES):
            words += f"{template_text}.".split() + prose.words(prose.randint(0, 2))
        words = prose.changed(words, prose.randint(0, len(words) // 12)).split()
        texts.append("".join(word + prose.choice(" " * 9 + "\n") for word in words))
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
    expected = [
        (doc_id, *brute_force_licence_matches(text, templates))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(scan_licences(corpus(*texts))) == expected


def test_pruned_search_matches_brute_force(corpus, prose):
    texts = []
    for _, template_text in TEMPLATES[:24] * 4 + TEMPLATES[24::3]:
        words = template_text.split()
        words = words[prose.randint(0, len(words) // 3) :] + prose.words(
            prose.randint(0, 3)
        )
        texts.append(prose.changed(words, prose.randint(0, len(words) // 8)))
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
    expected = [
        (doc_id, *brute_force_licence_matches(text, templates))
        for doc_id, text in enumerate(texts)
    ]
    assert 30 < sum(row[1] is None for row in expected) < len(texts) - 30
    assert rows(scan_licences(corpus(*texts))) == expected


def test_threshold_is_inclusive_and_ties_break_alphabetically(corpus):
    templates = [("B", "one two three four"), ("A", "one two three four")]
    result_df = scan_licences(corpus("one two three", "one two"), templates)
    assert rows(result_df) == [(0, "A", 0.8, ["A"]), (1, None, None, [])]


def test_edge_case_rows(corpus):
    notice = "All rights reserved"
    result_df = scan_licences(
        corpus((1, None), (2, ""), (None, "?!"), (3, notice), (3, notice))
    )
    assert rows(result_df, "doc_id", "dice") == [
        (None, None),
        (1, None),
        (2, None),
        (3, 1),
        (3, 1),
    ]
    assert scan_licences(corpus()).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licences(corpus(), [("X", "word")])


def test_scans_sample_without_python_udfs_shuffles_or_joins(spark, sample_dir, corpus):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", plan_text(scan_licences(corpus("a")))
    )
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|reserved')"
    rows_by_id = collect_by_id(queries.licences(spark, sample_dir).dropna())
    assert (
        set(rows_by_id)
        == {doc_id for (doc_id,) in sql_rows(sample_dir, expected_sql)}
        != set()
    )
