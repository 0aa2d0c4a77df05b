import pyarrow as pa
import pytest

from countinghouse.llm import qgrams, queries
from countinghouse.llm.contamination import drop_contaminated, find_contamination
from countinghouse.llm.qgrams import MatchConfig, PassageIndex
from tests.llm.support import collect_by_id
from tests.support import rows, sql_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance from `item` to any substring, without banding or filters."""
    prev_row = [0] * (len(text) + 1)
    for item_char in item:
        curr_row = [prev_row[0] + 1]
        for i, text_char in enumerate(text):
            curr_row.append(
                min(
                    prev_row[i] + (item_char != text_char),
                    prev_row[i + 1] + 1,
                    curr_row[i] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row)


def passage_edit_distances(item, text, config):
    """Return the edit distance of each passage of `item` that matches `text`, by brute force."""
    passage_length = config.passage
    passages = [
        item[start : start + passage_length]
        for start in range(len(item) - passage_length + 1)
    ]
    passages += [item] * (len(item) < 2 * passage_length)
    distances = [
        (min_substring_edit_distance(passage, text), len(passage))
        for passage in passages
    ]
    return [edits for edits, length in distances if edits <= config.edits(length)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(passage=100, gram=10)])
@pytest.mark.parametrize("alphabet", ["ab", "abcdéfgh日"])
def test_qgram_filter_and_banded_search_match_brute_force(
    prose, monkeypatch, alphabet, matching
):
    def random_string(length):
        return "".join(prose.choices(alphabet, k=length))

    monkeypatch.setattr(qgrams, "HIT_BLOCK", 64)
    items = [random_string(size) for size in (30, 64, 100)]
    texts = []
    for text in items * 25:
        for _ in range(prose.randint(0, len(text) // 6)):
            pos = prose.randrange(len(text))
            text = (
                text[:pos]
                + random_string(prose.randint(0, 2))
                + text[pos + prose.randint(0, 2) :]
            )
        texts.append(
            random_string(prose.randint(0, 20))
            + text
            + random_string(prose.randint(0, 20))
        )
    distances = [
        [passage_edit_distances(item, text, matching) for item in items]
        for text in texts
    ]
    expected = [
        [(item_id, min(edits)) for item_id, edits in enumerate(row) if edits]
        for row in distances
    ]
    assert 10 < expected.count([]) < len(texts) - 10
    actual = PassageIndex(range(3), items, matching).search(pa.array(texts))
    assert [
        sorted((item_id, edits) for item_id, _, _, edits in row) for row in actual
    ] == expected


def test_finds_13_word_excerpts_at_every_offset(prose):
    words = prose.words(120)
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    texts = excerpts + [
        f"{prose.text(20)} {excerpt} {prose.text(20)}" for excerpt in excerpts
    ]
    index = PassageIndex([1, 2], [prose.text(40), " ".join(words)], MatchConfig())
    actual = index.search(pa.array(texts))
    assert [[match[0] for match in row] for row in actual] == [[2]] * len(texts)


def test_short_item_matches_with_all_edits_in_the_middle(prose):
    item = "".join(prose.words(40))[:75]
    # The corrupted copies are synthetic test data.
    texts = [item[:34] + "0" * edits + item[34 + edits :] for edits in (6, 7)]
    assert PassageIndex([1], [item], MatchConfig()).search(pa.array(texts)) == [
        [(1, 0, 75, 6)],
        [],
    ]


def test_finds_reformatted_and_partial_quotes_across_blocks(table, corpus, prose):
    first_item = prose.text(60)
    second_item = prose.text(60)
    prefix = prose.text(300_000)
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, "the end"),
    )
    clean_docs = [
        (3, first_item[:40]),
        (4, first_item[40:80]),
        (5, "the end"),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    docs_df = corpus(
        f"{prefix} {first_item} the end",
        first_item.upper().replace(" ", " ,\n"),
        f"{prose.text(9)} {second_item[90:220]}",
        (None, second_item),
        (8, first_item[:60]),
        (9, first_item[60:120]),
        *clean_docs,
    )
    rows_by_id = collect_by_id(
        find_contamination(docs_df, benchmark_df, index_characters=500)
    )
    assert {doc_id for doc_id, row in rows_by_id.items() if row.contaminated} == {
        0,
        1,
        2,
        8,
        9,
        None,
    }
    assert rows_by_id[0].matches == [
        (1, len(prefix) + 1, len(prefix) + 1 + len(first_item), 0)
    ]
    assert [match.item_id for match in rows_by_id[2].matches] == [None] and rows_by_id[
        6
    ].matches == []
    assert rows(drop_contaminated(docs_df, benchmark_df, index_characters=500)) == rows(
        corpus(*clean_docs)
    )


def test_empty_tables(table, corpus, prose):
    assert rows(
        find_contamination(corpus(prose.text(50)), table(BENCHMARK_SCHEMA))
    ) == [(0, False, [])]
    assert find_contamination(
        corpus(), table(BENCHMARK_SCHEMA, (1, prose.text(50)))
    ).isEmpty()


def test_rejects_edit_budget_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="shorter gram"):
        MatchConfig(edit_percent=20)


def test_sample_contamination_matches_sql(spark, sample_dir):
    expected_sql = """
        SELECT doc_id, item_id FROM documents d, benchmark b WHERE lower(b.text) IN lower(d.text)"""
    matches_df = queries.benchmark_matches(spark, sample_dir)
    matches_df = matches_df.selectExpr("doc_id", "explode(matches.item_id)")
    assert rows(matches_df) == sorted(sql_rows(sample_dir, expected_sql)) != []
