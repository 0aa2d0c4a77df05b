import re
from collections import Counter

import pytest

from countinghouse.llm import queries, repeats, sql
from countinghouse.llm.repeats import find_repeated_spans, remove_repeated_spans
from tests.support import assert_matches_sql, plan_text, rows


def brute_force_repeats(texts, length):
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                repeat_mask[start : start + length] = b"x" * length
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", repeat_mask)],
                retained_bytes,
            )
        )
    return expected


@pytest.mark.parametrize("length", [9, 50])
def test_repeated_spans_match_brute_force(corpus, prose, length):
    passages = [prose.text(prose.randint(3, 30)) for _ in range(30)]
    passages += ["ab" * 90, "\0" * 70, "é€" * 20]
    texts = ["".join(prose.choices(passages, k=4)) + prose.text(5) for _ in range(150)]
    texts += ["".join(prose.choices("ab", [9, 1], k=400)) for _ in range(30)]
    long_text = prose.text(30_000)
    texts += [
        None,
        "",
        long_text,
        long_text[:49],
        long_text[:50],
        long_text[70_000:] + long_text[:70_000],
        texts[0],
    ]
    spans_df = find_repeated_spans(corpus(*texts), length, shard_bytes=40_000)
    assert rows(spans_df) == brute_force_repeats(texts, length)


def test_hot_phrase_is_distributed_and_results_stay_exact(corpus, prose):
    phrase = prose.text(20)[:47]
    texts = [
        prose.text(8) + phrase + prose.text(8)
        for _ in range(4 * repeats.MIN_HOT_PIECES)
    ]
    spans_df = find_repeated_spans(corpus(*texts), shard_bytes=20_000)
    assert sorted(map(tuple, spans_df.collect())) == brute_force_repeats(texts, 50)
    assert plan_text(spans_df).count("ReusedExchange") == 2


def test_spans_do_not_merge_across_adjacent_documents(corpus, prose):
    passage = prose.text(30)
    texts = [
        f"<{passage}>",
        prose.text(9) + passage[:60],
        passage[70:130] + prose.text(9),
    ]
    assert rows(find_repeated_spans(corpus(*texts))) == brute_force_repeats(texts, 50)


def test_handles_nulls_duplicates_and_empty_input(corpus, prose):
    a, b, c = (prose.text(40)[:60] for _ in range(3))
    docs_df = corpus((None, a), b + b, c[:30], c[30:], c, (5, a), (5, a), (6, None))
    retained_lengths = [
        (doc_id, len(retained))
        for doc_id, retained in rows(find_repeated_spans(docs_df), "doc_id", "kept")
    ]
    assert retained_lengths == [
        (None, 0),
        (1, 120),
        (2, 30),
        (3, 30),
        (4, 60),
        (5, 60),
        (5, 60),
        (6, 0),
    ]
    assert find_repeated_spans(corpus()).isEmpty()


@pytest.mark.parametrize("flooded_id", [3, None])
def test_duplicate_rows_are_searched_once(corpus, prose, monkeypatch, flooded_id):
    shared_text = prose.text(20)
    searched_row_counts = []
    original_search = repeats._shards_with_spans

    def spy_search(docs_df, *args):
        searched_row_counts.append(docs_df.count())
        return original_search(docs_df, *args)

    monkeypatch.setattr(repeats, "_shards_with_spans", spy_search)
    duplicate_rows = [(flooded_id, f"<{shared_text}>")] * 300
    docs_df = corpus(
        shared_text,
        *duplicate_rows,
        (flooded_id, shared_text),
        (flooded_id, None),
        (flooded_id, ""),
    )
    assert Counter(rows(find_repeated_spans(docs_df), "doc_id", "kept")) == {
        (0, shared_text.encode()): 1,
        (flooded_id, b"<>"): 300,
        (flooded_id, b""): 3,
    }
    expected_df = corpus(
        shared_text, *[(flooded_id, "<>")] * 300, (flooded_id, None), (flooded_id, "")
    )
    assert rows(remove_repeated_spans(docs_df)) == rows(expected_df)
    assert searched_row_counts == [5, 5]


def test_removal_preserves_valid_utf8_and_other_columns(corpus, prose):
    shared_text = prose.text(20)
    # The characters on either side of the shared text differ in only one of their two UTF-8 bytes.
    docs_df = corpus(
        f"é{shared_text}é", f"one ũ{shared_text}è two", shared_text, None, "", "short"
    )
    deduplicated_df = remove_repeated_spans(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df) == rows(
        corpus(f"é{shared_text}é", "one  two", (3, None), (4, ""), (5, "short"))
    )


def test_repeated_passages_match_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, sql.REPEATED_PASSAGES)
