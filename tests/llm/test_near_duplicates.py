from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from countinghouse.llm import queries, sql
from countinghouse.llm.components import connected_components
from countinghouse.llm.minhash import MinHash, SequentialPairTest
from countinghouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.support import assert_matches_sql, rows, settings


def brute_force_near_duplicates(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if components[a] != components[b] and 4 * len(
            shingles_a & shingles_b
        ) >= 3 * len(shingles_a | shingles_b):
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def test_matches_brute_force_near_jaccard_threshold(corpus, prose, nothing_is_small):
    texts = []
    for num_copies in (120, 30, 5, 2, 2):
        original = prose.words(120)
        texts += [
            prose.changed(original, prose.randint(0, 6)) for _ in range(num_copies)
        ]
    sliding_window_words = prose.words(400)
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 12)
    ]
    prose.shuffle(texts)
    assert rows(
        find_near_duplicates(corpus(*texts), block_docs=7)
    ) == brute_force_near_duplicates(texts)


def test_finds_duplicates_in_bucket_with_dissimilar_leader(corpus, prose):
    # With a single hash, the leader (doc 0) shares a bucket with the other documents because it
    # contains nearly all of their shingles.
    words = prose.words(300)
    texts = [
        " ".join(words + prose.words(110)),
        *(prose.changed(words, 1) for _ in range(9)),
    ]
    single_band_minhash = MinHash(hashes=1, band_rows=1, batch=1)
    assert len(set(single_band_minhash.sketch(pa.array(texts))[2].to_pylist())) == 1
    result_df = find_near_duplicates(corpus(*texts), single_band_minhash, block_docs=2)
    assert rows(result_df, "component_id") == [(0,)] + [(1,)] * 9


def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs(prose):
    minhash, texts = MinHash(), []
    for shift in [20] * 200 + [80] * 200:
        words = [f"{word}{i}" for i, word in enumerate(prose.words(144 + shift))]
        texts += [" ".join(words[:144]), " ".join(words[shift:])]
    sizes, _, signatures = minhash.sketch(pa.array(texts))
    pair_test = SequentialPairTest(
        minhash, minhash.fewest_matches(), pa.array(sizes), signatures
    )
    assert list(
        pair_test.survivors(np.arange(0, 800, 2), np.arange(1, 800, 2))
    ) == list(range(200))


def test_min_match_thresholds_agree_with_posterior():
    similarity = np.linspace(0, 1, 200_001)
    for num_batches, min_matches in enumerate(
        MinHash(miss_probability=1e-3).fewest_matches(), 1
    ):
        for matches, should_keep in (min_matches, True), (min_matches - 1, False):
            density = similarity**matches * (1 - similarity) ** (
                32 * num_batches - matches
            )
            assert (
                density[similarity >= 0.75].sum() / density.sum() >= 1e-3
            ) == should_keep


def test_edge_case_rows(corpus, prose):
    long_doc_words = prose.words(400_000)
    docs_df = corpus(
        *[None, None, "", " \t\n", "Two Words", "two\x0bwords ", "É", "é"],
        *[
            "a b c d e f g",
            "a b c d e f g h",
            " ".join(long_doc_words),
            prose.changed(long_doc_words, 9),
        ],
        *[(12, "twice"), (12, "twice"), (None, "twice")],
    )
    actual = rows(find_near_duplicates(docs_df))
    assert [row[2] for row in actual] == [0, 1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 10, 12, 12]
    assert [row[1] for row in actual[:11]] == [0, 0, 0, 0, 1, 1, 1, 1, 3, 4, 399_996]


def test_deduplication_keeps_one_row_per_component(corpus):
    expected_docs = [(1, "same"), (3, None), (4, None), (None, "same")]
    docs_df = corpus(*expected_docs, (1, "same"), (2, "SAME"))
    assert rows(drop_near_duplicates(docs_df)) == rows(corpus(*expected_docs))


def test_connected_components_of_chain_and_star_across_partitions(spark, table, prose):
    chain = prose.sample(range(600), 600)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(700, 999)), (5, 5)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(
            connected_components(table("a long, b long", *edges).repartition(8, "a"))
        )
    assert actual == [(node, 0) for node in range(1, 600)] + [
        (node, 700) for node in range(701, 1000)
    ]


def test_sample_near_duplicates_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), sample_dir, sql.NEAR_DUPLICATES
    )
