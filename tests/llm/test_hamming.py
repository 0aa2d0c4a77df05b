import pytest

from countinghouse.llm import queries, sql
from countinghouse.llm.hamming import find_nearest_codes, binarise_embeddings
from tests.support import assert_matches_sql, rows

CODES_SCHEMA = "vec_id long, code binary"


def brute_force_knn(query_codes, codes, k):
    def find_top_k(query):
        query_bits = int.from_bytes(query, "big")
        distances = [
            ((query_bits ^ int.from_bytes(code, "big")).bit_count(), vec_id)
            for vec_id, code in codes
        ]
        return sorted(distances)[:k]

    return [
        (query_id, rank, vec_id, distance)
        for query_id, query in query_codes
        for rank, (distance, vec_id) in enumerate(find_top_k(query), 1)
    ]


@pytest.mark.parametrize("width", [1, 3, 8, 16])
def test_matches_brute_force_with_ties_and_skewed_codes(table, prose, width):
    hot_code = prose.randbytes(width)
    codes = [
        (vec_id, prose.randbytes(width) if vec_id % 3 else hot_code)
        for vec_id in range(1500)
    ]
    query_codes = codes[::20] + [(9999, prose.randbytes(width))]
    result_df = find_nearest_codes(
        table(CODES_SCHEMA, *query_codes),
        table(CODES_SCHEMA, *codes),
        7,
        shard_codes=600,
    )
    assert rows(result_df) == brute_force_knn(query_codes, codes, 7)


def test_edge_case_rows(table):
    codes = [
        (1, b"\x01"),
        (1, b"\x01"),
        (1, b"\xff"),
        (2, b"\x01\x03"),
        (3, None),
        (None, b"\x01"),
    ]
    codes = table(
        f"{CODES_SCHEMA}, shard int, rank int", *((*code, 0, 0) for code in codes)
    )
    actual = rows(find_nearest_codes(codes, codes))
    assert actual == [(1, 1, 1, 0), (1, 2, 2, 2), (2, 1, 2, 0), (2, 2, 1, 2)]
    assert find_nearest_codes(codes, table(CODES_SCHEMA)).isEmpty()
    assert find_nearest_codes(table(CODES_SCHEMA), codes).isEmpty()


def test_binarises_embeddings_by_sign(table):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0], None, [], [1.0] * 9]
    result_df = binarise_embeddings(
        table("vec_id long, embedding array<float>", *enumerate(vectors))
    )
    assert rows(result_df) == [(0, b"\x84"), (1, None), (2, None), (3, b"\xff\x80")]


def test_sample_has_full_recall(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, sql.NEAREST_EMBEDDINGS)
