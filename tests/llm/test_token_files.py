import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from countinghouse.llm import queries
from countinghouse.llm.token_files import ParquetLayout, TokenFiles, write_token_files
from tests.llm.support import generate_edge_case_texts
from tests.support import plan_text, rows, settings, sql_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def vocabulary():
    return queries.get_tokenizer_path(queries.TOKENIZER_FILE)


def encode_sequentially(tokenizer_path, docs, end_id=0):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    offset = 0
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_documents_are_stored_in_order(spark, corpus, prose, tmp_path, name):
    texts = [
        None,
        "",
        "a <|endoftext|> b",
        prose.text(30_000),
        *generate_edge_case_texts(prose, 2000),
    ]
    docs = [(None, "no id"), *enumerate(texts), (9999, "a"), (9999, "a"), (9999, "b")]
    tokenizer_path = queries.get_tokenizer_path(name)
    shuffled_df = corpus(*prose.sample(docs, len(docs)))
    with settings(spark, NO_COALESCE_SETTINGS):
        token_files = write_token_files(
            shuffled_df, tokenizer_path, str(tmp_path), end_id=7
        )
    assert rows(token_files.documents()) == encode_sequentially(
        tokenizer_path, docs, end_id=7
    )


@pytest.mark.parametrize(
    "encoding, written_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_is_applied_to_written_files(
    corpus, prose, tmp_path, vocabulary, encoding, written_as
):
    docs = list(enumerate(prose.text(200) for _ in range(600)))
    layout = ParquetLayout(encoding, row_group_bytes=100_000, page_rows=32)
    token_files = write_token_files(corpus(*docs), vocabulary, str(tmp_path), 0, layout)
    assert rows(token_files.documents()) == encode_sequentially(vocabulary, docs)

    metadata = pq.read_metadata(min(tmp_path.glob("tokens/*.parquet")))
    ids_column = metadata.row_group(0).column(metadata.schema.names.index("element"))
    assert metadata.num_row_groups > 2 and written_as in ids_column.encodings
    assert (
        ids_column.has_offset_index and metadata.row_group(0).column(0).has_column_index
    )


def test_selective_reads_use_column_pruning_and_predicate_pushdown(
    spark, corpus, prose, tmp_path, vocabulary
):
    docs = list(enumerate(prose.text(10) for _ in range(80)))
    with settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        token_files = write_token_files(corpus(*docs), vocabulary, str(tmp_path), 0)
        assert "ids" not in plan_text(
            token_files.documents().select("doc_id", "start", "n_tokens")
        )
        assert "EqualTo(doc_id,3)" in plan_text(
            token_files.documents().filter("doc_id = 3")
        )
        assert "GreaterThan(end_offset" in plan_text(token_files.token_range(500, 600))
    all_tokens = [
        token for *_, ids in encode_sequentially(vocabulary, docs) for token in ids
    ]
    for start, stop in (
        (0, 1),
        (5, 5),
        (333, 1500),
        (len(all_tokens) - 3, 10**12),
        (10**9, 10**10),
    ):
        chunks = rows(token_files.token_range(start, stop), "start", "ids")
        assert [token for _, ids in chunks for token in ids] == all_tokens[start:stop]


def test_incomplete_store_raises_and_empty_store_is_readable(
    spark, corpus, tmp_path, vocabulary
):
    with pytest.raises(LookupError):
        TokenFiles(spark, str(tmp_path))
    assert (
        write_token_files(corpus(), vocabulary, str(tmp_path), 0).documents().isEmpty()
    )


def test_sample_checksums_match_sequential_encoding(spark, sample_dir, vocabulary):
    docs = sql_rows(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    assert rows(queries.store_tokens(spark, sample_dir)) == [
        (*doc_metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *doc_metadata, ids in encode_sequentially(vocabulary, docs)
    ]
