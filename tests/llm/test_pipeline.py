import pytest

import corpus_pipeline
from countinghouse.llm import queries
from countinghouse.llm.bpe import BytePairCodec, decode_ids
from countinghouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from countinghouse.sources.store import open_store
from tests.support import Stopped, rows, fail_after_version_write, write_tables


def test_applies_all_stages_and_resumes_after_failure(spark, prose, tmp_path):
    def generate_toxic_text():
        # "snarfle" is a made-up placeholder for a toxic word.
        return " snarfle ".join(prose.text(15) for _ in range(4))

    original = prose.words(200)
    passage = prose.text(60)
    benchmark_item = prose.text(40)
    texts = {doc_id: prose.text(60) for doc_id in range(200)} | {
        doc_id: generate_toxic_text() for doc_id in range(200, 221)
    }
    texts |= {
        300: " ".join(original),
        301: prose.changed(original, 1),
        302: " ".join(original),
    }
    texts |= {310: f"{prose.text(90)}<{passage}>", 311: f"before[{passage}]after"}
    texts |= {320: f"{prose.text(30)} {benchmark_item}", 330: None, 331: ""}
    tables = {
        DOCUMENTS: [
            (doc_id, text, "en", None, len(text or ""))
            for doc_id, text in texts.items()
        ],
        LABELS: [(doc_id, int(doc_id >= 200)) for doc_id in range(220)],
        BENCHMARK: [(1, benchmark_item)],
    }
    input_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")
    store = open_store(spark, output_dir, "corpus")
    with fail_after_version_write("near_dedup", 1), pytest.raises(Stopped):
        corpus_pipeline.run(spark, input_dir, output_dir)
    tokens_df = corpus_pipeline.run(spark, input_dir, output_dir, resume=True)
    assert store.superseded("toxicity") == []

    remaining_ids = set(texts)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(200, 221), [301, 302], [], [320]]
    ):
        remaining_ids -= set(dropped_ids)
        assert store.read(stage_name).schema == DOCUMENTS.schema
        assert {
            doc_id for (doc_id,) in rows(store.read(stage_name), "doc_id")
        } == remaining_ids
    assert (311, 13) in rows(store.read("suffix_dedup"), "doc_id", "n_chars")
    texts[311] = "before[]after"
    codec = BytePairCodec.from_file(queries.get_tokenizer_path(queries.RANK_FILE))
    assert dict(rows(decode_ids(tokens_df, codec))) == {
        doc_id: (texts[doc_id] or "").encode() for doc_id in remaining_ids
    }


def test_empty_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path, {DOCUMENTS: [], LABELS: [], BENCHMARK: []})
    tokens_df = corpus_pipeline.run(spark, input_dir)
    assert tokens_df.columns == ["doc_id", "ids", "n_tokens"] and tokens_df.isEmpty()
