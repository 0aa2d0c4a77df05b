"""Detect and drop documents that contain benchmark text, allowing for wording or format changes."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode_outer,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from countinghouse.llm.qgrams import MatchConfig, PassageIndex
from countinghouse.llm.tasks import map_column, broadcast_model
from countinghouse.sources.scratch import materialize

# Approximate number of benchmark characters per index, at about 60 bytes of memory per character.
MAX_INDEX_CHARACTERS = 2_000_000
SLICE_BYTES = 1 << 20

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, start: long, end: long, edits: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    match_config: MatchConfig = MatchConfig(),
    index_characters: int = MAX_INDEX_CHARACTERS,
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and the sorted ``matches`` in its ``text``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match holds the item id, the character
    span from ``start`` to ``end`` covering the item's passages in the document (accurate to within
    the edit budget), and the minimum ``edits`` across those passages. The benchmark is indexed and
    broadcast in blocks of about ``index_characters``, and each block is searched against every full
    text without shuffling the texts.

    Null and empty texts on either side never match, and an empty benchmark flags no documents. Rows
    with the same id, including null, are aggregated together. Other columns are ignored.
    """
    indexes = _build_passage_indexes(benchmark, match_config, index_characters)
    match_dfs = [
        materialize(_search(docs, index, "doc_id"), "matches") for index in indexes
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .select("doc_id", explode_outer("matches").alias("match"))
        .groupBy("doc_id")
        .agg(
            (count("match") > 0).alias("contaminated"),
            sort_array(collect_set("match")).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    match_config: MatchConfig = MatchConfig(),
    index_characters: int = MAX_INDEX_CHARACTERS,
) -> DataFrame:
    """Drop rows whose own text has a match in :func:`find_contamination`, preserving all columns."""
    clean_docs = docs.select(struct("*").alias("row"))
    for block_id, index in enumerate(
        _build_passage_indexes(benchmark, match_config, index_characters)
    ):
        # Materialise the remaining rows between blocks so executors hold only one index at a time.
        clean_docs = materialize(clean_docs, "clean") if block_id else clean_docs
        with_matches = _search(clean_docs.select("row", "row.text"), index, "row")
        clean_docs = with_matches.filter(size("matches") == 0).select("row")
    return clean_docs.select("row.*")


def _build_passage_indexes(
    benchmark: DataFrame, match_config: MatchConfig, index_characters: int
) -> Iterator[PassageIndex]:
    items = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    block_count = (
        items.agg(F.sum(length("text"))).first()[0] or 0
    ) // index_characters + 1
    for block_id in range(block_count):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(block_count)) == block_id
        ).toArrow()
        yield PassageIndex(
            block["item_id"].to_pylist(), block["text"].to_pylist(), match_config
        )


def _search(docs: DataFrame, index: PassageIndex, keep_column: str) -> DataFrame:
    broadcast_index = broadcast_model(docs.sparkSession, index)
    return map_column(
        docs,
        "text",
        lambda texts: [broadcast_index.value.search(texts)],
        _MATCHES_SCHEMA,
        [keep_column],
        SLICE_BYTES,
    )
