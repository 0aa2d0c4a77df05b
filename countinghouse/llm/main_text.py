"""Extract the main text of web pages using content paths learned per host.

Single-page heuristics can fail, for example when a short article appears next to a long notice.
Pages on the same site share templates, so each page votes for the path of its best container and
the top-ranked paths are applied to every page of that host.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from countinghouse.llm.page_layout import Page
from countinghouse.llm.tasks import map_batches, map_column, slice_batches
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"


def learn_host_paths(
    pages: DataFrame, max_paths: int = 3, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with its top ``paths``, ordered by votes descending and then by name.

    Each distinct text at a path is one vote, so boilerplate repeated on every page counts once.
    A host has up to ``max_paths`` paths, each with at least ``min_votes`` votes.
    """
    pages_with_host = pages.select(_extract_host().alias("host"), "html").dropna()
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("votes"), "path"))
    return (
        map_column(
            pages_with_host,
            "html",
            _collect_path_votes,
            "path string, wording binary",
            ["host"],
        )
        .dropna()
        .groupBy("host", "path")
        .agg(count_distinct("wording").alias("votes"))
        .filter(col("votes") >= min_votes)
        .withColumn("place", rank)
        .filter(col("place") <= max_paths)
        .groupBy("host")
        .agg(sort_array(collect_list(struct("place", "path"))).path.alias("paths"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``path`` for each row.

    Text comes from the host's highest-ranked path that has text on the page, excluding menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments. Character references
    are decoded and whitespace is collapsed to single spaces. ``paths`` is a stored result of
    :func:`learn_host_paths`; by default it is learned from ``pages``. A title directly before the
    text is included. Comments are detected by name, or as a run of signed posts after the article.

    A page with no host or no matching path falls back to its own best container. Null or empty
    HTML, and pages with no main text, produce an empty text and a null path. Pages are never
    truncated, duplicate rows are preserved, and other columns are ignored.
    """
    if paths is None:
        paths = materialize(learn_host_paths(pages), "paths")
    pages_with_host = pages.select(
        "html", "page_id", "url", _extract_host().alias("host")
    )
    pages_with_paths = lookup_join(pages_with_host, paths, ["host"], "left").select(
        "html", "paths", "page_id", "url"
    )
    schema = (
        StructType([*pages_with_paths.schema.fields[2:]])
        .add("text", "string")
        .add("path", "string")
    )
    return map_batches(pages_with_paths, _extract_text_batches, schema)


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))


def _collect_path_votes(sources: pa.Array) -> list[list]:
    paths, text_hashes = [], []
    for page in map(Page, sources.to_pylist()):
        best_container = page.best()
        paths.append(best_container and best_container.path)
        text_hashes.append(
            best_container
            and xxhash.xxh3_64_digest(page.text([best_container]).encode())
        )
    return [paths, text_hashes]


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        pages = map(Page, batch["html"].fill_null("").to_pylist())
        texts, paths = zip(*map(_extract_page_text, pages, batch["paths"].to_pylist()))
        extracted = {
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, pa.string()),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **extracted}
        )


def _extract_page_text(page: Page, winners: list[str] | None) -> tuple[str, str | None]:
    for path in winners or ():
        if containers := page.at(path):
            return page.text(containers), path
    best_container = page.best()
    return (
        (page.text([best_container]), best_container.path)
        if best_container
        else ("", None)
    )
