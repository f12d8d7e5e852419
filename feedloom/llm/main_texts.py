"""Main text extraction for web pages, using wrappers inferred from all pages of each host."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, pmod, regexp_extract, xxhash64

from feedloom.llm.articles import extract_article_text
from feedloom.llm.batches import (
    Columns,
    with_computed_columns,
    iter_chunks,
    map_batches,
    unique_column_name,
)
from feedloom.llm.html_tree import parse
from feedloom.llm.words import sanitize_utf8
from feedloom.llm.wrappers import Term
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize

# Number of salt buckets per host in the first stage of merging the per-task wrappers.
_NUM_SALTS = 64

# A task flushes its wrappers after processing this much input, which bounds its memory usage.
_FLUSH_BYTES = 2**23

_MERGES_PER_PRUNING = 64


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` from the ``html`` of all its pages.

    Pages are never shuffled. Each task builds partial wrappers from the pages it reads, and these
    are merged in two stages, so even a host with a third of all pages does not cause task skew.
    Pages with no host in their ``url``, or with null or empty ``html``, are ignored.
    """
    schema = "host string, wrapper string"
    valid_pages = pages.select(_url_host().alias("host"), "html").where(
        "host != '' AND html != ''"
    )
    partial_wrappers = map_batches(
        valid_pages, partial(_generalize_wrappers, _infer_page_wrapper), schema
    )

    def merge_wrappers(wrappers: DataFrame, *keys: Column | str) -> DataFrame:
        sorted_wrappers = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        return map_batches(
            sorted_wrappers, partial(_generalize_wrappers, Term.from_json), schema
        )

    return merge_wrappers(
        merge_wrappers(
            partial_wrappers, "host", pmod(xxhash64("wrapper"), lit(_NUM_SALTS))
        ),
        "host",
    )


def extract_main_texts(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each page's article ``text`` and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader
    comments are removed. HTML entities are decoded, and blocks and words are joined by one space.

    ``wrappers`` is the output of ``infer_wrappers`` and is inferred from ``pages`` by default. If a
    page's host has no wrapper or its ``url`` is null, a wrapper is inferred from that page alone.
    The text is empty if ``html`` is null, empty or has no article. Ties between equally weighted
    blocks go to the first block. Duplicate input rows produce duplicate output rows.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    host_wrappers = wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)
    joined = lookup_join(
        pages.withColumn(host_col, _url_host()), host_wrappers, [host_col], "left"
    )
    keep = pages.columns if keep is None else keep
    return with_computed_columns(
        joined,
        ["html", wrapper_col],
        _extract_articles,
        "text string, n_chars bigint",
        keep,
    )


def _url_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract("url", host_pattern, 1))


def _infer_page_wrapper(html: str) -> Term:
    return Term.of(parse(html))


def _generalize_wrappers(
    read: Callable[[str], Term], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge (host, source) rows into wrappers via ``read``; sorted input yields one per host."""
    wrappers: dict[str, Term] = {}
    chars_since_flush = 0

    def flush(hosts: list[str]) -> Columns:
        for host in hosts:
            wrappers[host].forget_rarest()
        return hosts, [wrappers.pop(host).to_json() for host in hosts]

    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
        hosts, sources = (sanitize_utf8(column).to_pylist() for column in chunk.columns)
        for i, (host, term) in enumerate(zip(hosts, map(read, sources))):
            if wrappers.setdefault(host, term) is not term:
                wrappers[host].generalize(term)
            if i % _MERGES_PER_PRUNING == 0:
                wrappers[host].forget_rarest()
        chars_since_flush += sum(map(len, sources))
        if chars_since_flush > _FLUSH_BYTES:
            yield flush([host for host in wrappers if host != hosts[-1]])
            chars_since_flush = 0
    yield flush(list(wrappers))


def _extract_articles(pages: pa.Array, wrappers: pa.Array) -> Columns:
    texts = []
    for html, wrapper in zip(sanitize_utf8(pages).to_pylist(), wrappers.to_pylist()):
        page = parse(html)
        texts.append(
            extract_article_text(
                page, _read_wrapper(wrapper) if wrapper else Term.of(page)
            )
        )
    return texts, [len(text) for text in texts]


@lru_cache(128)
def _read_wrapper(wrapper: str) -> Term:
    return Term.from_json(wrapper)
