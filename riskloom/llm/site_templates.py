"""Extract the main text of web pages by removing boilerplate repeated across a site.

The first pass hashes each page's subtrees and counts the hashes per host. The second pass removes
recurring subtrees. Counting shuffles only hashes, keyed by (host, hash) with map-side aggregation,
so even a host with a third of all pages does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from riskloom.llm.arrays import text_slices
from riskloom.llm.corpus import as_long, text_or_empty, text_udf
from riskloom.llm.html_content import extract_page_text, subtree_digests
from riskloom.llm.html_tree import parse_page
from riskloom.operators.lookup import join_lookup
from riskloom.workspace import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_RESULT_SCHEMA = "page_id bigint, url string, text string, template_subtrees bigint"


@dataclass(frozen=True)
class TemplateRule:
    """Minimum count and share of a host's distinct pages for a subtree to count as boilerplate.

    Recurring subtrees are removed outside the article; sitewide subtrees are also removed inside
    it. The shares also cap each host's templates at 1 / ``recurring_share`` pages' worth of
    subtrees.
    """

    recurring_pages: int = 2
    recurring_share: float = 0.02
    sitewide_pages: int = 5
    sitewide_share: float = 0.8


def site_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the ``recurring`` and ``sitewide`` subtree hashes for each ``host`` that has any.

    A host's pages with identical subtrees count once, so duplicates are not treated as a template.
    """
    hashed = materialize(
        _with_host(pages)
        .filter("host IS NOT NULL")
        .select(
            "host", text_udf(_hash_subtrees, "array<bigint>")("html").alias("digests")
        )
        .distinct()
    )
    repeated_subtrees = (
        hashed.select("host", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count("*").alias("pages"))
        .filter(col("pages") >= rule.recurring_pages)
    )
    host_page_counts = hashed.groupBy("host").agg(F.count("*").alias("host_pages"))
    share = col("pages") / col("host_pages")
    is_sitewide = (col("pages") >= rule.sitewide_pages) & (share >= rule.sitewide_share)
    return (
        join_lookup(repeated_subtrees, host_page_counts, ["host"])
        .filter(share >= rule.recurring_share)
        .groupBy("host")
        .agg(
            collect_list("digest").alias("recurring"),
            collect_list(when(is_sitewide, col("digest"))).alias("sitewide"),
        )
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Transform ``page_id, url, html`` into ``page_id, url, text, n_chars, template_subtrees``.

    ``text`` contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. A single ``<br>`` becomes a space, and two end a block.

    Null or empty HTML produces empty text. Pages whose URL is null or has no host have no site
    template and are cleaned using their markup only. All rows are preserved, including duplicates
    and rows with a null id. Empty input returns an empty result.
    """
    return (
        join_lookup(_with_host(pages), site_templates(pages, rule), ["host"], "left")
        .mapInArrow(_extract_batches, _RESULT_SCHEMA)
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) n_chars",
            "template_subtrees",
        )
    )


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        as_long("page_id", "page_id"),
        url.alias("url"),
        text_or_empty("html").alias("html"),
        nullif(lower(regexp_extract(url, _HOST, 1)), lit("")).alias("host"),
    )


def _hash_subtrees(htmls: pa.Array) -> pa.Array:
    digests = [subtree_digests(parse_page(html)) for html in htmls.to_pylist()]
    return pa.array(digests, pa.list_(pa.int64()))


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch[rows] for batch in batches for rows in text_slices(batch["html"])
    ):
        results = [
            extract_page_text(parse_page(html.as_py()), *map(_as_set, templates))
            for html, *templates in zip(
                pages["html"], pages["recurring"], pages["sitewide"]
            )
        ]
        yield pa.record_batch(
            {
                "page_id": pages["page_id"],
                "url": pages["url"],
                "text": pa.array([text for text, _ in results], pa.string()),
                "template_subtrees": pa.array(
                    [count for _, count in results], pa.int64()
                ),
            }
        )


def _as_set(digests: pa.ListScalar) -> set[int]:
    return set(digests.values.to_numpy().tolist()) if digests.is_valid else set()
