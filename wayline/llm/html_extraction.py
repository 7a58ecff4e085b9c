"""Extract the main text of web pages by removing each site's template.

The first pass hashes the subtrees of every page, and Spark counts them per host.
The second pass removes those that recur across many of the host's pages.
Boilerplate that varies between pages, such as adverts and reader comments, cannot
be detected by frequency and is recognised by its markup, as is the boilerplate of
a host with too few pages to infer a template.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from wayline.llm.corpus import text_or_empty
from wayline.llm.html_page import Page, ContentLevel
from wayline.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    iter_rows,
    materialize_and_free_shuffle,
)
from wayline.operators.copies import split_by_candidate_keys
from wayline.operators.skew import skew_aware_join
from wayline.session import repartition_if_small

_BLOCK_BYTES = 8 * 2**20
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Sentinel hash added to every page, so its count is the host's page count. Real hashes are non-negative.
_ANY_PAGE = -1


class RecurrenceThreshold(NamedTuple):
    """The frequency at which a subtree is considered part of a host's template.

    It must occur on at least `pages` pages, and reach either the fraction `share` of the host's pages or the
    absolute count `enough`. Pages with the same main text count once.
    """

    pages: int
    share: float
    enough: float = math.inf


# A menu or notice may appear in only one small section of a site, however large the rest of the site is.
# Articles quote and share passages, so a subtree inside an article or the main element is removed only if nearly
# every page has it.
TEMPLATE_RULE = {
    ContentLevel.LINKS: RecurrenceThreshold(pages=3, share=0.01, enough=100),
    ContentLevel.TEXT: RecurrenceThreshold(pages=3, share=0.3, enough=100),
    ContentLevel.CONTENT: RecurrenceThreshold(pages=5, share=0.8),
}


class Templates(NamedTuple):
    """Lookup tables that map a subtree hash to the highest content level at which the subtree is removed.

    `by_host` holds the `template` of each `host`. Each entry occurs on a minimum fraction
    of the pages, so the template's size is bounded by that of the host's average page.

    The number of subtrees that meet only the absolute count is unbounded per host, so `by_page` holds, per `host`
    and `page`, a `section_template` of just those on that page. It is None if no host has such a subtree.
    """

    by_host: DataFrame
    by_page: DataFrame | None


def find_site_templates(
    pages: DataFrame,
    thresholds: Mapping[ContentLevel, RecurrenceThreshold] = TEMPLATE_RULE,
) -> Templates:
    """Find the subtrees whose frequency on their host meets `thresholds`."""
    hashes = map_batches(
        _with_hosts(pages)
        .filter("host != ''")
        .select("host", _page_content_key(), "html"),
        _hash_subtrees,
        "host string, page long, main_text long, subtrees map<long, int>",
    )
    with materialize_and_free_shuffle(hashes, "page-hashes") as page_hashes:
        subtree = explode(array_append(map_keys("subtrees"), _ANY_PAGE)).alias(
            "subtree"
        )
        occurrences = page_hashes.rows.select("host", "main_text", subtree)
        counts = occurrences.groupBy("host", "subtree").agg(
            count_distinct("main_text").alias("pages")
        )
        with materialize_and_free_shuffle(
            counts.filter(col("pages") >= min(thresholds.values()).pages), "subtrees"
        ) as recurring:
            removal_levels = _apply_template_rule(recurring.rows, thresholds)
            by_host = (
                removal_levels.filter("by_share > 0")
                .groupBy("host")
                .agg(_collect_subtree_map("by_share").alias("template"))
            )
            sections = removal_levels.filter("by_count > by_share").select(
                "host", "subtree", "by_share", "by_count"
            )
            with materialize_and_free_shuffle(sections, "sections") as section_subtrees:
                by_page = (
                    _find_section_templates(page_hashes.rows, section_subtrees.rows)
                    if section_subtrees.count
                    else None
                )
            return Templates(
                materialize_and_free_shuffle(by_host, "templates").rows, by_page
            )


def extract_main_text(
    pages: DataFrame,
    thresholds: Mapping[ContentLevel, RecurrenceThreshold] = TEMPLATE_RULE,
) -> DataFrame:
    """Extract the main text of each page, returning one row per input row.

    The columns are `page_id`, `url`, `text`, `n_chars` and `n_template_elements`
    (the number removed). The text is the page's remaining blocks in order, one per
    line, with character references decoded and whitespace collapsed to single spaces.

    Null html gives empty text, and long or deeply nested pages are parsed in full.
    A page whose url is null or has no host gets no template. Null ids are preserved.
    Duplicate rows get the same text and count only once in template detection.
    Other columns are ignored, and an empty table gives an empty result.
    """
    templates = find_site_templates(pages, thresholds)
    df = _with_hosts(pages)
    if templates.by_page is None:
        df = df.withColumn("section_template", lit(None).cast("map<long, int>"))
    else:
        candidates, non_candidates = split_by_candidate_keys(
            df.select("*", _page_content_key()), templates.by_page, "page"
        )
        candidates = skew_aware_join(
            candidates, templates.by_page, ["host", "page"], "left"
        )
        df = candidates.unionByName(non_candidates, allowMissingColumns=True).drop(
            "page"
        )
    # Sample the join keys from a host-only projection to avoid reading the html.
    hosts = pages.select(_extract_host().alias("host"))
    df = skew_aware_join(df, templates.by_host, ["host"], "left", keys_from=hosts)
    texts = map_batches(
        df,
        _extract_text_batches,
        "page_id long, url string, text string, n_template_elements long",
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_elements",
    )


def _extract_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _page_content_key() -> Column:
    """Hash the host and html into a key shared only by duplicate pages, regardless of id or url."""
    return xxhash64("host", "html").alias("page")


def _with_hosts(pages: DataFrame) -> DataFrame:
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    return repartition_if_small(
        pages.select(
            page_id,
            url,
            text_or_empty("html").alias("html"),
            _extract_host().alias("host"),
        )
    )


def _apply_template_rule(
    subtree_counts: DataFrame, thresholds: Mapping[ContentLevel, RecurrenceThreshold]
) -> DataFrame:
    """Compute, per `host` and `subtree`, the highest content level removed `by_share` and `by_count` (0 if none)."""
    is_host_total = col("subtree") == _ANY_PAGE
    page_count = col("pages")
    host_totals = subtree_counts.filter(is_host_total).select(
        "host", page_count.alias("host_pages")
    )
    by_share = by_count = lit(0)
    for level, threshold in thresholds.items():
        eligible_level = when(page_count >= threshold.pages, int(level))
        by_share = greatest(
            by_share,
            when(page_count >= col("host_pages") * threshold.share, eligible_level),
        )
        by_count = greatest(
            by_count, when(page_count >= threshold.enough, eligible_level)
        )
    counts_with_totals = skew_aware_join(
        subtree_counts.filter(~is_host_total).select("subtree", "host", "pages"),
        host_totals,
        ["host"],
    )
    return counts_with_totals.withColumns({"by_share": by_share, "by_count": by_count})


def _find_section_templates(
    page_hashes: DataFrame, section_subtrees: DataFrame
) -> DataFrame:
    """Collect the subtrees that meet the count threshold but not the share threshold, for each page that has any."""
    occurrences = page_hashes.select(
        "page", "host", explode("subtrees").alias("subtree", "standing")
    )
    removable = skew_aware_join(
        occurrences, section_subtrees, ["host", "subtree"]
    ).filter("by_share < standing AND standing <= by_count")
    return materialize_and_free_shuffle(
        removable.groupBy("host", "page").agg(
            _collect_subtree_map("by_count").alias("section_template")
        ),
        "templates",
    ).rows


def _collect_subtree_map(level_column: str) -> Column:
    return map_from_entries(collect_set(struct("subtree", level_column)))


def _hash_subtrees(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", _BLOCK_BYTES):
        text_hashes, subtrees = [], []
        for (html,) in iter_rows([batch], "html"):
            page = Page(html)
            text_hashes.append(xxh3_64_intdigest(page.main_text([]).encode()) >> 1)
            subtrees.append(list(page.subtrees().items()))
        subtree_maps = pa.array(subtrees, pa.map_(pa.int64(), pa.int32()))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": batch["page"],
                "main_text": text_hashes,
                "subtrees": subtree_maps,
            }
        )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", _BLOCK_BYTES):
        texts, removed_counts, host_templates = [], [], {}
        rows = iter_rows([batch], "html", "host", "section_template")
        for (html, host, section_template), template in zip(rows, batch["template"]):
            if host not in host_templates:
                host_templates[host] = dict(template.as_py() or ())
            page = Page(html)
            elements = page.template_elements(
                host_templates[host] | dict(section_template)
                if section_template
                else host_templates[host]
            )
            texts.append(page.main_text(elements))
            removed_counts.append(len(elements))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "n_template_elements": removed_counts,
            }
        )
