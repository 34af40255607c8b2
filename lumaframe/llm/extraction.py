"""Extract the main text of web pages by removing the boilerplate repeated across each host.

The visible tokens of a host's pages are concatenated, and a suffix array finds the substrings that
distinct pages share. Repetition alone would remove syndicated articles and keep one-off comments,
so it is combined with markup signals:

- Text repeated on most of the host's pages is boilerplate regardless of position. So is text in a
  template slot, if most pages with that slot repeat it there.
- In a slot dominated by repeated text, such as rotating ads, the repeated blocks are boilerplate,
  unless the slot holds the article's headline or body. Its unique blocks are kept.
- Inside a semantically marked article, these two rules apply only to widespread repeats.
- Without semantic markup, the article is located from the slots with the most unique text.
- Content marked up as a menu, footer, ad or comment is removed even if it is unique.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    greatest,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from lumaframe.batches import expand_struct
from lumaframe.llm.columns import broadcast_if_small, text_or_empty
from lumaframe.llm.host_repeats import HostJudge
from lumaframe.llm.html_blocks import ARTICLE, MAIN, Block, Element, Page
from lumaframe.llm.page_groups import (
    PARSED_PAGE_SCHEMA,
    MIN_REPEAT_PAGES,
    WIDESPREAD_PAGES,
    HostRepeatStats,
    pack_pages,
    unpack_pages,
)
from lumaframe.llm.words import apply_text_udf
from lumaframe.runtime import materialize, get_shuffle_partitions

# Approximate limits on how much of a host goes into one suffix array.
GROUP_PAGES = 512
GROUP_BYTES = 8 << 20
# Template text appears on at least this fraction of a host's pages, or of the pages with its slot.
TEMPLATE_RATIO = 0.7
# An article body needs at least this fraction of the highest unique word count of any slot.
RICH_SLOT_RATIO = 0.25

# Tags that can be part of an article but never its container.
_BODY_TEXT_TAGS = {"p", "h2", "h3", "h4", "h5", "h6"}
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    min_repeat: int = 6,
    group_pages: int = GROUP_PAGES,
) -> DataFrame:
    """Extract the main text from ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text consists of the article's blocks
    in document order, with character references decoded and whitespace collapsed to single spaces.
    A repeat is a substring of at least ``min_repeat`` tokens that occurs on at least two distinct
    pages of a host, regardless of host size. Hosts with more than ``group_pages`` pages are split
    across tasks, which limits task memory and does not affect the result.

    Each input row produces one output row, including duplicates. Null or empty HTML and pages with
    only boilerplate produce empty text. Copies of an article count as one page, so they keep their
    text. Pages whose URL is null or has no host are classified by markup alone. Long pages are not
    truncated. If slots tie on originality, all are kept in a marked article; otherwise the first
    is used as the body. Other columns are ignored, and an empty input returns no rows.
    """
    if min(min_repeat, group_pages) < 1:
        raise ValueError("sizes must be positive")
    html = text_or_empty("html")
    url_host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    # Pages without a host get a synthetic one. The slash prevents collisions with real hostnames.
    host = when(url_host != "", url_host).otherwise(concat(lit("/"), md5(html)))
    rows = pages.select("page_id", "url", html.alias("html"), host.alias("host"))
    n_bytes = F.sum(octet_length("html"))
    n_parts = ceil(greatest(F.count("*") / group_pages, n_bytes / GROUP_BYTES))
    hosts_df = materialize(
        rows.groupBy("host").agg(n_parts.alias("parts"), n_bytes.alias("bytes"))
    )
    total_bytes, max_parts = (
        hosts_df.agg(F.sum("bytes"), F.max("parts")).fillna(0).first()
    )

    def extract_group(group: pa.Table, evidence: HostRepeatStats) -> pa.Table:
        pages_with_support = zip(
            unpack_pages(group), evidence.support, evidence.slot_support
        )
        texts = [
            _extract_page_text(*page_args, evidence) for page_args in pages_with_support
        ]
        return group.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    schema = f"{rows.select('page_id', 'url').schema.toNullable().toDDL()}, text string"
    n_tasks = max(
        get_shuffle_partitions(pages.sparkSession), total_bytes // GROUP_BYTES
    )
    processor = HostJudge(extract_group, schema, min_repeat, n_tasks)
    large_hosts_df = hosts_df.filter("parts > 1").drop("bytes")
    large_hosts_df = broadcast_if_small(large_hosts_df, octet_length("host") + 32)
    small_host_rows = rows.join(large_hosts_df, "host", "left_anti").withColumn(
        "parts", lit(1).cast("bigint")
    )
    texts_df = processor.of_whole_hosts(_partition_and_parse(small_host_rows))
    if max_parts > 1:
        texts_df = texts_df.union(
            processor.of_split_hosts(
                _partition_and_parse(rows.join(large_hosts_df, "host"))
            )
        )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def _partition_and_parse(rows: DataFrame) -> DataFrame:
    """Assign each page to a ``part`` of its host, and parse it to avoid shuffling raw HTML."""
    assigned_df = rows.withColumn(
        "part", pmod(xxhash64("page_id", "url", "html"), "parts")
    )
    return expand_struct(
        assigned_df, apply_text_udf(pack_pages, PARSED_PAGE_SCHEMA, col("html")), "html"
    )


def _extract_page_text(
    page: Page, support: np.ndarray, slot_support: np.ndarray, evidence: HostRepeatStats
) -> str:
    def is_template(index: int, block: Block) -> bool:
        slot_threshold = max(
            WIDESPREAD_PAGES, TEMPLATE_RATIO * evidence.pages_with_slot_of(block)
        )
        is_sitewide = support[index] >= TEMPLATE_RATIO * evidence.n_pages
        is_menu = block.is_mostly_links and evidence.repeats_fill_slot_of(block)
        return is_sitewide or is_menu or slot_support[index] >= slot_threshold

    blocks = {
        i: block
        for i, block in enumerate(page.blocks)
        if _is_content_candidate(block, evidence)
    }
    if semantic_blocks := _select_semantic_blocks(page, blocks, support):
        blocks = semantic_blocks
    min_support = WIDESPREAD_PAGES if semantic_blocks else MIN_REPEAT_PAGES
    repeated = {
        index: block for index, block in blocks.items() if support[index] >= min_support
    }
    blocks = {
        i: b for i, b in blocks.items() if not (i in repeated and is_template(i, b))
    }
    fillers = {
        index
        for index, block in repeated.items()
        if evidence.repeats_fill_slot_of(block)
    }
    article_blocks = (
        _drop_template_blocks if semantic_blocks else _infer_article_blocks
    )(blocks, fillers, evidence)
    return " ".join(block.text for block in article_blocks)


def _is_content_candidate(block: Block, evidence: HostRepeatStats) -> bool:
    """Return False for boilerplate elements, except for a headline in an article's own header."""
    if not block.element.is_furniture:
        return True
    grandparent = block.element.parent.parent
    if block.element.tag != "h1" or grandparent is None or grandparent.is_furniture:
        return False
    return grandparent.kind in (ARTICLE, MAIN) or evidence.headlines_vary_in_slot_of(
        block
    )


def _select_semantic_blocks(
    page: Page, blocks: dict[int, Block], support: np.ndarray
) -> dict[int, Block]:
    """Return the blocks in the outermost article elements, falling back to the main element.

    Regions with a headline take precedence. Untitled regions are skipped as teasers if the page's
    own headline, or all of its unique text, lies outside them.
    """
    unique_indices = {index for index in blocks if support[index] < MIN_REPEAT_PAGES}
    has_unique_headline = any(
        blocks[index].element.tag == "h1" for index in unique_indices
    )
    for kind in (ARTICLE, MAIN):
        regions: list[Element] = []
        for element in page.elements:
            is_outermost = not regions or element.first >= regions[-1].last
            if element.kind == kind and is_outermost and not element.is_furniture:
                regions.append(element)
        titled_regions = [region for region in regions if region.has_headline]
        spans = (
            range(region.first, region.last) for region in titled_regions or regions
        )
        region_blocks = {
            index: blocks[index] for span in spans for index in span if index in blocks
        }
        are_teasers = (
            has_unique_headline
            or unique_indices
            and unique_indices.isdisjoint(region_blocks)
        )
        if region_blocks and (titled_regions or not are_teasers):
            return region_blocks
    return {}


def _drop_template_blocks(
    blocks: dict[int, Block], fillers: set[int], evidence: HostRepeatStats
) -> list[Block]:
    """Drop a marked article's ``fillers``: repeated blocks in slots dominated by repeated text.

    The headline and the body (the most original slot) are always kept, even if syndicated.
    """
    prose_blocks = [
        b for b in blocks.values() if b.element.tag != "h1" and not b.is_mostly_links
    ]
    max_originality = max(map(evidence.originality_of_slot_of, prose_blocks), default=0)
    return [
        block
        for index, block in blocks.items()
        if index not in fillers
        or block.element.tag == "h1"
        or evidence.originality_of_slot_of(block) == max_originality
    ]


def _infer_article_blocks(
    blocks: dict[int, Block], fillers: set[int], evidence: HostRepeatStats
) -> list[Block]:
    """Infer the article blocks of a page without semantic markup.

    The body is the first slot after the headline with enough unique words. The article spans the
    smallest element enclosing the headline and body, excluding link-heavy blocks and ``fillers``.
    """
    h1_indices = [index for index, block in blocks.items() if block.element.tag == "h1"]
    unique_word_counts = {
        index: evidence.unique_words_in_slot_of(block)
        for index, block in blocks.items()
        if block.element.tag != "h1" and not block.is_mostly_links
    }
    if not unique_word_counts:
        return [blocks[index] for index in h1_indices]
    top_index = max(unique_word_counts, key=unique_word_counts.get)
    headline = [index for index in h1_indices if index < top_index][-1:]
    candidates = (
        i
        for i, count in unique_word_counts.items()
        if count >= RICH_SLOT_RATIO * unique_word_counts[top_index]
    )
    body = blocks[next(index for index in candidates if [index] > headline)].element

    core_indices = {
        *headline,
        *(index for index in blocks if blocks[index].element.slot == body.slot),
    }
    region, first, last = (
        body.parent if body.tag in _BODY_TEXT_TAGS else body,
        min(core_indices),
        max(core_indices),
    )
    while first < region.first or region.last <= last:
        region = region.parent

    def is_content_in_region(index: int, block: Block) -> bool:
        is_boilerplate = block.is_mostly_links or index in fillers
        return region.first <= index < region.last and not is_boilerplate

    return [
        b
        for index, b in blocks.items()
        if index in core_indices or is_content_in_region(index, b)
    ]
