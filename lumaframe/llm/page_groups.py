"""Serialize parsed pages to rows and count repeats within a task-sized group from one host."""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lumaframe.batches import flatten_values, lengths
from lumaframe.llm.html_blocks import Block, Page, parse_page, stable_hash
from lumaframe.llm.suffix_array import TokenStream, token_hashes
from lumaframe.llm.words import sizes_to_offsets, offsets_to_segment_ids

# Minimum number of distinct pages for a substring to count as a repeat, regardless of host size.
MIN_REPEAT_PAGES = 2
# Minimum number of pages for a repeat to be widespread. Below this, articles may overlap by chance.
WIDESPREAD_PAGES = 8
# A block's support is the largest n such that repeats found on at least n pages cover this
# fraction of its words.
MIN_COVERAGE_RATIO = 0.7
# Split among the pages that share a word. Integer weights keep sums independent of order.
_WORD_WEIGHT = 1 << 16

PARSED_PAGE_SCHEMA = (
    "lines binary, slots array<bigint>, outline binary, gist bigint, version bigint"
)

# Per-slot counters are keyed by the slot XOR one of these metric ids. Slot 0 is the host itself.
_PAGES, _UNIQUE_WORDS, _REPEATED_WORDS, _ORIGINALITY = range(1, 5)


class Counts(NamedTuple):
    """Integer counts indexed by distinct 64-bit ``keys``."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, values: np.ndarray) -> "Counts":
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.zeros(len(unique_keys), np.int64)
        np.add.at(totals, inverse, values)
        return cls(unique_keys, totals)


@dataclass(frozen=True)
class HostRepeatStats:
    """Host-level repeat statistics for one group of pages.

    For each page and block, ``support`` counts the host's pages that repeat the block anywhere.
    ``slot_support`` counts those that repeat it in the same slot, for widespread repeats only.
    """

    support: list[np.ndarray]
    slot_support: list[np.ndarray]
    tallies: dict[int, int]

    @property
    def n_pages(self) -> int:
        return self.tallies[_PAGES]

    def unique_words_in_slot_of(self, block: Block) -> int:
        return self._tally(block, _UNIQUE_WORDS)

    def pages_with_slot_of(self, block: Block) -> int:
        return self._tally(block, _PAGES)

    def originality_of_slot_of(self, block: Block) -> int:
        """Return the amount of text in the block's slot, counting cross-page repeats only once."""
        return self._tally(block, _ORIGINALITY)

    def repeats_fill_slot_of(self, block: Block) -> bool:
        return self._tally(block, _REPEATED_WORDS) > self._tally(block, _UNIQUE_WORDS)

    def headlines_vary_in_slot_of(self, block: Block) -> bool:
        return self._tally(block, stable_hash(f"<h1> {block.text}")) < self._tally(
            block, _PAGES
        )

    def _tally(self, block: Block, metric_id: int) -> int:
        return self.tallies.get(block.element.slot ^ metric_id, 0)


def pack_pages(htmls: pa.Array) -> dict:
    """Parse HTML into the ``PARSED_PAGE_SCHEMA`` columns, keeping only an outline of the markup.

    Each line holds a block's tag and text. Lines are zlib-compressed because Spark's own codec
    compresses prose poorly. Duplicates of an article share a ``gist`` (article fingerprint), and
    pages with identical HTML share a ``version`` (content hash).
    """
    lines = []
    slots = []
    outlines = []
    fingerprints = []
    versions = []
    for html in htmls.to_pylist():
        page = parse_page(html)
        visible_text = "".join(
            f"<{block.element.tag}> {block.text}\n" for block in page.blocks
        )
        lines.append(zlib.compress(visible_text.encode()))
        slots.append([block.element.slot for block in page.blocks])
        outlines.append(page.outline())
        fingerprints.append(_article_fingerprint(page))
        versions.append(stable_hash(html))
    return {
        "lines": pa.array(lines, pa.binary()),
        "slots": pa.array(slots, pa.list_(pa.int64())),
        "outline": pa.array(outlines, pa.binary()),
        "gist": pa.array(fingerprints, pa.int64()),
        "version": pa.array(versions, pa.int64()),
    }


def unpack_pages(pages: pa.Table) -> list[Page]:
    return [
        Page.from_outline(
            outline,
            [line.partition(b" ")[2].decode() for line in _decompress_lines(lines)],
        )
        for outline, lines in zip(
            pages["outline"].to_pylist(), pages["lines"].to_pylist()
        )
    ]


def get_canonical_versions(pages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``gist`` and its minimum ``version``, which represents all its duplicates."""
    by_fingerprint = pages.select(["gist", "version"]).group_by(
        "gist", use_threads=False
    )
    min_versions = by_fingerprint.aggregate([("version", "min")])
    return min_versions["gist"].to_numpy(), min_versions["version_min"].to_numpy()


class PageGroup:
    """The concatenated tokens of a group of pages.

    Only pages selected by the ``is_counted`` mask contribute to support.
    """

    def __init__(self, pages: pa.Table, min_repeat: int):
        self._pages = pages
        self._lines = b"".join(map(zlib.decompress, pages["lines"].to_pylist()))
        data = np.frombuffer(self._lines, np.uint8)
        ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        starts = np.append(0, ends + 1)
        self._page_blocks = sizes_to_offsets(lengths(pages["slots"]))
        self._block_tokens = np.append(0, np.flatnonzero(data[ends] == ord("\n")) + 1)
        tokens = token_hashes(self._lines, starts[:-1], ends)
        self._stream = TokenStream(
            tokens, self._block_tokens[self._page_blocks], min_repeat
        )

    def anchors(self) -> np.ndarray:
        """Return anchor hashes. Two groups have an anchor in common for each shared substring."""
        return self._stream.anchors()

    def pages_with(self, versions: np.ndarray) -> np.ndarray:
        """Return a mask selecting one page for each of ``versions`` present in this group."""
        local_versions, first_indices = np.unique(
            self._pages["version"].to_numpy(), return_index=True
        )
        is_counted = np.zeros(len(self._pages), bool)
        is_counted[first_indices] = np.isin(local_versions, versions)
        return is_counted

    def count(
        self, is_counted: np.ndarray, is_candidate: Callable | None = None
    ) -> Counts:
        """Count the pages per repeat, and per substring whose anchor passes ``is_candidate``."""
        substrings, anchors, support = self._stream.count_substrings(is_counted)
        mask = (support >= MIN_REPEAT_PAGES) | (
            is_candidate(anchors) if is_candidate else False
        )
        return Counts(substrings[mask], support[mask])

    def tally(
        self, is_counted: np.ndarray, repeats: Counts
    ) -> tuple[np.ndarray, Counts]:
        """Compute per-block support and this group's partial counts from the host's ``repeats``.

        The counts are per slot: pages, words by category, and pages containing each headline
        and each widespread repeat in that slot.
        """
        support = self._stream.spread(self._stream.look_up(*repeats))
        slots = self._block_slots
        repeated_words = self._sum_over_words(support > 0)
        lines = self._lines.split(b"\n")
        headline_indices = [
            i for i, line in enumerate(lines) if line.startswith(b"<h1> ")
        ]
        headlines = [lines[i].decode() for i in headline_indices]
        headline_keys = slots[headline_indices] ^ np.array(
            [*map(stable_hash, headlines)], np.int64
        )
        block_page_ids = offsets_to_segment_ids(self._page_blocks)
        is_widespread = repeats.values >= WIDESPREAD_PAGES

        def deduplicate_per_page(
            keys: np.ndarray, page_ids: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            keys, page_ids = np.unique(np.stack([keys, page_ids]), axis=1)
            return keys, is_counted[page_ids]

        partial_counts = [
            ([_PAGES], [is_counted.sum()]),
            deduplicate_per_page(slots ^ _PAGES, block_page_ids),
            deduplicate_per_page(headline_keys, block_page_ids[headline_indices]),
            (slots ^ _UNIQUE_WORDS, self._words - repeated_words),
            (slots ^ _REPEATED_WORDS, repeated_words),
            (
                slots ^ _ORIGINALITY,
                self._sum_over_words(_WORD_WEIGHT // np.maximum(support, 1)),
            ),
            self._stream.count_listed(
                repeats.keys[is_widespread], is_counted, self._token_slots
            ),
        ]
        return self._block_support(support), Counts.summed(
            *map(np.concatenate, zip(*partial_counts))
        )

    def evidence(self, support: np.ndarray, host_counts: Counts) -> HostRepeatStats:
        """Build this group's repeat statistics from per-block ``support`` and ``host_counts``."""
        slot_support = self._stream.spread(
            self._stream.look_up(*host_counts, self._token_slots)
        )
        split_points = self._page_blocks[1:-1]
        by_page = (
            np.split(block_values, split_points)
            for block_values in (support, self._block_support(slot_support))
        )
        return HostRepeatStats(
            *by_page, dict(zip(host_counts.keys.tolist(), host_counts.values.tolist()))
        )

    @property
    def _words(self) -> np.ndarray:
        return np.diff(self._block_tokens) - 1

    @cached_property
    def _block_slots(self) -> np.ndarray:
        return np.asarray(flatten_values(self._pages["slots"]))

    @property
    def _token_slots(self) -> np.ndarray:
        return np.repeat(self._block_slots, np.diff(self._block_tokens))

    def _sum_over_words(self, token_values: np.ndarray) -> np.ndarray:
        # A block's tag token is used for matching repeats but doesn't count as a word.
        tag_positions = self._block_tokens[:-1]
        return (
            np.add.reduceat(token_values, tag_positions, dtype=np.int64)
            - token_values[tag_positions]
        )

    def _block_support(self, token_support: np.ndarray) -> np.ndarray:
        is_covered = token_support > 0
        is_covered[self._block_tokens[:-1]] = False
        covered = np.flatnonzero(is_covered)
        offsets = np.searchsorted(covered, self._block_tokens)
        support_desc = token_support[covered][
            np.lexsort((-token_support[covered], offsets_to_segment_ids(offsets)))
        ]
        cutoff_indices = (
            offsets[:-1]
            + np.ceil(MIN_COVERAGE_RATIO * self._words).astype(np.int64)
            - 1
        )
        return np.append(support_desc, 0)[
            np.where(cutoff_indices < offsets[1:], cutoff_indices, -1)
        ]


def _decompress_lines(lines: bytes) -> list[bytes]:
    return zlib.decompress(lines).split(b"\n")[:-1]


def _article_fingerprint(page: Page) -> int:
    """Hash the headlines and longest content block to identify duplicates of an article."""
    texts = [block.text for block in page.blocks if not block.element.is_furniture]
    headlines = [block.text for block in page.blocks if block.element.tag == "h1"]
    return stable_hash("\n".join([*headlines, max(texts, key=len, default="")]))
