"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lumaframe.batches import map_groups
from lumaframe.llm.columns import row_key, text_or_empty, unpack_row
from lumaframe.llm.suffix_automaton import SuffixAutomaton
from lumaframe.llm.words import (
    ASCII_SYMBOLS,
    Words,
    sizes_to_offsets,
    byte_lengths,
    split_words,
    apply_text_udf,
)
from lumaframe.location import Location
from lumaframe.runtime import materialize, resolve_output_folder

# Bytes of benchmark text per automaton. Building an automaton uses about 100x this much memory,
# and the finished automaton uses about 10x.
AUTOMATON_BYTES = 2 << 20
AUTOMATA_PER_PASS = 16

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, longest_match: bigint, item_ids: array<string>>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, clean_text string"
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "longest_match": pa.int64()}
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"item_ids": pa.list_(pa.string())})
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_length: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
    automata_per_pass: int = AUTOMATA_PER_PASS,
) -> DataFrame:
    """Find overlaps between each document and the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    sequence that also occurs in an item is a match if it has at least ``min_length`` words or
    covers at least the fraction ``min_coverage`` of that item. Returns all input rows and columns,
    and adds or replaces:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside any match;
    - ``spans``: the merged matches, as word offsets with their longest match and item IDs;
    - ``item_ids``: the IDs of all matched items, as sorted strings;
    - ``clean_text``: the text with those spans removed.

    Tasks build one suffix automaton per roughly ``automaton_bytes`` of benchmark text and write it
    to the shared folder. Each pass scans the documents against up to ``automata_per_pass``
    automata, and the documents are not shuffled if a single pass is enough. Both settings limit
    task memory and do not affect the result.

    A null text has no words and stays null, and long texts are not truncated. Each row is evaluated
    on its own text, regardless of its ID. Items without words never match, items with a null ID
    match but are not listed, and duplicate item IDs are listed once. Either input may be empty.
    """
    if min_length < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_length must be positive, and min_coverage above 0 and at most 1"
        )
    if min(automaton_bytes, automata_per_pass) < 1:
        raise ValueError("automaton_bytes and automata_per_pass must be positive")
    files = _build_automata(benchmark, min_length, min_coverage, automaton_bytes)
    n_passes = max(1, math.ceil(len(files) / automata_per_pass))

    def scan_pass(pass_index: int, prior_spans: Column) -> Column:
        scanner = _Scanner(files[pass_index::n_passes])
        return apply_text_udf(
            scanner.scan, _RESULT_SCHEMA, text_or_empty("row.text"), prior_spans
        )

    keyed_df = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    prior_spans = lit(None).cast(_SPANS_TYPE)
    if n_passes > 1:
        pass_dfs = [
            materialize(
                keyed_df.select(
                    "row_key", explode(scan_pass(pass_index, prior_spans)["spans"])
                )
            )
            for pass_index in range(1, n_passes)
        ]
        spans_by_row = functools.reduce(DataFrame.union, pass_dfs).groupBy("row_key")
        keyed_df = keyed_df.join(
            spans_by_row.agg(collect_set("col").alias("earlier")), "row_key", "left"
        )
        prior_spans = col("earlier")

    return unpack_row(
        keyed_df.select("row", scan_pass(0, prior_spans).alias("found")),
        n_words=col("found.n_words"),
        n_hit=col("found.n_hit"),
        spans=col("found.spans"),
        item_ids=sort_array(array_distinct(flatten("found.spans.item_ids"))),
        clean_text=coalesce("found.clean_text", "row.text"),
    )


def _build_automata(
    benchmark: DataFrame, min_length: int, min_coverage: float, target_bytes: int
) -> list[Location]:
    """Split the items into partitions of about ``target_bytes`` and write an automaton for each."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items_df = items_df.filter("text != ''").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    partition_id = pmod(
        xxhash64("item_id", "text"), math.ceil(total_bytes / target_bytes)
    )
    folder = resolve_output_folder(benchmark.sparkSession, None, "automata")

    def write_automaton(partition: pa.Table) -> pa.Table:
        file = folder / f"{partition['part'][0]}.arrow"
        _Matcher.of(partition, min_length, min_coverage).write(file)
        return pa.table({"uri": [file.uri]})

    uris_df = map_groups(
        items_df.withColumn("part", partition_id).groupBy("part"),
        write_automaton,
        "uri string",
    )
    return [Location(uri) for (uri,) in sorted(uris_df.collect())]


@dataclass
class _Span:
    start: int
    end: int
    longest_match: int
    item_ids: set[str]


@dataclass(frozen=True)
class _Matcher:
    """A suffix automaton over benchmark items, using word indices in ``vocabulary`` as symbols.

    ``shortest`` holds the smallest match window among the items containing each word. Its last
    entry applies to out-of-vocabulary words.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    shortest: np.ndarray
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, items: pa.Table, min_length: int, min_coverage: float) -> _Matcher:
        words = split_words(items["text"].combine_chunks(), ASCII_SYMBOLS)
        encoded = words.strings.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        word_counts = np.diff(words.bounds)
        windows = np.clip(
            np.ceil(np.round(word_counts * min_coverage, 9)), 1, min_length
        ).astype(int)
        sequences = [
            symbols[start:end].tolist()
            for start, end in itertools.pairwise(words.bounds)
        ]
        min_windows = np.full(len(encoded.dictionary) + 1, min_length, np.int32)
        np.minimum.at(min_windows, symbols, np.repeat(windows, word_counts))
        automaton = SuffixAutomaton.of(sequences, windows.tolist())
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            min_windows,
            automaton,
        )

    def write(self, file: Location) -> None:
        """Serialize the arrays as one Arrow row of lists, so ``read`` can load them zero-copy."""
        arrays = {
            name: getattr(self, name) for name in ("item_ids", "vocabulary", "shortest")
        }
        arrays |= self.automaton._asdict()
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(list_arrays, list(arrays))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write(batch)
        file.write_bytes(sink.getvalue())

    @classmethod
    def read(cls, file: Location) -> _Matcher:
        batch = pa.ipc.open_stream(file.read_buffer()).read_next_batch()
        item_ids, vocabulary, *numeric_arrays = (
            column.values for column in batch.columns
        )
        min_windows, *automaton_arrays = (array.to_numpy() for array in numeric_arrays)
        return cls(
            item_ids, vocabulary, min_windows, SuffixAutomaton(*automaton_arrays)
        )

    def spans(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _Span]]:
        """Yield (text index, merged span) pairs. ``offsets`` delimits the texts in ``words``.

        An out-of-vocabulary word resets the automaton to its root, so only the runs between such
        words are scanned, and only if they are long enough to contain a match window.
        """
        vocab_indices = pc.index_in(
            words.dictionary, value_set=self.vocabulary
        ).fill_null(-1)
        symbols = vocab_indices.take(words.indices).to_numpy()
        is_boundary = np.diff(symbols >= 0, prepend=False, append=False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        min_run_lengths = np.minimum.reduceat(self.shortest[symbols], starts)
        is_candidate = (symbols[starts] >= 0) & (ends - starts >= min_run_lengths)
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        rows = np.searchsorted(offsets, starts, "right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            matches = self._hits(symbols[start:end].tolist(), start - int(offsets[row]))
            yield from ((row, span) for span in _merge_spans(matches))

    def _hits(self, symbols: list[int], offset: int) -> Iterator[_Span]:
        for start, end, match_length, item_indices in self.automaton.hits(symbols):
            item_ids = {self.item_ids[index].as_py() for index in item_indices} - {None}
            yield _Span(offset + start, offset + end, match_length, item_ids)


@dataclass
class _Scanner:
    """Tokenizes texts once and scans them against several automata, loaded lazily from ``files``."""

    files: list[Location]

    @functools.cached_property
    def _matchers(self) -> list[_Matcher]:
        return [_Matcher.read(file) for file in self.files]

    def scan(self, texts: pa.Array, prior_spans: pa.Array) -> dict:
        """Return the result columns for ``texts``, merging in ``prior_spans`` from other passes."""
        words = split_words(texts, ASCII_SYMBOLS)
        spans_by_row = defaultdict(list)
        encoded = words.strings.dictionary_encode()
        for matcher in self._matchers:
            for row, span in matcher.spans(encoded, words.bounds):
                spans_by_row[row].append(span)
        for row in pc.indices_nonzero(prior_spans.is_valid()).to_pylist():
            span_dicts = prior_spans[row].as_py()
            spans_by_row[row] += [
                _Span(**span | {"item_ids": set(span["item_ids"])})
                for span in span_dicts
            ]

        text_offsets = sizes_to_offsets(byte_lengths(texts))
        n_hit = np.zeros(len(texts), np.int64)
        spans = [[]] * len(texts)
        clean_texts = [None] * len(texts)
        for row, row_spans in spans_by_row.items():
            merged, word_offset = (
                _merge_spans(sorted(row_spans, key=lambda span: span.end)),
                words.bounds[row],
            )
            byte_starts = [
                words.starts[word_offset + span.start] - text_offsets[row]
                for span in merged
            ]
            byte_ends = [
                words.ends[word_offset + span.end - 1] - text_offsets[row]
                for span in merged
            ]
            text = texts[row].as_buffer().to_pybytes()
            clean_texts[row] = b"".join(
                text[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, None])
            )
            n_hit[row] = sum(span.end - span.start for span in merged)
            spans[row] = [
                vars(span) | {"item_ids": sorted(span.item_ids)} for span in merged
            ]
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": n_hit,
            "spans": pa.array(spans, _ARROW_SPANS_TYPE),
            "clean_text": pa.array(clean_texts, pa.binary()).view(pa.string()),
        }


def _merge_spans(sorted_spans: Iterable[_Span]) -> list[_Span]:
    """Merge overlapping or adjacent spans. The input must be sorted by ascending end offset."""
    merged = []
    for current in sorted_spans:
        while merged and merged[-1].end >= current.start:
            previous = merged.pop()
            previous.item_ids |= current.item_ids
            longest_match = max(previous.longest_match, current.longest_match)
            current = _Span(
                min(previous.start, current.start),
                current.end,
                longest_match,
                previous.item_ids,
            )
        merged.append(current)
    return merged
