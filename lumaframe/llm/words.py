"""Texts inside a task: Arrow arrays, cut into chunks of bounded size and split without loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from lumaframe.batches import arrow_column, to_arrow_array

CHUNK_BYTES = 4 << 20
ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character that is neither a letter nor a digit.
ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_NON_LETTERS = ASCII_SYMBOLS + b"0123456789"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes begin when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start to start + size, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``, or that hold a single item."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the texts' bounds in them. Null counts as empty."""
    packed = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = sizes_to_offsets(byte_lengths(packed))
    if bounds[-1] == 0:
        return np.empty(0, np.uint8), bounds
    _, offsets, data = packed.buffers()
    first = np.frombuffer(offsets, np.int64)[packed.offset]
    return np.frombuffer(data, np.uint8, bounds[-1], first), bounds


def buffer_to_arrow(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The stretches of ``data`` between consecutive ``bounds``, without copying them."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(code in members for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """The words of several texts in a row; text ``i`` has those from ``bounds[i]`` on.

    ``starts`` and ``ends`` are byte positions in the texts, laid end to end.
    """

    strings: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lower-case A to Z and take the runs of characters between the ASCII ``separators``."""
    data, text_bounds = to_utf8_buffer(pc.ascii_lower(texts))
    inside = ~byte_membership_mask(data, separators)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[text_bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    strings = buffer_to_arrow(data[inside], sizes_to_offsets(ends - starts))
    return Words(strings, np.searchsorted(starts, text_bounds), starts, ends)


def hash_words(words: pa.Array) -> np.ndarray:
    """64 bits per word that are the same in every process."""
    packed = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, packed), np.uint64, len(packed))


def apply_text_udf(
    compute: Callable, returns: str, text: Column, *others: Column, rows: int = 4096
) -> Column:
    """A column that ``compute`` derives from at most ``CHUNK_BYTES`` of whole texts at a time."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        parts = iter_chunk_slices(byte_lengths(columns[0]), CHUNK_BYTES)
        results = (compute(*[column[part] for column in columns]) for part in parts)
        return pa.concat_arrays([to_arrow_array(result) for result in results])

    in_chunks.__name__ = compute.__name__
    return arrow_column(in_chunks, returns, text, *others, rows=rows)


class WordCache:
    """Remembers what one costly function gives for words, so that it sees each only once.

    Words and results stay in Arrow arrays, at a fifth of the memory of a dictionary. Beyond
    ``max_bytes``, the half that was asked for least often is forgotten.
    """

    def __init__(self, result_type: pa.DataType, max_bytes: int = 32 << 20):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0, np.int32)

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """``compute(words)``. The function isn't kept, so a memo goes as soon as its owner does."""
        coded = words.dictionary_encode()
        slots = self._slots(compute, coded.dictionary)
        results = self._results.take(slots).take(coded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            kept = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._results = self._words.take(kept), self._results.take(
                kept
            )
            self._uses = self._uses[kept]
        return results

    def _slots(self, compute: Callable, distinct: pa.Array) -> np.ndarray:
        """Where each word's result is, after computing those that are missing."""
        # Arrow hashes the value set anew in every call, so that must be the smaller side.
        places = pc.index_in(self._words, value_set=distinct)
        slots = np.full(len(distinct), -1)
        slots[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(slots < 0)
        slots[missing] = len(self._words) + np.arange(len(missing))
        new_words = distinct.take(missing)
        self._results = pa.concat_arrays([self._results, compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(missing)))
        self._uses[slots] += 1
        # The arrays have just outgrown their old places, which the allocator would hold on to.
        pa.default_memory_pool().release_unused()
        return slots
