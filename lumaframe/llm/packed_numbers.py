"""Varint encoding of integer lists as compact byte strings, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from lumaframe.llm.words import sizes_to_offsets, buffer_to_arrow, to_utf8_buffer

# The smallest values that need 2, 3, ..., 10 varint bytes, at seven payload bits per byte.
_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack_lists(
    values: np.ndarray, offsets: np.ndarray, as_gaps: bool = False
) -> pa.Array:
    """Varint-encode each list delimited by ``offsets``; smaller values take fewer bytes.

    ``as_gaps`` enables delta encoding, which is lossless for any list and compact for sorted ones.
    """
    remaining = values.astype(np.uint64)
    if as_gaps:
        list_starts = offsets[:-1][np.diff(offsets) > 0]
        remaining[1:] -= remaining[:-1].copy()
        remaining[list_starts] = values[list_starts].astype(np.uint64)
    byte_offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_THRESHOLDS, remaining, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return buffer_to_arrow(data, byte_offsets[offsets], pa.binary())


def unpack_lists(
    packed: pa.Array, as_gaps: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists into flattened values and list offsets. Null decodes to an empty list."""
    data, byte_offsets = to_utf8_buffer(packed)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    byte_counts = np.diff(end_positions, prepend=-1)
    for lag in range(1, byte_counts.max(initial=0)):
        pending = np.flatnonzero(byte_counts > lag)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - lag] & 127
        )
    offsets = np.searchsorted(end_positions, byte_offsets)
    if as_gaps:
        prefix_sums = sizes_to_offsets(values)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return values, offsets
