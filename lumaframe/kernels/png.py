"""Decode PNG files in batches, vectorising scanline unfiltering across files.

Spark's image source decodes only files on a file system, not bytes in a column.
"""

import functools
import itertools
import struct
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by PNG colour type: grey, RGB, palette, grey with alpha, RGBA.
_SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_TYPE = 3
# Allowed bit depths for each colour type.
_VALID_BIT_DEPTHS = {
    0: (1, 2, 4, 8, 16),
    2: (8, 16),
    3: (1, 2, 4, 8),
    4: (8, 16),
    6: (8, 16),
}
# Row and column slices for each Adam7 interlace pass.
INTERLACE_PASSES = [
    np.s_[0::8, 0::8],
    np.s_[0::8, 4::8],
    np.s_[4::8, 0::4],
    np.s_[0::4, 2::4],
    np.s_[2::4, 0::2],
    np.s_[0::2, 1::2],
    np.s_[1::2, 0::1],
]
_DECODE_ERRORS = (ValueError, KeyError, OverflowError, struct.error, zlib.error)


class Header(NamedTuple):
    width: int
    height: int
    bit_depth: int
    colour_type: int
    interlaced: bool

    @property
    def pixel_bits(self) -> int:
        return self.bit_depth * _SAMPLES_PER_PIXEL[self.colour_type]

    def passes(self) -> list[tuple[tuple, int, int]]:
        """Return the image slices, row count and column count of each non-empty pass."""
        grids = INTERLACE_PASSES if self.interlaced else [np.s_[:, :]]
        layouts = (
            (g, len(range(self.height)[g[0]]), len(range(self.width)[g[1]]))
            for g in grids
        )
        return [
            (slices, n_rows, n_cols)
            for slices, n_rows, n_cols in layouts
            if n_rows and n_cols
        ]


class _InflatedImage(NamedTuple):
    """A decompressed image. Each pass has one row per scanline, initially prefixed by its filter type."""

    header: Header
    passes: list[np.ndarray]
    palette: np.ndarray | None


def read_header(content: bytes | None) -> Header | None:
    """Return the PNG header, or None if it is invalid or the chunks are truncated or corrupt."""
    try:
        return _parse_chunks(content or b"")[0]
    except _DECODE_ERRORS:
        return None


def decode_all(files: list[bytes | None]) -> list[np.ndarray | None]:
    """Decode each file to RGB bytes shaped ``(height, width, 3)``, or None if it is not a valid PNG."""
    images, passes_by_shape = {}, defaultdict(list)
    for file_index, content in enumerate(files):
        try:
            header, passes, _ = images[file_index] = _inflate(content or b"")
        except _DECODE_ERRORS:
            continue
        for pass_index, scanlines in enumerate(passes):
            passes_by_shape[scanlines.shape, max(1, header.pixel_bits // 8)].append(
                (passes, pass_index)
            )

    for (_, pixel_bytes), group in passes_by_shape.items():
        unfiltered = _unfilter(
            np.stack([passes[pass_index] for passes, pass_index in group]), pixel_bytes
        )
        for (passes, pass_index), values in zip(group, unfiltered):
            passes[pass_index] = values
    return [_to_rgb(images[i]) if i in images else None for i in range(len(files))]


def _parse_chunks(content: bytes) -> tuple[Header, dict[bytes, list[bytes]]]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG")
    chunks, start = defaultdict(list), len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks[chunk_type].append(content[start + 8 : end])
        start = end + 4

    *size, depth, colour_type, methods, interlace = struct.unpack(
        ">IIBBHB", b"".join(chunks[b"IHDR"])
    )
    if (
        depth not in _VALID_BIT_DEPTHS[colour_type]
        or methods
        or interlace > 1
        or not all(size)
    ):
        raise ValueError("invalid header")
    return Header(*size, depth, colour_type, bool(interlace)), chunks


def _inflate(content: bytes) -> _InflatedImage:
    header, chunks = _parse_chunks(content)
    shapes = [
        (n_rows, (n_cols * header.pixel_bits + 15) // 8)
        for _, n_rows, n_cols in header.passes()
    ]
    ends = list(itertools.accumulate(n_rows * stride for n_rows, stride in shapes))
    data = zlib.decompressobj().decompress(b"".join(chunks[b"IDAT"]), ends[-1] + 1)
    buffers = [data[start:end] for start, end in zip([0, *ends], [*ends[:-1], None])]
    passes = [
        np.frombuffer(buffer, np.uint8).reshape(shape)
        for buffer, shape in zip(buffers, shapes)
    ]
    if any(max(buffer[::stride]) > 4 for buffer, (_, stride) in zip(buffers, shapes)):
        raise ValueError("unknown row filter")
    palette = None
    if header.colour_type == _PALETTE_TYPE:
        palette = np.frombuffer(b"".join(chunks[b"PLTE"]), np.uint8).reshape(-1, 3)
    return _InflatedImage(header, passes, palette)


def _unfilter(scanlines: np.ndarray, pixel_bytes: int) -> np.ndarray:
    """Reverse the scanline filters for a batch of images, one anti-diagonal at a time.

    A pixel is predicted from its left, upper and upper-left neighbours, which all lie on earlier
    diagonals. In a flattened, zero-padded array each diagonal is a strided slice.
    """
    n_images, height, stride = scanlines.shape
    width = (stride - 1) // pixel_bytes
    padded = np.zeros((height + 1, width + 1, pixel_bytes, n_images), np.int16)
    padded[1:, 1:] = np.moveaxis(
        scanlines[:, :, 1:].reshape(n_images, height, width, pixel_bytes), 0, -1
    )
    pixels = padded.reshape(-1, pixel_bytes, n_images)
    filter_masks = [
        (scanlines[:, :, 0].T == kind)[:, None].astype(np.int16, "C")
        for kind in range(1, 5)
    ]

    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        start = top * width + diagonal + width + 2
        current, left, above, upper_left = (
            pixels[start - offset :: width][: bottom - top]
            for offset in (0, 1, width + 1, width + 2)
        )
        predictions = left, above, (left + above) >> 1, _paeth(left, above, upper_left)
        for mask, prediction in zip(filter_masks, predictions):
            current += mask[top:bottom] * prediction
        current &= 255
    return np.ascontiguousarray(np.moveaxis(padded[1:, 1:].astype(np.uint8), -1, 0))


def _paeth(left: np.ndarray, above: np.ndarray, upper_left: np.ndarray) -> np.ndarray:
    left_delta = left - upper_left
    above_delta = above - upper_left
    dist_left = np.abs(above_delta)
    dist_above = np.abs(left_delta)
    dist_upper_left = np.abs(left_delta + above_delta)
    use_left = (dist_left <= dist_above) & (dist_left <= dist_upper_left)
    use_above = ~use_left & (dist_above <= dist_upper_left)
    return upper_left + use_left * left_delta + use_above * above_delta


def _to_rgb(image: _InflatedImage) -> np.ndarray | None:
    """Convert to 8-bit RGB: rescale samples, expand greyscale, apply any palette and drop alpha."""
    header, (values, *_), palette = image
    if header.interlaced or header.bit_depth != 8:
        depth = header.bit_depth
        channels = _SAMPLES_PER_PIXEL[header.colour_type]
        values = np.empty((header.height, header.width, channels), np.uint16)
        for (slices, n_rows, n_cols), packed in zip(header.passes(), image.passes):
            if depth < 8:
                values[slices] = _sample_unpack_table(depth)[packed].reshape(
                    n_rows, -1, 1
                )[:, :n_cols]
            else:
                values[slices] = packed.view(">u2") if depth == 16 else packed
        values = _depth_scale_table(depth).take(values) if palette is None else values
    if palette is not None:
        return palette[values[..., 0]] if values.max() < len(palette) else None
    return (
        values[..., :3] if values.shape[-1] >= 3 else values[..., :1].repeat(3, axis=-1)
    )


@functools.cache
def _sample_unpack_table(depth: int) -> np.ndarray:
    """Build a lookup table from each byte to the ``depth``-bit samples packed in it."""
    return (np.arange(256)[:, None] >> np.arange(0, 8, depth)[::-1]) % 2**depth


@functools.cache
def _depth_scale_table(depth: int) -> np.ndarray:
    """Build a lookup table that rescales ``depth``-bit samples to the nearest 8-bit value."""
    return np.rint(np.arange(2**depth) * 255 / (2**depth - 1)).astype(np.uint8)
