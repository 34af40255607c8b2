"""Sets of word shingles, represented as sorted 64-bit hashes."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash

from lumaframe.llm.words import (
    ASCII_WHITESPACE,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus per-text offsets.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_size`` words yields a single shingle of all its words, and a text without words
    yields none.
    """
    words = split_words(texts, ASCII_WHITESPACE)
    encoded = words.strings.view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that its shingles don't extend into the next text.
    pad_positions = np.repeat(words.bounds[1:], shingle_size - 1)
    padded = np.insert(word_hashes[encoded.indices.to_numpy()], pad_positions, 0)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(
        sizes_to_offsets(word_counts + shingle_size - 1)[:-1], shingle_counts
    )
    hashes = padded[starts]
    for step in range(1, shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        hashes += padded[step:][starts]

    offsets = sizes_to_offsets(shingle_counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets]
