"""Normalize texts for the toxicity model and concatenate them into a single byte buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumaframe.llm.string_kernel import (
    PAD,
    STARTS_PER_WINDOW,
    WINDOW_BYTES,
    sliding_window_sums,
)
from lumaframe.llm.words import (
    ASCII_NON_LETTERS,
    ASCII_WHITESPACE,
    sizes_to_offsets,
    buffer_to_arrow,
    byte_membership_mask,
    offsets_to_segment_ids,
    split_words,
    to_utf8_buffer,
    hash_words,
)

# Slices used as approximate word stems: the first four characters, and all but the last two.
STEMS = [(0, 4), (0, -2)]

_OBFUSCATION_CHARS = bytes(set(ASCII_NON_LETTERS) - set(ASCII_WHITESPACE))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Passages:
    """A batch of normalized texts stored in one byte buffer.

    Text ``i`` starts at ``bounds[i]`` in ``data`` and at ``word_bounds[i]`` in ``words``. Every
    word is surrounded by spaces, and padding prevents a window from spanning two texts.
    """

    data: np.ndarray
    bounds: np.ndarray
    words: pa.Array
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        words, word_offsets = normalize_words(texts)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(word_offsets.astype(np.int32), words), " "
        )
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise("", joined, chr(PAD) * WINDOW_BYTES, " ")
        )
        return cls(data, offsets, words, word_offsets)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return self.data[starts[:, None] + np.arange(WINDOW_BYTES)]

    def worst_windows(self, weight_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score and the first window with that score."""
        scores = sliding_window_sums(weight_table, self.data)
        spans = zip(
            self.bounds[:-1].tolist(), (self.bounds[1:] - WINDOW_BYTES).tolist()
        )
        starts = np.array(
            [start + scores[start:end].argmax() for start, end in spans], np.int64
        )
        return scores[starts], self.windows(starts)

    def cues(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and window start of every word, stem and bigram."""
        encoded = self.words.dictionary_encode()
        text_ids = offsets_to_segment_ids(self.word_bounds)
        stems = [
            pc.utf8_slice_codeunits(encoded.dictionary, *stem_slice)
            for stem_slice in STEMS
        ]
        form_hashes = [
            hash_words(form) + salt
            for salt, form in enumerate([encoded.dictionary, *stems])
        ]
        word_hashes, *stems = (
            hashes[encoded.indices.to_numpy()] for hashes in form_hashes
        )
        starts = np.flatnonzero(
            (self.data[:-1] == ord(" ")) & (self.data[1:] > ord(" "))
        )

        second_idx = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
        bigram_hashes = (
            word_hashes[second_idx - 1] * _HASH_MULTIPLIER + word_hashes[second_idx]
        )
        bigram_starts = np.maximum(
            starts[second_idx - 1], starts[second_idx] - (STARTS_PER_WINDOW + 2) // 2
        )
        return (
            np.concatenate([*[text_ids] * len(form_hashes), text_ids[second_idx]]),
            np.concatenate([word_hashes, *stems, bigram_hashes]).view(np.int64),
            np.concatenate([*[starts] * len(form_hashes), bigram_starts]),
        )


def normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, deobfuscated words and each text's offset into them.

    ASCII digits and punctuation are removed, and consecutive single letters are merged: both
    ``I.d*iot`` and ``i d i o t`` become ``idiot``.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    noise_idx = np.flatnonzero(byte_membership_mask(data, _OBFUSCATION_CHARS))
    cleaned = buffer_to_arrow(
        np.delete(data, noise_idx), offsets - np.searchsorted(noise_idx, offsets)
    )
    words = split_words(cleaned, ASCII_WHITESPACE)

    is_single_char = pc.utf8_length(words.strings).to_numpy() == 1
    is_boundary = np.ones(len(is_single_char) + 1, bool)
    is_boundary[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_boundary[words.bounds] = True
    data, word_offsets = to_utf8_buffer(words.strings)
    return (
        buffer_to_arrow(data, word_offsets[is_boundary]),
        sizes_to_offsets(is_boundary)[words.bounds],
    )
