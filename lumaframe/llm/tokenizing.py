"""Tokenization of full texts, using a tokenizer file from the ``tokenizers`` library.

In DataFrames, token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lumaframe.batches import Batches
from lumaframe.llm.words import (
    CHUNK_BYTES,
    WordCache,
    byte_lengths,
    buffer_to_arrow,
    byte_membership_mask,
    iter_chunk_slices,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")

# Tokenizer steps that never cross a word boundary.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
}
_WORD_LEVEL_PRE_TOKENIZERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT | {"invert": True}, _BYTE_LEVEL | {"use_regex": False}],
]

# Latin and Cyrillic letters that remain single letters after those steps.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x130), *range(0x400, 0x460)]))
)
_ASCII_LETTERS = bytes(code for code in range(128) if chr(code).isalpha())
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes of the two- and three-byte ranges that contain no whitespace.
_VISIBLE_2_BYTE_LEADS = bytes(range(0xC3, 0xE0))
_VISIBLE_3_BYTE_LEADS = bytes([0xE0, *range(0xE4, 0xEF)])


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Special-token strings in the input are treated as ordinary text. If the tokenizer config
    guarantees that words are encoded independently, results are cached per word on each worker,
    which does not change the output. Broadcast the encoder so that workers reuse it across tasks.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        if not 0 <= end_id <= np.iinfo(ID_TYPE).max:
            raise ValueError(f"end_id {end_id} is not an unsigned 32-bit integer")
        self.definition = tokenizer_json
        self.end_id = end_id
        self._memo = WordCache(pa.list_(pa.uint32()))

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> TextEncoder:
        """Load ``filename`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def __reduce__(self):
        return TextEncoder, (self.definition, self.end_id)

    @property
    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = self._memo.apply(self._encode_each, buffer_to_arrow(data, boundaries))
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return token_ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, token ids and offsets of each size-limited chunk of documents."""
        for batch in batches:
            for chunk in iter_chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
                yield batch["doc_id"][chunk], *self.encode(batch["text"][chunk])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _wordwise(self) -> bool:
        config = json.loads(self.definition)
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        return (
            all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
            and _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
            in _WORD_LEVEL_PRE_TOKENIZERS
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each plain letter, and a leading space, to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        letter_map = {ord(letter): preprocess(letter) for letter in _PLAIN_LETTERS}
        return letter_map | {ord(" "): preprocess(" a").removesuffix(preprocess("a"))}

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        """Encode each string separately.

        The pre-tokenizer never splits words made of plain letters, so they are passed directly to
        the model, at a third of the cost.
        """
        encode = self._tokenizer.encode_batch_fast
        tokenize = self._tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(strings, f"^ ?[{_PLAIN_LETTERS}]+$")
        plain_mask = plain_mask.to_numpy(zero_copy_only=False) & self._wordwise
        token_ids, offsets = array("I"), array("i", [0])
        for text, is_plain in zip(
            strings.to_numpy(zero_copy_only=False), plain_mask.tolist()
        ):
            if is_plain:
                token_ids.fromlist(
                    [token.id for token in tokenize(text.translate(self._spelling))]
                )
            else:
                token_ids.fromlist(encode([text], add_special_tokens=False)[0].ids)
            offsets.append(len(token_ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(token_ids))


def to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert ``token_ids`` to an Arrow binary array with one value per segment."""
    return buffer_to_arrow(
        token_ids.view(np.uint8), offsets * ID_TYPE.itemsize, pa.binary()
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces or newlines after a visible character, and periods or commas after a letter."""
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = byte_membership_mask(data, _VISIBLE_ASCII)[:-1]
    after_visible[2:] |= byte_membership_mask(data, _VISIBLE_2_BYTE_LEADS)[:-2]
    after_visible[3:] |= byte_membership_mask(data, _VISIBLE_3_BYTE_LEADS)[:-3]
    is_boundary = np.append(after_visible & byte_membership_mask(data, b" \n"), False)
    is_boundary[1:-1] |= (
        byte_membership_mask(data, _ASCII_LETTERS)[:-1]
        & byte_membership_mask(data, b".,")[1:]
    )
    return is_boundary
