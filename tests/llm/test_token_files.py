import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lumaframe.llm import jobs
from lumaframe.llm.token_files import (
    TokenShard,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from lumaframe.llm.tokenizing import TextEncoder
from lumaframe.llm.words import WordCache
from lumaframe.location import Location
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support.tables import read_rows, collect_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x00",
    "\x1f",
    ".",
]
FRAGMENTS += [
    ",",
    "'",
    "'s",
    "'LL",
    "a",
    "Word",
    "É",
    "é",
    "İ",
    "ß",
    "Σ",
    "Жук",
    "µ",
    "12",
]
FRAGMENTS += ["日本", "한", "🙂", "<|endoftext|>", "!?", "ª"]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, file):
    encoder = TextEncoder.from_file(file, end_id=1)
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join)

    @given(st.lists(text_strategy | st.none(), max_size=8))
    @settings(max_examples=400, deadline=None, database=None)
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert encoded == [[*plain_ids(file, text), 1] for text in texts]

    check_encoding()
    letters = " ".join(
        f"a{chr(code)}{chr(code)} {chr(code)}b" for code in range(0x41, 0x500)
    )
    assert encoder.encode(pa.array([letters]))[0].tolist() == [
        *plain_ids(file, letters),
        1,
    ]


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "new york": 1}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(";")
    ids, _ = TextEncoder(tokenizer.to_str(), end_id=2).encode(
        pa.array(["new york;york"])
    )
    assert ids.tolist() == [1, 0, 2]


def test_word_cache_evicts_when_full_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(pa.int64(), max_bytes=400)
    for n in range(30):
        words = ["the", *[f"word{n}-{k}" for k in range(5)], "the"]
        assert cache.apply(compute_lengths, pa.array(words)).to_pylist() == list(
            map(len, words)
        )
    cache.apply(compute_lengths, pa.array(["word20-3"]))
    assert (cache_misses.count("the"), cache_misses.count("word20-3")) == (1, 2)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_fixed_width_and_round_trips(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    packed = pack_bits(ids.astype(np.uint32), bits)
    assert len(packed) == 3 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(v) << bits * i for i, v in enumerate(ids)
    )
    assert unpack_bits(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_token_files_round_trip_edge_cases_and_support_random_access(
    spark, plain_ids, tmp_path
):
    rng, end_id = random.Random(2), 70_000
    rows = [
        (n * 7 % 500, random_text(rng, rng.randrange(40))) for n in range(500)
    ] + EDGE_CASE_DOCUMENTS
    encoder = TextEncoder.from_file(TOKENIZER_FILES[1], end_id)
    shards_df = write_token_files(
        documents(spark, rows), encoder, tmp_path, shard_bytes=5_000
    )
    stored_rows = collect_rows(read_token_files(spark, tmp_path), "start")
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows]

    def nulls_first_key(item):
        return item[0] is not None, item

    expected = [
        (doc_id, [*plain_ids(TOKENIZER_FILES[1], text), end_id])
        for doc_id, text in rows
    ]
    expected.sort(key=nulls_first_key)
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert (
        sorted(zip([row["doc_id"] for row in stored_rows], ids), key=nulls_first_key)
        == expected
    )
    assert [row["n_tokens"] for row in stored_rows] == list(map(len, ids))
    assert [row["start"] for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()

    token_stream = np.concatenate(ids)
    manifest = collect_rows(shards_df, "start")
    assert len(manifest) > 1
    for entry in manifest:
        shard = TokenShard(Location.resolve(spark, tmp_path / entry["file"]))
        start, stop = sorted(rng.sample(range(shard.n_tokens + 1), 2))
        assert shard.bits == 17
        assert np.array_equal(
            shard.ids(start, stop), token_stream[entry["start"] :][start:stop]
        )
    assert shard.document(2**63 - 1).tolist() == ids[-1]
    with pytest.raises(KeyError):
        shard.document(123_456)


def test_handles_empty_input_and_rejects_non_shard_file(spark, tmp_path):
    write_token_files(
        documents(spark, []), TextEncoder.from_file(TOKENIZER_FILES[0], 1), tmp_path
    )
    assert read_token_files(spark, tmp_path).isEmpty()
    (tmp_path / "other").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard(Location.resolve(spark, tmp_path / "other"))


def test_export_token_ids_job_matches_reference(spark, tiny, plain_ids):
    start, expected = 0, []
    for row in sorted(read_rows(tiny, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*plain_ids(TOKENIZER_FILES[0], row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.export_token_ids(spark, tiny).collect()) == expected
