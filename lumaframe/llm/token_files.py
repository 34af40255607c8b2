"""On-disk storage for token ids, bit-packed to the minimum width the vocabulary requires.

A token folder contains shard files and ``manifest.parquet``, which lists them in order and is
written last. Shards are little-endian, with this layout:

    header          magic, bits per token, tokens per block, document count, null doc_id count,
                    token count
    doc_ids         int64 per document; null ids come first and are stored as 0
    doc_bounds      int64 per document plus one: token offsets within the shard
    block_offsets   int64 per block plus one: byte offsets within the payload
    payload         fixed-width token ids, least significant bit first; blocks are byte-aligned
"""

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lumaframe.batches import Batches, limit_arrow_batch_size, map_batches
from lumaframe.llm.columns import text_or_empty
from lumaframe.llm.tokenizing import ID_TYPE, TextEncoder, to_binary_array
from lumaframe.llm.words import sizes_to_offsets, iter_chunk_slices
from lumaframe.location import Location
from lumaframe.operators.ordering import with_prefix_sum
from lumaframe.runtime import materialize, get_shuffle_partitions
from lumaframe.sources.tables import overwrite_table, table_path

BLOCK_IDS = 4096
SHARD_BYTES = 64 << 20
READ_IDS = 1 << 20

_MAGIC = b"TOKBITS1"
_HEADER = struct.Struct("<8sIIQQQ")
_INDEX_TYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = (
    "task bigint, part bigint, file string, n_docs bigint, n_tokens bigint, "
    "first_doc_id bigint, last_doc_id bigint"
)


def write_token_files(
    docs_df: DataFrame,
    encoder: TextEncoder,
    folder: str | Location,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize all documents into shards of about ``shard_bytes``, sorted by ``doc_id``.

    Returns the manifest, with one row per shard: ``file``, ``n_docs``, ``n_tokens``, the first and
    last ``doc_id``, and ``start``, the total number of tokens in all preceding shards.

    A null or empty text is stored as just the end token, and texts are never truncated. Every row
    is stored: duplicate ids are ordered by a hash of the text, and null ids sort first. Other
    columns are ignored, and empty input produces an empty manifest.

    Shards are written atomically and named by task attempt, so the manifest never references
    orphaned files from a lost executor.
    """
    spark = docs_df.sparkSession
    folder = Location.resolve(spark, folder)
    bit_width = max(1, encoder.largest_id.bit_length())
    limit_arrow_batch_size(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shards(batches: Batches) -> Batches:
        writer, shard_index = _ShardWriter(bit_width), 0
        for doc_ids, token_ids, offsets in broadcast_encoder.value.encode_batches(
            batches
        ):
            writer.add(doc_ids, token_ids, offsets)
            if len(writer.payload) >= shard_bytes:
                yield writer.finish(folder, shard_index)
                writer = _ShardWriter(bit_width)
                shard_index = shard_index + 1
        if writer.doc_ids:
            yield writer.finish(folder, shard_index)

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(map_batches(sorted_df, write_shards, _MANIFEST_SCHEMA))
    manifest_df = with_prefix_sum(
        shards_df, col("n_tokens"), ["task", "part"], [], "start"
    )
    return overwrite_table(manifest_df.drop("task", "part"), folder, "manifest")


def read_token_files(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``."""
    folder = Location.resolve(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard(folder / entry["file"]).documents(entry["start"])

    manifest_df = spark.read.parquet(table_path(folder, "manifest")).select(
        "file", "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        manifest_df.repartition(get_shuffle_partitions(spark)), read_shards, schema
    )


class TokenShard:
    """Random-access shard reader that loads only the blocks containing the requested tokens."""

    def __init__(self, file: Location):
        header = file.read_bytes(0, _HEADER.size)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError(f"{file} is not a token shard")
        self.file = file
        _, self.bits, self._block_ids, *counts = _HEADER.unpack(header)
        self.n_docs, self._without_id, self.n_tokens = counts
        n_blocks = -(-self.n_tokens // self._block_ids)
        self._index_bytes = (2 * self.n_docs + n_blocks + 2) * _INDEX_TYPE.itemsize

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {stop} are not within the {self.n_tokens} stored"
            )
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        begin, end = self._index[2][[start_block, stop_block]].tolist()
        packed = self.file.read_bytes(
            _HEADER.size + self._index_bytes + begin, end - begin
        )
        if len(packed) < end - begin:
            raise ValueError(f"{self.file} is cut off")
        base_offset = start_block * self._block_ids
        return unpack_bits(packed, self.bits)[start - base_offset : stop - base_offset]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        doc_ids, offsets, _ = self._index
        idx = self._without_id + np.searchsorted(doc_ids[self._without_id :], doc_id)
        if idx == self.n_docs or doc_ids[idx] != doc_id:
            raise KeyError(doc_id)
        return self.ids(offsets[idx], offsets[idx + 1])

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in size-limited batches, with token offsets shifted by ``start``."""
        doc_ids, offsets, _ = self._index
        doc_ids = pa.array(doc_ids, mask=np.arange(self.n_docs) < self._without_id)
        for chunk in iter_chunk_slices(np.diff(offsets), READ_IDS):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            token_ids = to_binary_array(
                self.ids(chunk_offsets[0], chunk_offsets[-1]),
                chunk_offsets - chunk_offsets[0],
            )
            columns = [
                doc_ids[chunk],
                start + chunk_offsets[:-1],
                np.diff(chunk_offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    @cached_property
    def _index(self) -> list[np.ndarray]:
        index = np.frombuffer(
            self.file.read_bytes(_HEADER.size, self._index_bytes), _INDEX_TYPE
        )
        return np.split(index, [self.n_docs, 2 * self.n_docs + 1])


def pack_bits(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each group of eight ids into ``bit_width`` bytes, zero-padding the last group."""
    lanes = np.pad(token_ids, (0, -len(token_ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane, shift, byte_range in _bit_layout(bit_width):
        values = lanes[:, lane].astype(np.uint64) << shift
        for i, byte_index in enumerate(byte_range):
            packed[:, byte_index] |= (values >> 8 * i).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``. The result includes the zero padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bit_width)
    lanes = np.empty((len(packed), 8), ID_TYPE)
    for lane, shift, byte_range in _bit_layout(bit_width):
        values = np.zeros(len(packed), np.uint64)
        for i, byte_index in enumerate(byte_range):
            values |= packed[:, byte_index].astype(np.uint64) << 8 * i
        lanes[:, lane] = (values >> shift) & ((1 << bit_width) - 1)
    return lanes.reshape(-1)


def _bit_layout(bit_width: int) -> Iterator[tuple[int, int, range]]:
    """Yield (lane, bit offset in the first byte, byte range) for each id in a group of eight."""
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        yield lane, shift, range(first_byte, first_byte + (shift + bit_width + 7) // 8)


class _ShardWriter:
    """Buffers one shard, bit-packing token ids as soon as they fill a block."""

    def __init__(self, bit_width: int):
        self.bits = bit_width
        self.doc_ids: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.payload = bytearray()
        self.pending = np.empty(0, ID_TYPE)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        # Copy the ids, because a slice would keep the whole batch of texts in memory.
        self.doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self.lengths.append(np.diff(offsets))
        token_ids = np.concatenate([self.pending, token_ids])
        full_blocks, self.pending = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_IDS]
        )
        self.payload += pack_bits(full_blocks, self.bits)

    def finish(self, folder: Location, shard_index: int) -> pa.RecordBatch:
        """Write the shard and return its manifest row."""
        self.payload += pack_bits(self.pending, self.bits)
        doc_ids = pa.concat_arrays(self.doc_ids)
        doc_offsets = sizes_to_offsets(np.concatenate(self.lengths))
        block_offsets = np.arange(0, len(self.payload), BLOCK_IDS * self.bits // 8)
        index = np.concatenate(
            [doc_ids.fill_null(0), doc_offsets, block_offsets, [len(self.payload)]]
        )
        counts = len(doc_ids), doc_ids.null_count, doc_offsets[-1]
        header = _HEADER.pack(_MAGIC, self.bits, BLOCK_IDS, *counts)

        context = TaskContext.get()
        filename = f"shard-{context.partitionId():06d}-{shard_index:04d}-{context.taskAttemptId()}.tokens"
        (folder / filename).write_bytes(
            header + index.astype(_INDEX_TYPE).tobytes() + self.payload
        )
        return pa.record_batch(
            {
                "task": [context.partitionId()],
                "part": [shard_index],
                "file": [filename],
                "n_docs": [len(doc_ids)],
                "n_tokens": doc_offsets[-1:],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
            }
        )
