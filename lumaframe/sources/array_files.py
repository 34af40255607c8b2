"""Image datasets stored as ``.npy`` array files, one file per row of a ``tensor_files`` table.

Files are named ``X_<split>_<number>.npy``, with ``_zca`` before the extension if whitened.
Spark SQL validates the headers and slices files into images; Python only decodes the floats.

A large file may be split across several rows with the same file name, each a valid array holding
some of its images. These rows also have the columns ``first_row`` (the piece's row offset in the
file) and ``pieces`` (the total number of pieces).
"""

import io
import itertools
import math
from collections.abc import Callable, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    endswith,
    explode,
    expr,
    isnull,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from lumaframe.batches import (
    Batches,
    arrow_column,
    iter_chunks,
    map_batches,
    map_groups,
    to_record_batch,
    to_arrow_array,
    to_ndarray,
)
from lumaframe.location import Location
from lumaframe.operators.ordering import repartition_by_batch
from lumaframe.runtime import scratch_folder, get_shuffle_partitions
from lumaframe.schema import IMAGE_SHAPE, Shape
from lumaframe.sources.npy_source import get_committed_folder, write_arrays
from lumaframe.sources.tables import create_empty_df, overwrite_table

WHITENED_SUFFIX = "_zca.npy"
IMAGES_PER_PIECE = 256
# An NPY 1.0 file starts with these magic bytes, followed by a two-byte header length.
_NPY_MAGIC = b"\x93NUMPY\x01\x00"
_PREAMBLE_BYTES = len(_NPY_MAGIC) + 2


def shard_name(file_name: Column | str) -> Column:
    """Strip the file suffix to get the shard name shared by a raw file and its whitened copy."""
    return regexp_replace(file_name, r"(_zca)?\.npy\z", "")


def describe_array_files(files_df: DataFrame, shape: Shape = IMAGE_SHAPE) -> DataFrame:
    """Add metadata parsed from each file's name and header, and a ``problem`` (null if valid)."""
    if "pieces" not in files_df.columns:
        files_df = files_df.withColumns(
            {"first_row": lit(0).cast("bigint"), "pieces": lit(1)}
        )
    low_byte, high_byte = (
        f"int(conv(hex(substring(file_bytes, {pos}, 1)), 16, 10))" for pos in (9, 10)
    )
    header_length = expr(f"{low_byte} + 256 * {high_byte}")
    header = decode(
        substring("file_bytes", lit(_PREAMBLE_BYTES + 1), header_length), "ISO-8859-1"
    )
    normalized_header = translate(header, '" ', "'")
    shape_pattern = r"'shape':\(([0-9]{1,9}),([0-9,]*?),?\)"
    parsed_df = files_df.withColumn(
        "_header", regexp_replace(normalized_header, "(?<=[0-9])L", "")
    ).withColumns(
        {
            "shard": shard_name("file_name"),
            "split": nullif(
                regexp_extract("file_name", r"\AX_(train|test)", 1), lit("")
            ),
            "whitened": endswith("file_name", lit(WHITENED_SUFFIX)),
            "data_start": header_length + _PREAMBLE_BYTES,
            "value_bytes": regexp_extract("_header", "'descr':'<f([48])'", 1).try_cast(
                "int"
            ),
            "images": regexp_extract("_header", shape_pattern, 1).try_cast("bigint"),
            "_axes": regexp_extract("_header", shape_pattern, 2),
        }
    )
    channel_first = col("_axes") == f"{shape.channels},{shape.height},{shape.width}"
    channel_last = col("_axes") == ",".join(map(str, shape))
    expected_length = expr(f"data_start + images * {shape.size} * value_bytes")
    problem = (
        when(isnull("file_bytes"), "no_bytes")
        .when(
            substring("file_bytes", 1, len(_NPY_MAGIC)) != lit(_NPY_MAGIC),
            "not_an_array",
        )
        .when(expr("data_start IS NULL OR length(file_bytes) < data_start"), "cut_off")
        .when(isnull("value_bytes"), "wrong_type")
        .when(~col("_header").contains("'fortran_order':False"), "column_major")
        .when(~(channel_first | channel_last), "wrong_shape")
        .when(length("file_bytes") < expected_length, "cut_off")
    )
    described_df = parsed_df.withColumns(
        {"channel_first": channel_first, "problem": problem}
    )
    return described_df.drop("_header", "_axes")


def choose_array_files(described_df: DataFrame) -> DataFrame:
    """Select each shard's ``file_name``: whitened if valid, else raw if valid, else null."""
    return described_df.groupBy("shard").agg(
        max_by("file_name", when(isnull("problem"), col("whitened"))).alias(
            "file_name"
        ),
        F.max(when(~col("whitened"), col("problem"))).alias("raw_problem"),
        F.max(when(col("whitened"), col("problem"))).alias("whitened_problem"),
    )


def decode_array_images(
    described_df: DataFrame, keep: Sequence[str], shape: Shape = IMAGE_SHAPE
) -> DataFrame:
    """Decode valid files into one row per image, with ``row_no`` and a channel-last ``tensor``."""

    def decode_tensors(contents: pa.Array, channel_first: pa.Array) -> np.ndarray:
        tensors = np.empty(
            (len(contents), shape.size // shape.channels, shape.channels)
        )
        for tensor, content, is_channel_first in zip(
            tensors, contents, channel_first.to_pylist()
        ):
            buffer = content.as_buffer()
            values = np.frombuffer(buffer, f"<f{len(buffer) // shape.size}")
            tensor[:] = values.reshape(
                tensor.shape, order="F" if is_channel_first else "C"
            )
        return tensors

    image_size_sql = f"{shape.size} * value_bytes"
    content = expr(
        f"substring(file_bytes, int(data_start + row_no * {image_size_sql} + 1), {image_size_sql})"
    )
    tensor = arrow_column(decode_tensors, "array<double>", "content", "channel_first")
    # Exploding a single-element array forces Spark to slice out the image before buffering the row.
    return (
        described_df.filter("problem IS NULL AND images > 0")
        .withColumn("row_no", explode(expr("sequence(0L, images - 1)")))
        .withColumn("content", explode(F.array(content)))
        .select(*keep, expr("first_row + row_no AS row_no"), tensor.alias("tensor"))
    )


def load_selected_images(files_df: DataFrame, choices: DataFrame) -> DataFrame:
    """Load channel-last images from the files selected by ``choose_array_files``."""
    selected_df = describe_array_files(files_df.join(choices, "file_name", "left_semi"))
    images_df = decode_array_images(selected_df, ["shard", "split", "whitened"])
    return images_df.select("shard", "row_no", "split", "whitened", "tensor")


def write_whitened_copies(
    described_df: DataFrame,
    whiten_fn: Callable[[np.ndarray], np.ndarray],
    folder: Location,
    shape: Shape = IMAGE_SHAPE,
) -> DataFrame:
    """Whiten the valid files' images and write them as a table and as file copies in ``arrays``.

    Images with non-finite values are dropped. ``whiten_fn`` maps channel-last rows to channel-first
    rows. Several files are batched into each call, and no image data is shuffled. The pieces of a
    large file are whitened separately and then concatenated.
    """
    spark = described_df.sparkSession
    chw_shape = (shape.channels, shape.height, shape.width)

    def load_images(content: pa.Scalar, is_channel_first: bool) -> np.ndarray:
        array = np.load(io.BytesIO(content.as_buffer()))
        return (array.transpose(0, 2, 3, 1) if is_channel_first else array).reshape(
            -1, shape.size
        )

    def whiten_files(batches: Batches) -> Batches:
        for files in iter_chunks(batches):
            arrays = list(
                map(
                    load_images, files["file_bytes"], files["channel_first"].to_pylist()
                )
            )
            finite_rows = [
                np.flatnonzero(np.isfinite(array).all(axis=1)) for array in arrays
            ]
            whitened = whiten_fn(
                np.concatenate(
                    [array[rows] for array, rows in zip(arrays, finite_rows)]
                )
            )
            file_indices = np.repeat(
                np.arange(len(files)), [len(rows) for rows in finite_rows]
            )
            for i, file in enumerate(files.drop_columns("file_bytes").to_pylist()):
                output_name = _whitened_file_name(file["file_name"])
                images = whitened[file_indices == i]
                if file["pieces"] == 1:
                    (folder / "arrays" / output_name).write_bytes(
                        _encode_npy(images.reshape(-1, *chw_shape))
                    )
                else:
                    piece_path = scratch / output_name / f"{file['first_row']:020d}"
                    piece_path.write_bytes(images.astype("<f8").tobytes())
            yield to_record_batch(
                file_name=files["file_name"].take(file_indices),
                row_no=files["first_row"].to_numpy()[file_indices]
                + np.concatenate(finite_rows),
                split=files["split"].take(file_indices),
                whitened=whitened,
            )

    def concatenate_pieces(file_info: pa.Table) -> pa.Table:
        output_name = _whitened_file_name(file_info["file_name"][0].as_py())
        header = io.BytesIO()
        header_fields = {
            "descr": "<f8",
            "shape": (file_info["count"][0].as_py() or 0, *chw_shape),
        }
        np.lib.format.write_array_header_1_0(
            header, header_fields | {"fortran_order": False}
        )
        piece_names = filter(str.isdigit, (scratch / output_name).names())
        pieces = ((scratch / output_name / name).read_bytes() for name in piece_names)
        (folder / "arrays" / output_name).write_parts(
            itertools.chain([header.getvalue()], pieces)
        )
        return file_info.select(["file_name"])

    valid_df = described_df.filter(isnull("problem")).select(
        "file_name", "first_row", "pieces", "split", "channel_first", "file_bytes"
    )
    schema = "file_name string, row_no bigint, split string, whitened array<double>"
    with scratch_folder(spark) as scratch:
        images_df = map_batches(valid_df, whiten_files, schema)
        stored_df = overwrite_table(images_df, folder, "whitened_images", wide=True)
        large_files_df = valid_df.filter("pieces > 1 AND first_row = 0").select(
            "file_name"
        )
        counts_df = large_files_df.join(
            stored_df.groupBy("file_name").count(), "file_name", "left"
        )
        map_groups(
            counts_df.groupBy("file_name"), concatenate_pieces, "file_name string"
        ).count()
    return stored_df


def export_records(
    records_df: DataFrame,
    folder: Location,
    images_per_file: int,
    divisor: float,
    shape: Shape = IMAGE_SHAPE,
) -> None:
    """Write byte images as scaled float64 array files, in ``record_id`` order within each split.

    Files are written under ``shards`` as ``X_<split>_<first position>.npy``, each with a sidecar
    CSV of image positions, ids and labels. The previous export is replaced only on completion.
    """
    images_df = records_df.select(
        "split", "record_id", "label", col("pixels").alias("tensor")
    )
    partitioned_df = repartition_by_batch(
        images_df, ["record_id"], images_per_file, ["split"]
    )
    options = {"images_per_file": images_per_file, "divisor": divisor}
    export_df = partitioned_df.select("split", "pos", "record_id", "label", "tensor")
    write_arrays(
        export_df, folder / "shards", shape=",".join(map(str, shape)), **options
    )


def read_export(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the output of ``export_records``: each tensor with its position, id and label."""
    export_folder = get_committed_folder(folder / "shards")
    index_schema = "split string, pos bigint, record_id bigint, label int"

    def add_tensors(index: pa.Table) -> pa.Table:
        array_path = (
            export_folder / f"split={index['split'][0]}" / index["file_name"][0].as_py()
        )
        tensors = to_arrow_array(np.load(io.BytesIO(array_path.read_bytes())))
        return index.sort_by("pos").append_column("tensor", tensors)

    schema = f"{index_schema}, tensor array<double>, file_name string"
    if not (export_folder and export_folder.exists()):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(index_schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    array_name = regexp_replace("_metadata.file_name", r"csv\z", "npy")
    index_df = reader.csv(str(export_folder), header=True).withColumn(
        "file_name", array_name
    )
    grouped_by_file = index_df.repartition(
        get_shuffle_partitions(spark), "file_name"
    ).groupBy("file_name")
    return map_groups(grouped_by_file, add_tensors, schema)


def scan_array_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``X_*.npy`` files, of any size, as a ``tensor_files`` table.

    Tasks read the pieces of a file in parallel. Completeness is checked on the whole file, so
    either all of its pieces are valid or none are. Truncated or unreadable arrays get null bytes.
    """
    images_per_piece = IMAGES_PER_PIECE

    def count_pieces(paths: pa.Array, sizes: pa.Array) -> np.ndarray:
        layouts = map(_read_npy_layout, paths.to_pylist(), sizes.to_pylist())
        row_counts = [layout[0][0] if layout else 0 for layout in layouts]
        return np.array(
            [max(1, math.ceil(n / images_per_piece)) for n in row_counts], np.int64
        )

    def read_piece(paths: pa.Array, sizes: pa.Array, first_rows: pa.Array) -> pa.Array:
        path = paths[0].as_py()
        first_row = first_rows[0].as_py()
        if not (layout := _read_npy_layout(path, sizes[0].as_py())):
            return pa.nulls(1, pa.binary())
        (num_rows, *image_shape), dtype, data_offset = layout
        stride = math.prod(image_shape) * dtype.itemsize
        count = min(images_per_piece, num_rows - first_row)
        content = Location(path).read_bytes(
            data_offset + first_row * stride, count * stride
        )
        return pa.array(
            [_encode_npy(np.frombuffer(content, dtype).reshape(count, *image_shape))]
        )

    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="X_*.npy")
    first_rows_sql = (
        f"sequence(0L, (pieces - 1) * {images_per_piece}, {images_per_piece}L)"
    )
    pieces_df = files_df.select(
        "path",
        "length",
        arrow_column(count_pieces, "bigint", "path", "length").alias("pieces"),
    ).selectExpr("*", f"explode({first_rows_sql}) AS first_row")
    content = arrow_column(read_piece, "binary", "path", "length", "first_row", rows=1)
    return pieces_df.repartition(
        get_shuffle_partitions(spark), "path", "first_row"
    ).select(
        substring_index("path", "/", -1).alias("file_name"),
        content.alias("file_bytes"),
        "first_row",
        "pieces",
    )


def _whitened_file_name(file_name: str) -> str:
    return quote(file_name.removesuffix(".npy") + WHITENED_SUFFIX, safe="")


def _read_npy_layout(path: str, size: int) -> tuple[tuple, np.dtype, int] | None:
    """Return the shape, dtype and data offset of a complete row-major array file, else None."""
    header = io.BytesIO(Location(path).read_bytes(0, _PREAMBLE_BYTES + 0xFFFF))
    try:
        np.lib.format.read_magic(header)
        shape, column_major, dtype = np.lib.format.read_array_header_1_0(header)
    except ValueError:
        return None
    is_complete = size >= header.tell() + math.prod(shape) * dtype.itemsize
    is_valid = is_complete and shape and not column_major and not dtype.hasobject
    return (shape, dtype, header.tell()) if is_valid else None


def _encode_npy(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()
