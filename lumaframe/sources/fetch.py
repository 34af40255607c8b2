"""Copy the listed image files to a destination folder and report a status for each id."""

import hashlib
import http.client
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lumaframe.batches import arrow_column, expand_struct
from lumaframe.location import Location
from lumaframe.operators.grouping import prefilter_by_keys
from lumaframe.runtime import get_shuffle_partitions, choose_partition_count

# Copying is I/O-bound, so each task runs several transfers concurrently.
TRANSFERS_PER_TASK = 8
DOWNLOAD_ATTEMPTS = 3
DOWNLOAD_TIMEOUT_SECONDS = 60

_TRANSFER_RESULT_SCHEMA = "status string, n_bytes bigint, sha256 string"
_TRANSFER_RESULT_TYPE = pa.struct(
    {"status": pa.string(), "n_bytes": pa.int64(), "sha256": pa.string()}
)


def copy_from_table(
    requested_df: DataFrame, image_files_df: DataFrame, destination: Location
) -> DataFrame:
    """Copy the distinct ``file_name`` values in ``requested_df`` from an ``image_files`` table.

    Adds ``status`` (copied, missing or unreadable) and the copied file's ``n_bytes`` and ``sha256``.
    The copy is lazy and idempotent: it runs on evaluation and skips files that are up to date.
    """

    def copy_file(file_name: str, found: bool | None, content: bytes | None) -> dict:
        if content is None:
            return {"status": "unreadable" if found else "missing"}
        target = _resolve_target_path(destination, file_name)
        if not target.exists() or target.read_bytes() != content:
            target.write_bytes(content)
        return _build_transfer_result(content)

    def copy_batch(*columns: pa.Array) -> pa.Array:
        return _run_parallel_transfers(copy_file, columns)

    source_df = image_files_df.select(
        "file_name", lit(True).alias("found"), "file_bytes"
    )
    source_df = prefilter_by_keys(source_df, requested_df, "file_name")
    joined_df = requested_df.repartition(
        choose_partition_count(image_files_df), "file_name"
    ).join(source_df, "file_name", "left")
    result_col = arrow_column(
        copy_batch, _TRANSFER_RESULT_SCHEMA, "file_name", "found", "file_bytes"
    )
    return expand_struct(joined_df, result_col, "found", "file_bytes")


def copy_from_url(
    requested_df: DataFrame, base_url: str, destination: Location
) -> DataFrame:
    """Like ``copy_from_table``, but download ``base_url/file_name``, skipping existing files."""

    def download_file(file_name: str) -> dict:
        target = _resolve_target_path(destination, file_name)
        if target.exists():
            return _build_transfer_result(target.read_bytes())
        url = f"{base_url.rstrip('/')}/{quote(_escape_file_name(file_name), safe='')}"
        for _ in range(DOWNLOAD_ATTEMPTS):
            try:
                with urllib.request.urlopen(
                    url, timeout=DOWNLOAD_TIMEOUT_SECONDS
                ) as response:
                    content = response.read()
            except (OSError, http.client.HTTPException) as error:
                if _is_not_found(error):
                    return {"status": "missing"}
                continue
            target.write_bytes(content)
            return _build_transfer_result(content)
        return {"status": "unreadable"}

    def download_batch(*columns: pa.Array) -> pa.Array:
        return _run_parallel_transfers(download_file, columns)

    repartitioned_df = requested_df.repartition(
        get_shuffle_partitions(requested_df.sparkSession), "file_name"
    )
    return expand_struct(
        repartitioned_df,
        arrow_column(download_batch, _TRANSFER_RESULT_SCHEMA, "file_name"),
    )


def _run_parallel_transfers(transfer_fn, columns: tuple[pa.Array, ...]) -> pa.Array:
    with ThreadPoolExecutor(TRANSFERS_PER_TASK) as pool:
        results = pool.map(transfer_fn, *(column.to_pylist() for column in columns))
        return pa.array(list(results), _TRANSFER_RESULT_TYPE)


def _escape_file_name(file_name: str) -> str:
    """Escape a file name to prevent path traversal, since names come from input data."""
    return file_name.replace("%", "%25").replace("/", "%2F").replace("\0", "%00")


def _resolve_target_path(destination: Location, file_name: str) -> Location:
    escaped_name = _escape_file_name(file_name)
    too_long = len(escaped_name.encode()) > 255
    return destination / (
        f"{hashlib.sha256(file_name.encode()).hexdigest()}.png"
        if too_long
        else escaped_name
    )


def _build_transfer_result(content: bytes) -> dict:
    digest = hashlib.sha256(content).hexdigest()
    return {"status": "copied", "n_bytes": len(content), "sha256": digest}


def _is_not_found(error: Exception) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return error.code == 404
    return isinstance(getattr(error, "reason", None), FileNotFoundError)
