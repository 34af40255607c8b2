"""Spark expressions and join helpers shared by the text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    md5,
    octet_length,
    struct,
    translate,
    unhex,
    when,
)

MAX_BROADCAST_BYTES = 16 << 20


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    # ``lower`` is many times faster than ``translate``, and is equivalent for pure ASCII text.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 hash as 16 bytes."""
    return unhex(md5(text))


def row_key() -> Column:
    """Return a key of ``doc_id`` and text hash, to distinguish rows with duplicate or null ids."""
    return struct("doc_id", content_hash(text_or_empty()).alias("digest"))


def assign_fold(n_folds: int) -> Column:
    """Return the document's 0-based fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def unpack_row(packed: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct; ``extra_cols`` replace fields of the same name or are appended.

    Operators keep the caller's columns in that struct to avoid name collisions with their own.
    """
    fields = packed.schema["row"].dataType.names
    names = [name.lower() if name.lower() in extra_cols else name for name in fields]
    columns = {name: col("row")[name] for name in names} | extra_cols
    return packed.select(*columns.values()).toDF(*columns)


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Add a broadcast hint if the materialized DataFrame is small; else leave it to a shuffle join."""
    total_bytes = materialized_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )
