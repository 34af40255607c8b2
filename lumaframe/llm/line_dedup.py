"""Deduplicate lines shared by many documents, such as licence notices and navigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from lumaframe.llm.columns import (
    ascii_lower,
    broadcast_if_small,
    content_hash,
    row_key,
    text_or_empty,
    unpack_row,
)
from lumaframe.operators.grouping import lookup_join
from lumaframe.runtime import materialize

_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Drop the lines that ``min_documents`` documents hold, except in the one with the largest id.

    Lines end at line feeds. They are compared by a 128-bit hash of their key: the line without
    ASCII white space at its ends and with A to Z in lower case. Keys of fewer than ``min_length``
    code points are never dropped.

    Returns all rows and columns, with ``n_lines`` (before), ``n_dropped`` and ``kept_text`` added
    or replaced. Only hashes and positions are shuffled to find the lines; the texts move at most
    once, if there are too many positions to broadcast.

    A null or empty text is one empty line, and a text that loses all lines becomes empty. Rows
    that share an id count as one document, and each keeps its own text. Rows without an id don't
    count, but lose lines like others. Texts and lines of any length are compared whole. An empty
    table gives no rows.
    """
    dropped_df = materialize(_find_dropped_positions(docs, min_documents, min_length))
    keyed_df = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    row_bytes = 80 + 4 * size("positions")
    split_df = keyed_df.join(
        broadcast_if_small(dropped_df, row_bytes), "row_key", "left"
    ).select(
        "row",
        split(text_or_empty("row.text"), "\n").alias("lines"),
        coalesce("positions", array().cast("array<int>")).alias("positions"),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    return unpack_row(
        split_df,
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("positions").cast("bigint"),
        kept_text=array_join(
            transform(kept_positions, lambda pos: get("lines", pos)), "\n"
        ),
    )


def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``row_key`` and line ``positions`` for each row that has lines to drop."""
    keyed_df = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    exploded_lines = posexplode(split("text", "\n")).alias("position", "line")
    trimmed_df = keyed_df.select("row_key", exploded_lines).withColumn(
        "line", btrim("line", lit(_WHITESPACE_CHARS))
    )
    line_hashes_df = materialize(
        trimmed_df.filter(length("line") >= min_length).select(
            "row_key", "position", content_hash(ascii_lower(col("line"))).alias("key")
        )
    )
    frequent_df = materialize(
        line_hashes_df.groupBy("key")
        .agg(
            count_distinct("row_key.doc_id").alias("n"),
            F.max("row_key.doc_id").alias("owner"),
        )
        .filter(col("n") >= min_documents)
        .drop("n")
    )
    return (
        lookup_join(line_hashes_df, frequent_df, "key", ["row_key", "position"])
        .filter("NOT row_key.doc_id <=> owner")
        .groupBy("row_key")
        .agg(collect_set("position").alias("positions"))
    )
