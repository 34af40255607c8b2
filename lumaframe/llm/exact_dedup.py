"""Exact document deduplication using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from lumaframe.llm.columns import content_hash, text_or_empty
from lumaframe.operators.grouping import lookup_join
from lumaframe.runtime import materialize

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] | None = None,
    hash_fn: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Group rows whose texts are identical after ``normalize``. ``keep`` selects the ID to retain.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalized text. Texts are grouped by a 128-bit hash and then compared
    byte by byte, so hash collisions never merge distinct texts. Duplicates are combined map-side
    before the single shuffle of texts, and large groups are salted when the results are joined back.

    Null text is treated as empty, and long texts are compared in full. Duplicate rows all count
    toward ``group_size``, and all are ``kept`` if their ID is. A null ID is kept only if its group
    has no other ID. Other columns are ignored, and an empty input returns no rows.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}"
        )
    agg_exprs = [
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    ]
    content = text_or_empty() if normalize is None else normalize(text_or_empty())
    texts_df = docs.select("doc_id", content.alias("content")).withColumns(
        {"digest": hash_fn(col("content")), "text_sha256": sha2("content", 256)}
    )
    groups_df = materialize(
        texts_df.groupBy("digest", "content")
        .agg(*agg_exprs)
        .drop("content")
        .withColumn("collides", count("*").over(Window.partitionBy("digest")) > 1)
    )

    # A hash verified to have no collisions is sufficient as the join key.
    hashes_df = materialize(texts_df.drop("content"))
    result_df = lookup_join(
        hashes_df, groups_df.filter("NOT collides"), "digest", ["doc_id"]
    )
    collisions_df = groups_df.filter("collides")
    if not collisions_df.isEmpty():
        colliding_texts_df = materialize(
            texts_df.join(collisions_df, "digest", "left_semi")
        )
        content_groups_df = colliding_texts_df.groupBy("content").agg(*agg_exprs)
        resolved_df = lookup_join(
            colliding_texts_df, content_groups_df, "content", ["doc_id"]
        )
        result_df = result_df.unionByName(resolved_df, allowMissingColumns=True)

    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return result_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
