"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from lumaframe.operators.grouping import lookup_join
from lumaframe.runtime import ScratchFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum id as ``label``, omitting the minimum itself.

    ``edges`` holds pairs of integer ids. The number of steps grows logarithmically with component
    size, and the edge count never increases. Each step is checkpointed to the shared folder, so
    losing an executor costs at most that step. A checkpoint is deleted once the next is complete,
    leaving only the final result.
    """
    pairs_df = edges.toDF("one", "other").filter("one != other")
    oriented_df = pairs_df.select(greatest("one", "other"), least("one", "other"))
    checkpoint = ScratchFolder(edges.sparkSession)
    edges = checkpoint.store(oriented_df.toDF("node", "parent").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star_step, _small_star_step):
            previous_checkpoint = checkpoint
            checkpoint = ScratchFolder(edges.sparkSession)
            edges = checkpoint.store(step(edges))
            previous_checkpoint.remove()
    return edges.withColumnRenamed("parent", "label")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents_df = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents_df, "parent", ["node"], "left")
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = lookup_join(edges, _min_parents(edges), "node", ["parent"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("n"), bool_or("is_child").alias("is_child")
    )
    return degrees_df.filter("is_child AND n > 1").isEmpty()
