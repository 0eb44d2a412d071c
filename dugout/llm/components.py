"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.skew import num_shuffle_partitions
from dugout.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the same two columns, with ``root < node``. The result has one row per non-root
    node. The number of iterations is logarithmic in the component size. Each iteration is
    materialized, so executor loss recomputes only part of one iteration.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_merge_roots(_skip_to_grandparents(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, upward)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("upward").alias("upward"), F.count("*").alias("links")
    )
    return degrees.filter("upward > 0 AND links > 1").isEmpty()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    """Link each node to its root's minimum root.

    The join key is salted to handle skew, since most nodes may share one root.
    """
    salted = edges.withColumn(
        "salt", F.pmod("node", num_shuffle_partitions(edges.sparkSession))
    )
    grandparents = _get_min_roots(edges).withColumnRenamed("node", "root")
    salted_grandparents = (
        salted.select("root", "salt").distinct().join(grandparents, "root")
    )
    joined = salted.join(salted_grandparents, ["root", "salt"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the minimum of those roots."""
    joined = edges.join(_get_min_roots(edges), "node")
    merged_edges = joined.selectExpr(
        "explode(array(node, root)) AS node", "lowest AS root"
    )
    return merged_edges.filter("node != root").distinct()
