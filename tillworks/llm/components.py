"""Connected components, computed with Spark over an edge table or with NumPy within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize


def find_local_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of ``size`` nodes, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` should be a materialized two-column DataFrame.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which needs O(log² n) passes and never adds edges. Each pass is written to shared storage.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    ).filter("node > root")
    while not _is_star_forest(edges):
        min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = materialize(
            join_dimension(edges, min_roots, "node")
            .select(new_node, "lowest")
            .toDF("node", "root")
            .distinct()
        )
        min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        large_star_edges = join_dimension(edges, min_roots, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        edges = materialize(large_star_edges.distinct())
    return edges
