"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from riskloom.operators.lookup import LookupTable
from riskloom.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows mapping each non-root node to its component's smallest node.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration repoints a node to its
    minimum parent's minimum parent and transfers its other edges to its minimum parent, until only
    stars remain. The edge count never grows, and nothing is grouped by parent. To avoid skew, a
    large star's centre is only joined via :class:`LookupTable`, which spreads its edges over tasks.
    """
    edges = materialize(edges.selectExpr("node", "parent", "true AS moved"))
    while True:
        n_edges, n_changed = edges.selectExpr("count(*)", "count_if(moved)").first()
        if not n_changed:
            return edges.selectExpr("node", "parent AS component")
        n_partitions = math.ceil(n_edges / EDGES_PER_TASK)
        edges = materialize(
            _shortcut_edges(edges.coalesce(n_partitions)).coalesce(n_partitions)
        )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    min_parents = LookupTable(
        edges.groupBy("node").agg(F.min("parent").alias("above")), ["node"]
    )
    joined = min_parents.join(edges).selectExpr(
        "node AS child", "above AS best", "parent AS node"
    )
    return (
        min_parents.join(joined, "left")
        .withColumnsRenamed({"node": "parent", "above": "grandparent"})
        .selectExpr(
            "if(parent = best, child, best) AS one_end",
            "coalesce(grandparent, parent) AS other_end",
            "parent != best OR grandparent IS NOT NULL AS moved",
        )
        .filter("one_end != other_end")
        .groupBy(
            greatest("one_end", "other_end").alias("node"),
            least("one_end", "other_end").alias("parent"),
        )
        .agg(bool_or("moved").alias("moved"))
    )
