"""Connected components of the owner graph.

Nodes are owner addresses and table names; every owner row links its
addresses to each other and to its table.  A group is a connected component
(:mod:`vigil.operators.components`), so long chains of rows settle in a
logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.components import components
from vigil.operators.routing import owner_thresholds

# Address nodes sort before table nodes, so a component's smallest label is
# its smallest address whenever it has one.
_ADDRESS, _TABLE = "0", "1"


def owner_edges(owners: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) linking each owner row's nodes to its smallest node."""
    rows = owner_thresholds(owners).select(
        F.concat(
            F.transform("recipients", lambda a: F.concat(F.lit(_ADDRESS), a)),
            F.when(F.col("table_name").isNotNull(), F.array(F.concat(F.lit(_TABLE), F.col("table_name")))).otherwise(
                F.array().cast("array<string>")
            ),
        ).alias("nodes")
    ).where(F.size("nodes") > 0)
    star = rows.select(F.array_min("nodes").alias("hub"), F.explode("nodes").alias("node"))
    return star.select(F.col("node").alias("src"), F.col("hub").alias("dst")).unionByName(
        star.select(F.col("hub").alias("src"), F.col("node").alias("dst"))
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component."""
    nodes = edges.select(F.col("src").alias("node")).distinct()
    found = components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label")).checkpoint()


def owner_groups(owners: DataFrame) -> DataFrame:
    """One row per address: its group (smallest address), group size and table count."""
    labels = connected_components(owner_edges(owners))
    sizes = labels.groupBy("label").agg(
        F.count_if(F.col("node").startswith(_ADDRESS)).alias("group_size"),
        F.count_if(F.col("node").startswith(_TABLE)).alias("tables"),
    )
    return (
        labels.where(F.col("node").startswith(_ADDRESS))
        .join(sizes, "label")
        .select(
            F.expr("substring(node, 2)").alias("address"),
            F.expr("substring(label, 2)").alias("group_id"),
            "group_size",
            "tables",
        )
    )
