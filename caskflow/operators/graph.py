"""Connected components, and the vendor-brand supply graph built on them.

Components are found by alternating two contraction steps over the edge list.
The first hooks every larger neighbour of a node to the node's smallest
neighbour, the second hooks the smaller neighbours and the node itself. Paths
shrink by a constant factor each round, so a chain of thousands of nodes
resolves in a few rounds. A node's smallest neighbour is a grouped minimum with
map-side partial minimums, so a node with very many neighbours stays cheap.
Edges are cut from their lineage with a reliable checkpoint after each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.session import checkpoint_dir


def _hook(directed: DataFrame) -> DataFrame:
    """Replace each (node, neighbour) by (neighbour, smallest neighbour of the node or the node itself)."""
    smallest = directed.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.withColumn("low", F.least("node", "low"))
    return directed.join(smallest, "node")


def _distinct_edges(edges: DataFrame, node: Column, other: Column) -> DataFrame:
    return edges.select(node.alias("node"), other.alias("other")).filter(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of the undirected edges (``a``, ``b``): ``node`` and ``component``, its smallest reachable node.

    Nodes are values of one orderable type. Edges with a null end are ignored; a
    node whose only edge leads to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").dropna().distinct().checkpoint(eager=True)
    star = _distinct_edges(edges, F.greatest("a", "b"), F.least("a", "b")).checkpoint(eager=True)
    fingerprint = None
    while True:
        both = star.unionByName(star.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _distinct_edges(
            _hook(both).filter(F.col("other") > F.col("node")), F.col("other"), F.col("low")
        )
        hooked = _hook(large)
        star = _distinct_edges(
            hooked.select("other", "low").unionByName(hooked.select(F.col("node").alias("other"), "low")),
            F.col("other"),
            F.col("low"),
        ).checkpoint(eager=True)
        latest = star.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
        ).first()
        if latest == fingerprint:
            break
        fingerprint = latest
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    return nodes.join(star, "node", "left").select("node", F.coalesce("other", "node").alias("component"))


def supply_edges(clean_purchases: DataFrame) -> DataFrame:
    """Distinct (vendor_number, brand) pairs with both present."""
    return (
        clean_purchases.filter(F.col("vendor_number").isNotNull() & F.col("brand").isNotNull())
        .select("vendor_number", "brand")
        .distinct()
    )


def vendor_components(edges: DataFrame) -> DataFrame:
    """Per vendor: component_id (smallest vendor number in its component).

    Each brand links all its vendors to the smallest of them, so the graph has
    one edge per (vendor, brand) pair, not one per pair of vendors.
    """
    hubs = edges.groupBy("brand").agg(F.min("vendor_number").alias("a"))
    links = edges.join(hubs, "brand").select("a", F.col("vendor_number").alias("b"))
    return connected_components(links).select(
        F.col("node").alias("vendor_number"), F.col("component").alias("component_id")
    )


def vendor_brand_components(clean_purchases: DataFrame) -> DataFrame:
    """Per vendor: its component, and how many vendors and distinct brands that component holds."""
    edges = supply_edges(clean_purchases)
    components = vendor_components(edges)
    vendors = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_vendors"))
    brands = (
        edges.join(components, "vendor_number")
        .groupBy("component_id")
        .agg(F.countDistinct("brand").alias("component_brands"))
    )
    return components.join(vendors, "component_id").join(brands, "component_id").select(
        "vendor_number", "component_id", "component_vendors", "component_brands"
    )
