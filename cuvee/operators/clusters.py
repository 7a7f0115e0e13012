"""Connected components, and the clusters of products and web ids tied by link sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes.  The first hangs each node's
    larger neighbours on the least node it can see, the second does so with its
    smaller neighbours.  Every step keeps at most one row per edge, whatever the
    number of neighbours, and the rounds grow with the logarithm of the number
    of nodes, not with the length of a chain.  Each round is checkpointed.
    Rows with a null end, and edges from a node to itself, tie nothing.
    """
    upward = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Equal counts and sums of hashes mean that no edge has moved.
        state = upward.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return upward.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                upward.select("b", "b").distinct())
        before = state
        both = upward.union(upward.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).distinct())
        upward = materialize(small)


def link_components(links: DataFrame) -> DataFrame:
    """Connected components of the product / web id graph, labelled by min product_id.

    Nodes are product ids and web ids (exact text); every link row with a web
    id is an edge.  Products that share a web id are tied to the least of them,
    so a web id shared by a huge number of products adds one edge per product,
    not a quadratic fan-out.
    """
    pairs = materialize(
        links.where(F.col("product_id").isNotNull() & F.col("id_web").isNotNull())
        .select("product_id", "id_web").distinct())
    first = pairs.groupBy("id_web").agg(F.min("product_id").alias("b"))
    ties = pairs.join(first, "id_web").select(F.col("product_id").alias("a"), "b")
    labels = (pairs.select("product_id").distinct()
              .join(connected_components(ties).withColumnRenamed("node", "product_id"), "product_id", "left")
              .select("product_id", F.coalesce("component", "product_id").alias("label")))
    products = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_products"))
    web_ids = (pairs.join(labels, "product_id").select("label", "id_web").distinct()
               .groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_web_ids")))
    return (labels.join(products, "label").join(web_ids, "label")
            .select("product_id", F.col("label").alias("cluster_id"), "cluster_products", "cluster_web_ids"))
