"""Connected components of the co-purchase graph.

Products are nodes; products of one order are connected.  Instead of every
pair of an order's products (quadratic in basket size), each product is linked
to the smallest product of its order: a star per order with the same
connectivity, one edge per order line.

Components are found by min-label propagation with pointer jumping: each
round a node takes the smallest label among itself and its neighbours, then
the label of that label (labels are node ids of the same component).  Rounds
are joins and grouped minimums; each round's labels are checkpointed, and the
loop ends when no label changes.  The joins are sort-merge joins by hint: labels
take few bytes in a shuffle, and a table of millions of them, broadcast in every
round, would fill the driver's memory.  The final label is the smallest product id
reachable, and a product never bought with another keeps its own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import baskets
from tillwise.session import cut_lineage


def star_edges(basket_items: DataFrame) -> DataFrame:
    """Edges (src, dst) linking each item to the smallest item of its basket, both directions."""
    smallest = basket_items.groupBy("basket").agg(F.min("item").alias("hub"))
    links = (basket_items.join(smallest, "basket").where(F.col("item") != F.col("hub"))
             .select(F.col("hub").alias("src"), F.col("item").alias("dst")).distinct())
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` -> ``component`` (the smallest node id reachable) for every node."""
    edges = cut_lineage(edges).hint("merge")
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        best = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (best.hint("merge").join(best.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left")
                  .select("node", F.least("label", F.coalesce("label2", "label")).alias("label")))
        jumped = cut_lineage(jumped)
        changed = jumped.hint("merge").join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            break
    return labels.withColumnRenamed("label", "component")


def product_copurchase_components(fact: DataFrame) -> DataFrame:
    """Each sold product with its co-purchase cluster (smallest product id) and the cluster's size."""
    bi = cut_lineage(baskets(fact))   # read for the nodes and for the edges
    nodes = bi.select(F.col("item").alias("node")).distinct()
    comp = connected_components(nodes, star_edges(bi))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("ProductID"), F.col("component").alias("component_id"), "component_size"))


PRODUCT_COPURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE fact AS (
  SELECT oi.order_id AS OrderID, oi.product_id AS ProductID
  FROM (SELECT DISTINCT * FROM order_items) oi
  JOIN (SELECT DISTINCT order_id FROM order_headers) oh ON oi.order_id = oh.order_id
  JOIN products p ON oi.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id),
b AS (SELECT DISTINCT OrderID, ProductID FROM fact),
e AS (SELECT DISTINCT x.ProductID AS a, y.ProductID AS c FROM b x JOIN b y
      ON x.OrderID = y.OrderID AND x.ProductID <> y.ProductID),
reach(node, r) AS (
  SELECT DISTINCT ProductID, ProductID FROM b
  UNION
  SELECT reach.node, e.c FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT node, MIN(r) AS component_id FROM reach GROUP BY node)
SELECT node AS ProductID, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
