"""Shared steps of the near-duplicate operators: grouping linked items, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graph import connected_components


def local_classes(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0 .. n-1 linked by the pairs (a, b): the smallest item that each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while not np.array_equal(label, label[label]):
        label = label[label]
    return label


def star_edges(found: DataFrame) -> DataFrame:
    """``src, dst`` that connect what the rows of ``found`` (``item, hub``) connect.

    An item is linked to its smallest hub only, and its other hubs to that one.  Members of a large
    group share their hubs, so it takes about one edge a member, not one for each hub of each member.
    """
    hubs = found.groupBy("item").agg(F.collect_set("hub").alias("hubs"))
    ends = hubs.select(F.array_min("hubs").alias("src"), F.explode(F.concat("hubs", F.array("item"))).alias("dst"))
    return ends.where("src != dst").distinct()


def classes(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges`` (``src, dst``); the component is its smallest node."""
    both = edges.where("src != dst").select("src", "dst").unionByName(
        edges.where("src != dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return connected_components(both.select(F.col("src").alias("node")).distinct(), both)
