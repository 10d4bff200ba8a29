"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.inputs import checkpointed


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the given links, and for each the smallest node that it reaches through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return nodes, nodes[root]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node with a link.

    ``links`` has two long columns ``a`` and ``b``.  Each round ties the larger neighbours of every node to
    its smallest one, and then its smaller neighbours, until nothing changes; paths shrink by a factor each
    time.  Only minima are gathered for a node, so one with very many links is no burden.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("hi"),
                                          F.least("a", "b").alias("lo")).distinct()
    seen = None
    while True:
        pairs = checkpointed(pairs)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        seen = state
        around = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = around.groupBy("hi").agg(F.min("lo").alias("m"))
        large = (around.join(least, "hi").filter("lo > hi")
                 .select(F.col("lo").alias("hi"), F.least("hi", "m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        pairs = (small.select("hi", F.col("m").alias("lo"))
                 .unionByName(small.select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
                 .filter("hi <> lo").distinct())
