"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours to the smallest of them: rows (n, m) become (m, smallest)."""
    smallest = links.groupBy("n").agg(F.min("m").alias("low"))
    return links.join(smallest.withColumn("low", F.least("low", "n")), "n")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``(id, component)``.

    ``links``: two columns of ids, in any order, repeats and self-links allowed.
    Ids without a link to another are absent. Every pass rewires links towards
    smaller ids, first from each node's larger neighbours, then from its smaller
    ones; the number of passes grows with the logarithm of a component's length.
    Minima are combined before the shuffle, so a node with very many links is
    no hot spot.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("n"), F.least(a, b).alias("m")).distinct())
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("n", "m").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("n").alias("id")).agg(F.min("m").alias("component")).unionByName(
                edges.select(F.col("m").alias("id"), F.col("m").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("m").alias("n"), F.col("n").alias("m")))
        large = (_toward_smallest(both).where(F.col("m") > F.col("n"))
                 .select(F.col("m").alias("n"), F.col("low").alias("m")).distinct())
        small = _toward_smallest(large)
        small = (small.select(F.col("m").alias("n"), F.col("low").alias("m"))
                 .unionByName(small.select("n", F.col("low").alias("m")))
                 .where(F.col("n") != F.col("m")).distinct())
        edges = stored(small, "components")


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 of one task: the smallest that each reaches by links a[i] - b[i]."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        np.minimum.at(low, label, low.copy())
        low = low[low]
        if np.array_equal(low, label):
            return label
        label = low
