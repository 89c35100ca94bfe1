"""Distributed connected components for graphs too large for a single machine."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node connected to it.

    ``input_edges`` has the columns ``node`` and ``other``. Large-star and small-star steps alternate
    until every component is a star (Kiveris et al., "Connected components in MapReduce and
    beyond", 2014), so a long chain converges in a logarithmic number of steps. Minima use map-side
    aggregation, and both join inputs are checkpointed so that adaptive query execution can split
    partitions skewed by high-degree nodes.
    """
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialise(edges.distinct())
        symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
        minima = materialise(
            symmetric_edges.groupBy("node")
            .agg(F.min("other").alias("component"), F.count("*").alias("degree"))
            .filter(F.col("component") < F.col("node"))
        )
        if minima.filter(F.col("degree") > 1).isEmpty():
            return minima.drop("degree")
        edges = step(edges, minima)


def _large_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(minima, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("component", "low").alias("low"))


def _small_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    high = F.when(F.col("low") == F.col("component"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(minima, F.col("high") == F.col("node"))
    return joined.select(high.alias("high"), F.col("component").alias("low"))
