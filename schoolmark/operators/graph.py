"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmark.operators.joins import lookup
from schoolmark.operators.reshape import explode_records
from schoolmark.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by a representative node.

    `edges` has two columns, the endpoints of an undirected edge. Each iteration maps every node to the
    lowest-hash node among itself and its neighbours. The graph shrinks by a constant factor regardless of
    topology, so even a long chain takes a logarithmic number of iterations, each cheaper than the last.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        # Use each seed twice: this collapses a star graph, whereas reseeding would only halve it each iteration.
        mapping = _choose_representatives(edges, seed=len(mappings) // 2)
        mappings.append(mapping)
        edges = _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return cut_lineage(ordered.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("node"))
        for end in "ab"
    ]
    candidates = edges.select(
        explode_records(
            {"node": F.col(end), "best": F.least(*endpoints)} for end in "ab"
        )
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their representatives. Nodes missing from `mapping` are unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    return (
        lookup(df, targets, [column], "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )
