"""Connected components of a graph stored as an edge list DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.scratch import materialize
from riskframe.llm.words import Batches
from riskframe.operators.skew import apply_per_distinct_key


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` of a materialized edge list to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. Each task contracts its partition of the edges to
    stars, alternating with pointer jumping until the graph is a star forest. Edges are partitioned by
    their larger endpoint, so the centre of a very large star does not cause skew.
    """
    edges = edges.toDF("node", "component")
    num_partitions = edges.count() // links_per_task + 1
    forest = materialize(
        _contract_partitions(
            edges.repartitionById(num_partitions, F.hash("node", "component"))
        )
    )
    while num_partitions > 1 and not _is_star_forest(forest):
        partitioned_df = _link_to_grandparents(forest).repartitionById(
            num_partitions, F.hash("node")
        )
        forest = materialize(_contract_partitions(partitioned_df))
    return forest


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = forest.select("node").union(forest.select("component").distinct())
    return endpoints_df.groupBy("node").count().where("count > 1").isEmpty()


def _link_to_grandparents(forest: DataFrame) -> DataFrame:
    grandparents_df = (
        forest.groupBy("node").agg(F.min("component")).toDF("component", "above")
    )
    joined_df = apply_per_distinct_key(
        forest,
        "component",
        "node",
        lambda parents_df: parents_df.join(grandparents_df, "component", "left"),
    )
    return joined_df.select("node", F.coalesce("above", "component").alias("component"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_build_star_forest, "node long, component long")


def _build_star_forest(batches: Batches) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes != nodes[roots]
    yield pa.record_batch(
        {"node": nodes[is_child], "component": nodes[roots][is_child]}
    )
