"""Connected components of a graph represented as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelwords.scaling import lookup_join
from reelwords.sources.folders import ScratchSpace, materialize

MAX_TASK_EDGES = 1_000_000


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of a path-compressed union-find forest along edges ``(a, b)``, keeping the smallest node as root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Find the connected components of a bounded set of edges in memory."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    roots = merge_roots(
        np.arange(len(endpoints.dictionary)),
        *endpoints.indices.to_numpy().reshape(2, -1),
    )
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(roots)}
    )


def _contract_graph(
    edges: DataFrame, seed: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the node with the lowest seeded hash among itself and its neighbours.

    Returns the mapping from ``node`` to ``leader`` and the remaining edges between leaders. The random order
    shrinks even a long path by a constant factor (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    leaders = scratch.store(
        incident_edges.groupBy("node").agg(F.min(least(a, b))["node"].alias("leader"))
    )
    joined = edges
    for endpoint in "ab":
        joined = lookup_join(
            joined, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint, skew_of=edges
        )
    contracted_edges = joined.select(
        "part",
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    )
    return leaders, contracted_edges.filter("a != b").distinct()


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by an arbitrary member node.

    ``edges`` has endpoints ``a`` and ``b`` and a partition key ``part`` that is constant within each component.
    The graph is contracted with joins, in a logarithmic number of rounds, until no partition has more than
    ``max_task_edges`` edges. Each partition is then solved locally in a single task.
    """
    with ScratchSpace() as scratch:
        edges = scratch.store(edges.select("part", "a", "b"))
        contractions = []
        while (
            not edges.groupBy("part")
            .count()
            .filter(col("count") > max_task_edges)
            .isEmpty()
        ):
            leaders, contracted_edges = _contract_graph(
                edges, len(contractions), scratch
            )
            contractions.append(leaders)
            edges, previous_edges = scratch.store(contracted_edges), edges
            scratch.release(previous_edges)

        node_type = edges.schema["a"].dataType.simpleString()
        labels = edges.groupBy("part").applyInArrow(
            _find_local_components, f"node {node_type}, component {node_type}"
        )
        for leaders in reversed(contractions):
            leader_labels = scratch.store(labels.withColumnRenamed("node", "leader"))
            labels = lookup_join(leaders, leader_labels, "leader", "left").select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels)
