"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

A node's neighbours go through aggregations and salted joins and are never collected, so a giant component is
distributed like any other.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every

from haysift.llm.joins import salted_join
from haysift.llm.storage import Scratch

_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``root``, the smallest node in its component.

    The edges must not contain self-loops. The result is stored in ``scratch``.
    """
    edges = edges.select(col("a").alias("high"), col("b").alias("low"))
    for step in cycle((_large_star, _small_star)):
        edges = scratch.table(
            edges.mapInArrow(_contract_batches, "high bigint, low bigint").distinct()
        )
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        # In a star forest, every node has either only larger neighbours or exactly one neighbour.
        is_converged = every(col("node") == col("low")) | (count("*") == 1)
        nodes = scratch.table(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"), is_converged.alias("settled")
            )
        )
        if nodes.where("NOT settled").isEmpty():
            return nodes.select("node", "root")
        edges = step(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, nodes.selectExpr("node AS low", "root"), "low", "high")
    return joined.selectExpr("high", "root AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, nodes.selectExpr("node AS high", "root"), "high", "low")
    return joined.selectExpr("if(low = root, high, low) AS high", "root AS low")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars locally within a partition, which eliminates most iterations."""
    pending, n_pending = [], 0
    for batch in batches:
        pending.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_pending += len(batch)
        if n_pending >= _EDGES_PER_BATCH:
            yield _local_star_edges(np.hstack(pending))
            pending, n_pending = [], 0
    if pending:
        yield _local_star_edges(np.hstack(pending))


def _local_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})
