"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge in
a logarithmic number of iterations, and the edge count never grows. Edges in the same partition
are contracted locally first, which often makes further iterations unnecessary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import checkpoint_df


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated `node` with its `component`, labelled by its minimum node id."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = _contract_locally(
        input_edges.select(*endpoints).filter(col("high") != col("low"))
    )
    while not _is_star_forest(edges):
        edges = _contract_locally(_small_star(_large_star(edges)))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def find_local_roots(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, given an in-memory 2 x E edge array."""
    roots = np.arange(node_count)
    while np.any(roots[edges[0]] != roots[edges[1]]):
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _contract_locally(edges: DataFrame) -> DataFrame:
    partitioned = edges.hint("rebalance", "low").sortWithinPartitions("low", "high")
    return checkpoint_df(
        partitioned.mapInArrow(_to_star_edges, edges.schema).distinct()
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with a star forest that has the same connected components."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        roots = find_local_roots(len(nodes), endpoints.reshape(2, -1))
        leaves = np.flatnonzero(roots < np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes[leaves], nodes[roots[leaves]]], schema=batch.schema
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_inner = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high, "smallest")
        .toDF("high", "low")
    )
