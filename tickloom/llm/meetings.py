"""Blocking and comparison planning for a similarity join.

Nodes are partitioned into blocks of bounded size, and a pair of blocks forms a tile. A comparison
plan maps each `node` to its own `block` and to the blocks it must be compared with (`others`).

The `clan` column identifies a large component that is already known to be connected, so comparisons
within it can be skipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.tables import materialize
from tickloom.operators.joins import lookup_join

_NO_COMPONENT = -1
_SHINGLES_PER_NODE = 1024
_TREE_FANOUT = 32


def assign_anchors(shared_buckets: DataFrame) -> DataFrame:
    """Return each node's `size` and blocking key (`anchor`), with `clan` still unassigned.

    The anchor identifies the largest bucket, by `count`, of any node that shares a bucket with this
    one, so most similar nodes get the same anchor.
    """
    log_count_bits = shiftleft(floor(log2("count")), 56)
    rank = log_count_bits.bitwiseOR(shiftrightunsigned("bucket", 8))
    node_anchors = shared_buckets.withColumn(
        "anchor", F.max(rank).over(Window.partitionBy("node"))
    )
    bucket_anchors = node_anchors.groupBy("bucket").agg(F.max("anchor").alias("anchor"))
    by_node = lookup_join(shared_buckets, bucket_anchors, ["bucket"]).groupBy(
        "node", "size"
    )
    return materialize(by_node.agg(F.max("anchor").alias("anchor"))).withColumn(
        "clan", lit(_NO_COMPONENT)
    )


def anchor_large_components(
    anchors: DataFrame, components: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign a `clan` ID and separate anchors to each component larger than one block."""
    nodes = materialize(
        anchors.drop("clan").join(components, "node", "left").fillna(_NO_COMPONENT)
    )
    weights = nodes.groupBy("component").agg(F.sum(_node_weight()).alias("weight"))
    large_components = weights.filter(col("weight") > block_nodes)
    component_id = when(col("weight").isNotNull(), col("component")).otherwise(
        _NO_COMPONENT
    )
    return lookup_join(nodes, large_components, ["component"], "left").select(
        "node",
        "size",
        xxhash64("anchor", component_id).alias("anchor"),
        component_id.alias("clan"),
    )


def assign_blocks(anchors: DataFrame, block_nodes: int) -> DataFrame:
    """Salt each anchor into `lanes` blocks based on its size. `lane` is the node's salt value."""
    block_counts = anchors.groupBy("anchor").agg(
        ceil(F.sum(_node_weight()) / block_nodes).alias("lanes")
    )
    return (
        lookup_join(anchors, block_counts.filter("lanes > 1"), ["anchor"], "left")
        .fillna({"lanes": 1})
        .withColumn("lane", pmod(xxhash64("node"), "lanes"))
        .withColumn("block", _block_id(col("lane")))
    )


def plan_bucket_comparisons(shared_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Plan comparisons between nodes that share a bucket, skipping pairs in the same `clan`."""
    assignments = materialize(
        shared_buckets.join(blocks, "node").select("node", "bucket", "block", "clan")
    )
    bucket_blocks = assignments.selectExpr(
        "bucket", "clan AS other_clan", "block AS other"
    )
    # Pair components before blocks so nodes are never joined with their own component's blocks.
    component_pairs = lookup_join(
        assignments, bucket_blocks.drop("other").distinct(), ["bucket"]
    )
    unconnected_pairs = component_pairs.filter(
        f"clan = {_NO_COMPONENT} OR clan != other_clan"
    )
    candidates = lookup_join(
        unconnected_pairs, bucket_blocks.distinct(), ["bucket", "other_clan"]
    )
    by_node = (
        candidates.select("node", "block", "other").distinct().groupBy("node", "block")
    )
    return by_node.agg(collect_list("other").alias("others"))


def plan_tree_comparisons(blocks: DataFrame) -> DataFrame:
    """Plan comparisons along a spanning tree of each anchor's blocks, using one tile per block."""
    parent = expr(f"lane div {_TREE_FANOUT}")
    first_child = col("lane") * _TREE_FANOUT
    children = sequence(first_child, first_child + _TREE_FANOUT - 1)
    neighbors = F.filter(
        array_union(array(parent), children), lambda lane: lane < col("lanes")
    )
    return blocks.select(
        "node", "block", transform(neighbors, _block_id).alias("others")
    )


def _block_id(lane: Column) -> Column:
    return xxhash64("anchor", lane)


def _node_weight() -> Column:
    """Return a node's weight for block sizing. Long texts count as several nodes."""
    return greatest(col("size") / _SHINGLES_PER_NODE, lit(1))
