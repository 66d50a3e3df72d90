from collections import defaultdict
from itertools import combinations

from pyspark.sql.functions import col, when

from tickloom.llm.meetings import (
    assign_anchors,
    assign_blocks,
    plan_tree_comparisons,
    plan_bucket_comparisons,
    anchor_large_components,
)

NODES, BLOCK_NODES = 3000, 30


def make_single_bucket_df(spark):
    nodes = spark.range(NODES).toDF("node")
    return nodes.selectExpr("node", "9 AS size", "5L AS bucket", f"{NODES} AS count")


def test_tree_plan_connects_all_blocks_with_one_pair_per_block(spark):
    plan_rows = plan_tree_comparisons(
        assign_blocks(assign_anchors(make_single_bucket_df(spark)), BLOCK_NODES)
    ).collect()
    neighbors = defaultdict(set)
    for row in plan_rows:
        neighbors[row.block].update(row.others)
    assert all(
        block in neighbors[other] for block in neighbors for other in neighbors[block]
    )
    block_pairs = {
        frozenset((block, other)) for block in neighbors for other in neighbors[block]
    }
    assert (
        len(plan_rows) == NODES
        and len(block_pairs) == len(neighbors) == NODES // BLOCK_NODES
    )
    reachable = {plan_rows[0].block}
    for _ in range(4):
        reachable = reachable.union(*(neighbors[block] for block in reachable))
    assert reachable == set(neighbors)


def test_large_component_is_compared_with_all_outside_nodes_but_not_itself(spark):
    bucket_members = make_single_bucket_df(spark)
    outside_nodes = range(5)
    component = when(col("node") < 5, 3).otherwise(5).cast("bigint").alias("component")
    components = bucket_members.filter("node >= 3").select("node", component)
    blocks = assign_blocks(
        anchor_large_components(
            assign_anchors(bucket_members), components, BLOCK_NODES
        ),
        BLOCK_NODES,
    )
    plan_by_node = {
        row.node: row
        for row in plan_bucket_comparisons(bucket_members, blocks).collect()
    }

    def are_compared(left, right):
        left = plan_by_node[left]
        right = plan_by_node[right]
        return left.block in right.others and right.block in left.others

    assert all(
        are_compared(outside_node, node)
        for outside_node in outside_nodes
        for node in range(NODES)
    )
    assert not any(are_compared(*pair) for pair in combinations(range(5, 200), 2))
    assert sum(len(row.others) for row in plan_by_node.values()) < 2 * NODES
