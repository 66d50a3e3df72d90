"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. MinHash LSH bands assign nodes to buckets. Nodes that share no bucket need no comparison.
3. The remaining nodes are partitioned into blocks of bounded size, co-locating similar nodes. Two
   blocks that share a bucket form a tile, and a node is sent to each tile where it has a candidate.
4. Within a tile, pairs are pruned by posterior match probability and the rest are verified exactly.

Each pair belongs to one tile, and a tile emits one row per node: its link count in that tile and
the smallest node connected to it (`relative`). A large near-duplicate cluster is therefore spread
over many tasks and its pairs are never materialized. Counting links requires all tiles of such a
cluster, while deduplication requires only enough to connect it.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from tickloom.llm.arrays import pack_bytes, unpack_bytes
from tickloom.llm.batches import apply_to_texts, sanitize_text, make_struct_array
from tickloom.llm.meetings import (
    assign_anchors,
    assign_blocks,
    plan_tree_comparisons,
    plan_bucket_comparisons,
    anchor_large_components,
)
from tickloom.llm.minhash import (
    SimilarityConfig,
    compute_intersection_sizes,
    prune_candidate_pairs,
    shingle_sets,
    compute_signatures,
)
from tickloom.llm.tables import (
    document_key,
    key_documents,
    load_documents,
    shuffle_partitions,
    materialize,
)
from tickloom.operators.components import connected_components, find_local_roots
from tickloom.operators.joins import lookup_join

BLOCK_NODES = 512
# Up to this many blocks, comparing all pairs in a cluster is cheaper than an extra pass.
_LARGE_CLUSTER_BLOCKS = 32

# Executes a comparison plan and returns rows of `node`, `relative` and `links`.
Comparison = Callable[[DataFrame], DataFrame]


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for every row.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold.
    `n_links` is the number of other rows linked to a row. A class is a connected component,
    identified by its smallest document ID.

    A text that is null or has no words has no links and forms a singleton class. A text shorter
    than a shingle is linked only to its duplicates. Duplicate rows are linked like any other
    identical texts. Null IDs sort last, so `class_id` is null only if all IDs in the class are.
    """
    return _assign_classes(docs, similarity, block_nodes, _find_all_links).select(
        "doc_id",
        coalesce("keeper.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest ID in each of `similarity_classes`."""
    is_canonical = (col("key") == col("keeper.key")).alias("stays")
    linked_docs = _assign_classes(
        docs, similarity, block_nodes, _find_spanning_links
    ).filter("keeper IS NOT NULL")
    duplicate_keys = materialize(
        linked_docs.groupBy("key", is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
    )
    flagged_docs = lookup_join(
        key_documents(docs), duplicate_keys.drop("count"), ["key"], "left"
    )
    deduplicated = flagged_docs.filter(col("stays").isNull())
    if not duplicate_keys.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents linked to it."""
    return similarity_classes(load_documents(spark, data_dir))


def _assign_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
    find_links: Callable[[DataFrame, Comparison, int], DataFrame],
) -> DataFrame:
    """Return each row's `doc_id` and `key`, with class details for rows that have links.

    Linked rows get `n_links`, `class_size` and the canonical row of their class (`keeper`).
    """
    sketch = apply_to_texts(
        partial(_sketch, similarity),
        "fingerprint binary, size bigint, signature binary",
    )
    sketches = materialize(
        docs.select("doc_id", document_key(), sketch.alias("sketch")).select(
            "doc_id", "key", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("fingerprint", "size", "signature")
        .agg(F.min(struct("key", "doc_id")).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    shared_buckets = materialize(_find_shared_buckets(nodes, similarity))
    links = find_links(
        shared_buckets, partial(_compare_in_tiles, docs, nodes, similarity), block_nodes
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links, "node", "relative").join(degrees, "node")
    linked_nodes = materialize(
        nodes.join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .select("fingerprint", "component", "first", "copies", "n_links")
    )
    classes = linked_nodes.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    class_lookup = lookup_join(linked_nodes, classes, ["component"]).drop(
        "component", "first", "copies"
    )
    doc_fingerprints = sketches.select("doc_id", "key", "fingerprint")
    return lookup_join(doc_fingerprints, class_lookup, ["fingerprint"], "left")


def _sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(sets, similarity.values)
    return make_struct_array(
        fingerprint=[xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        size=[len(shingles) for shingles in sets],
        signature=pack_bytes(
            signatures.ravel(), np.arange(len(sets) + 1) * similarity.values
        ),
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and shared LSH `bucket`, with the `count` of nodes in that bucket."""
    band = col("band")
    band_bytes = 2 * similarity.band_values
    bucket = xxhash64(band, substring("signature", band * band_bytes + 1, band_bytes))
    postings = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select("node", "size", bucket.alias("bucket"))
    return lookup_join(
        postings, postings.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )


def _find_all_links(
    mates: DataFrame, compare: Comparison, block_nodes: int
) -> DataFrame:
    return compare(
        plan_bucket_comparisons(
            mates, assign_blocks(assign_anchors(mates), block_nodes)
        )
    )


def _find_spanning_links(
    mates: DataFrame, compare: Comparison, block_nodes: int
) -> DataFrame:
    """Find links that yield the same classes as `_find_all_links`, but not the same link counts.

    Large near-duplicate clusters are first connected along a spanning tree of their blocks. After
    that, only pairs that could still merge two classes need to be compared.
    """
    anchors = assign_anchors(mates)
    blocks = assign_blocks(anchors, block_nodes)
    large_clusters = blocks.filter(col("lanes") > _LARGE_CLUSTER_BLOCKS)
    if large_clusters.isEmpty():
        return compare(plan_bucket_comparisons(mates, blocks))
    components = connected_components(
        compare(plan_tree_comparisons(large_clusters)), "node", "relative"
    )
    blocks = assign_blocks(
        anchor_large_components(anchors, components, block_nodes), block_nodes
    )
    known_links = components.selectExpr("node", "component AS relative", "1L AS links")
    return known_links.unionByName(compare(plan_bucket_comparisons(mates, blocks)))


def _compare_in_tiles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, visits: DataFrame
) -> DataFrame:
    candidates = materialize(
        nodes.select("node", "first.key", "copies", "signature").join(visits, "node")
    )
    texts = lookup_join(
        docs.select(document_key(), "text"), candidates.select("key"), ["key"], "semi"
    )
    steps = similarity.pruning_steps()
    return materialize(
        texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .withColumns({"text": sanitize_text(), "other": explode("others")})
        .select(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            *("block", "node", "copies", "signature", "text"),
        )
        .repartition(shuffle_partitions(docs.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, similarity, steps),
            "node bigint, relative bigint, links bigint",
        )
    )


def _compare_tile(
    tile: pa.Table, similarity: SimilarityConfig, steps: list[tuple[slice, int]]
) -> pa.Table:
    tile = tile.sort_by("node")
    blocks = tile["block"].to_numpy()
    if tile["low"][0] == tile["high"][0]:
        pairs = np.stack(np.triu_indices(len(tile), 1))
    else:
        pairs = np.stack(np.nonzero(blocks[:, None] < blocks))
    signatures = unpack_bytes(tile["signature"].combine_chunks())[0].view(np.uint16)
    pairs = prune_candidate_pairs(pairs, signatures.reshape(len(tile), -1), steps)

    if pairs.size:
        is_candidate = np.bincount(pairs.ravel(), minlength=len(tile)) > 0
        texts = tile["text"].combine_chunks().filter(is_candidate)
        sets = shingle_sets(texts, similarity.shingle_words)
        set_pairs = np.cumsum(is_candidate)[pairs] - 1
        intersection_sizes = compute_intersection_sizes(sets, set_pairs)
        set_sizes = np.array([len(shingles) for shingles in sets])
        pairs = pairs[
            :,
            similarity.is_reached(
                intersection_sizes,
                set_sizes[set_pairs].sum(axis=0) - intersection_sizes,
            ),
        ]

    nodes = tile["node"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(
        link_counts, pairs.ravel(), tile["copies"].to_numpy()[pairs[::-1].ravel()]
    )
    roots = nodes[find_local_roots(len(tile), pairs)]
    return pa.table({"node": nodes, "relative": roots, "links": link_counts}).filter(
        link_counts > 0
    )
