"""Link similar members within groups of any size without materializing all pairs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.functions.partitions import hash_bucket
from tallyreel.llm.batches import map_groups
from tallyreel.operators.joins import join_lookup
from tallyreel.workspace import materialize_checkpoint, materialize_parquet

# Takes member payloads and returns a predicate: (member index, candidate indices) -> link mask.
LinkPredicateFactory = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]

# Approximate number of members of a large group that are replicated to all of its blocks.
_NUM_ANCHORS = 16


def link_within_groups(
    members: DataFrame, make_predicate: LinkPredicateFactory, tile_blocks: int = 1
) -> DataFrame:
    """Return edges (``node``, ``label``) with the connectivity of a per-group all-pairs comparison.

    ``members`` has the columns ``group``, ``node`` and ``payload``, plus the group-level columns
    ``n_members`` and ``n_blocks``, the number of task-sized blocks the group is split into.

    Each block is first clustered independently. A few anchor members are replicated to every block
    of a group, so a large cluster of similar members gets a single label in linear time. Only the
    members outside the largest cluster are then compared with all others, in tiles of
    ``tile_blocks`` blocks per side. Larger tiles replicate each member fewer times.
    """
    labeled = materialize_parquet(
        _link_within_blocks(members, make_predicate), "linked-blocks"
    )
    edges = labeled.select("node", "label").filter(F.col("node") != F.col("label"))
    multi_block_members = labeled.filter(F.col("payload").isNotNull())
    cluster_sizes = multi_block_members.groupBy("group", "label").agg(
        F.count("*").alias("size")
    )
    largest_clusters = cluster_sizes.groupBy("group").agg(
        F.max(F.struct("size", "label")).alias("crowd"), F.sum("size").alias("total")
    )
    unresolved_groups = materialize_checkpoint(
        largest_clusters.filter(F.col("crowd.size") < F.col("total"))
    )
    if not unresolved_groups.isEmpty():
        unresolved_members = join_lookup(
            multi_block_members, unresolved_groups, ["group"]
        )
        edges = edges.union(
            _link_across_blocks(unresolved_members, make_predicate, tile_blocks)
        )
    return edges.distinct()


def _link_within_blocks(
    members: DataFrame, make_predicate: LinkPredicateFactory
) -> DataFrame:
    """Label the members of each block, emitting each payload once for multi-block groups."""

    def label_block(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        group, n_blocks, _ = key
        nodes, primary_flags, payloads = zip(*dict.fromkeys(rows))
        labels = _merge_labels(nodes, make_predicate(payloads))
        for node, label, is_primary, payload in zip(
            nodes, labels, primary_flags, payloads
        ):
            if is_primary and n_blocks > 1:
                yield group, n_blocks, node, label, payload
            elif node != label:
                yield group, n_blocks, node, label, None

    primary_block = hash_bucket(["group", "node"], F.col("n_blocks"))
    is_anchor = F.pmod(F.xxhash64("node", "group"), F.col("n_members")) < _NUM_ANCHORS
    blocks = F.when(is_anchor, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        F.array(primary_block)
    )
    block_members = members.withColumn("block", F.explode(blocks)).select(
        "group",
        "n_blocks",
        "block",
        "node",
        (F.col("block") == primary_block).alias("is_home"),
        "payload",
    )
    payload_type = members.schema["payload"].dataType.simpleString()
    schema = f"group bigint, n_blocks bigint, node bigint, label bigint, payload {payload_type}"
    return map_groups(
        block_members, ["group", "n_blocks", "block"], label_block, schema
    )


def _link_across_blocks(
    members: DataFrame, make_predicate: LinkPredicateFactory, tile_blocks: int
) -> DataFrame:
    """Compare each block of members outside the largest cluster with every block of the group."""

    def link_tile(_: tuple, rows: Iterator[tuple]) -> set[tuple]:
        labels, payloads = zip(*rows)
        merged = _merge_labels(labels, make_predicate(payloads))
        return {(old, new) for old, new in zip(labels, merged) if old != new}

    blocks_per_member = F.col("n_blocks") / tile_blocks / F.col("total")
    n_cluster_blocks = F.ceil(blocks_per_member * F.col("crowd.size"))
    n_other_blocks = F.ceil(blocks_per_member * (F.col("total") - F.col("crowd.size")))
    in_largest_cluster = F.col("label") == F.col("crowd.label")
    cluster_block = n_other_blocks + hash_bucket(["node"], n_cluster_blocks)
    block = F.when(in_largest_cluster, cluster_block).otherwise(
        hash_bucket(["node"], n_other_blocks)
    )
    n_partners = F.when(in_largest_cluster, n_other_blocks).otherwise(
        n_other_blocks + n_cluster_blocks
    )
    tiles = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        "group",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
        "label",
        "payload",
    )
    return map_groups(
        tiles, ["group", "low", "high"], link_tile, "node bigint, label bigint"
    )


def _merge_labels(
    labels: Sequence[int], is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> list:
    """Return the smallest label reachable from each member through links and shared labels.

    Each pair is compared at most once, and pairs already known to be connected are skipped.
    """
    labels = np.array(labels, np.int64)
    merged = labels.copy()
    unvisited = np.argsort(labels, kind="stable")
    while unvisited.size > 1:
        in_component = labels[unvisited] == labels[unvisited[0]]
        component = unvisited[in_component].tolist()
        unvisited = unvisited[~in_component]
        for member in component:
            if not unvisited.size:
                break
            neighbors = unvisited[is_linked(member, unvisited)]
            if neighbors.size:
                in_component = np.isin(labels[unvisited], labels[neighbors])
                component.extend(unvisited[in_component].tolist())
                unvisited = unvisited[~in_component]
        merged[component] = labels[component[0]]
    return merged.tolist()
