"""Similarity clustering within groups of any size, without materializing pairs.

Members are compared in tiles of bounded size. Each tile skips pairs that are already connected and
emits only cluster merges, so a group of duplicates costs about one comparison per member.

A group too large for one tile is hash-partitioned into tiles twice, with different salts, which connects
most of its members. Members still outside the largest cluster are then compared with the whole group,
block by block. The resulting clusters are therefore identical to those of an all-pairs comparison.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import rebatch_by_group
from skyledger.llm.frames import Batches, map_batches
from skyledger.operators.components import connected_components
from skyledger.operators.joins import skew_join
from skyledger.scratch import materialize

# A Test is a similarity predicate: given a row index and candidate indices, it reports which candidates match.
# A Matcher builds the Test for a batch of items.
Test = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], Test]


def cluster_similar_members(
    members: DataFrame, items: DataFrame, matcher: Matcher
) -> DataFrame:
    """Link similar members of each group, and map each ``node`` to its ``root``, the smallest id in its component.

    ``members`` has distinct rows of ``group``, ``id`` and ``load`` (the fraction of a tile that the item occupies).
    ``items`` has each ``id`` and the columns the matcher needs. Both are read several times. Roots have no output row.
    """
    block_counts = members.groupBy("group").agg(
        _block_count(F.sum(_decimal_load())).alias("blocks")
    )
    large_groups = materialize(block_counts.filter(F.col("blocks") > 1))
    clusters = connected_components(
        _compute_links(_assign_initial_tiles(members, large_groups), items, matcher)
    )
    if large_groups.isEmpty():
        return clusters
    new_links = _compute_links(
        _assign_remaining_tiles(
            skew_join(members, large_groups.select("group"), "group"), clusters
        ),
        items,
        matcher,
    )
    return (
        clusters
        if new_links.isEmpty()
        else connected_components(clusters.union(new_links))
    )


def _decimal_load() -> Column:
    """Cap ``load`` at 1 and cast to decimal, so sums are order-independent and task retries assign the same tiles."""
    return F.least("load", F.lit(1.0)).cast("decimal(8,7)")


def _block_count(load: Column) -> Column:
    return F.ceil(load).cast("long")


def _assign_initial_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    with_block_counts = skew_join(members, large_groups, "group", "left").fillna(
        1, "blocks"
    )
    replicated = with_block_counts.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    return replicated.select(
        "group",
        F.col("deal").alias("down"),
        F.pmod(F.xxhash64("id", "deal"), "blocks").alias("across"),
        "id",
        F.col("id").alias("class"),
        F.lit(0).alias("side"),
    )


def _assign_remaining_tiles(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair each non-core block with itself, each later one and each block of the core (largest) cluster."""
    clustered = materialize(
        members.join(clusters.toDF("id", "class"), "id", "left").withColumn(
            "class", F.coalesce("class", "id")
        )
    )
    cluster_loads = clustered.groupBy("group", "class").agg(
        F.sum(_decimal_load()).alias("load")
    )
    block_counts = cluster_loads.groupBy("group").agg(
        F.max_by("class", F.struct("load", "class")).alias("core"),
        _block_count(F.max("load")).alias("core_blocks"),
        _block_count(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    non_core_blocks, core_blocks, block, other_block = map(
        F.col, ["stray_blocks", "core_blocks", "block", "partner"]
    )
    is_non_core = F.col("class") != F.col("core")
    id_hash = F.xxhash64("id")
    assignments = skew_join(
        clustered, block_counts.filter(non_core_blocks > 0), "group"
    ).select(
        "*",
        F.when(is_non_core, F.pmod(id_hash, non_core_blocks))
        .otherwise(non_core_blocks + F.pmod(id_hash, core_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_non_core, non_core_blocks + core_blocks).otherwise(
                    non_core_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    return assignments.select(
        "group",
        F.least(block, other_block).alias("down"),
        F.greatest(block, other_block).alias("across"),
        "id",
        "class",
        (block > other_block).cast("int").alias("side"),
    )


def _compute_links(
    assignments: DataFrame, items: DataFrame, matcher: Matcher
) -> DataFrame:
    tile_keys = ["group", "down", "across"]
    tiles = (
        assignments.join(items, "id")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "side", "id")
    )
    return materialize(
        map_batches(
            tiles, partial(_link_tiles, tile_keys, matcher), "node long, root long"
        )
    )


def _link_tiles(tile_keys: list[str], matcher: Matcher, batches: Batches) -> Batches:
    for batch, bounds in rebatch_by_group(batches, tile_keys):
        is_similar = matcher(batch)
        labels = batch["class"].to_numpy()
        sides = batch["side"].to_numpy()
        merged_labels = labels.copy()
        for start, stop in pairwise(bounds.tolist()):
            _merge_clusters(
                is_similar,
                start,
                merged_labels[start:stop],
                int(sides[start:stop].sum()),
            )
        nodes, roots = np.unique(
            np.array([labels, merged_labels])[:, labels != merged_labels], axis=1
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _merge_clusters(
    is_similar: Test, offset: int, labels: np.ndarray, right_count: int
) -> None:
    """Compare a tile's left side with its right (or itself, if none), merging matches in place to the lowest label."""
    left_count = len(labels) - right_count
    for row in range(left_count):
        start = left_count if right_count else row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(
            matches := candidates[is_similar(offset + row, offset + candidates)]
        ):
            linked_labels = np.append(labels[matches], labels[row])
            labels[np.isin(labels, linked_labels, kind="sort")] = linked_labels.min()
