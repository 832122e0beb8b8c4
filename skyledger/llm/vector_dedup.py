"""Find near-duplicate embeddings with cross-polytope LSH, verifying candidates by exact cosine similarity.

A duplicate group can be very large, so the vectors in a hot bucket are first clustered around their
centroid. Those within half the threshold angle of it form a *clique*, since they are all pairwise linked.
Those somewhat further out form an *outer cluster*. Every other vector is a singleton clique.

Candidates are pairs of clusters, which ``bucket_search`` finds without shuffling vectors. For most, the
triangle inequality on the centroids shows that either all member pairs link or none do. The rest, and
each outer cluster paired with itself, are compared by matrix multiplication in bounded-size blocks.
This yields a link count and a component per vector without materializing a list of pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bucket_search import find_candidate_pairs
from skyledger.llm.cross_polytope import CrossPolytopeHash
from skyledger.llm.frames import Batches, map_batches, deduplicate_by_id
from skyledger.operators.components import connected_components
from skyledger.operators.frames import union_all
from skyledger.operators.joins import skew_join, disable_broadcast
from skyledger.scratch import materialize, materialized

# Well above the rounding error of acos. Angles this close to a threshold fall back to the exact cosine.
_ANGLE_TOLERANCE = 1e-5
# A bucket with more vectors than this is hot. Outer clusters extend to the factor below times the threshold angle.
_DENSE_GROUP_SIZE = 16
_HALO_RADIUS_FACTOR = 1.5
_ELEMENTS_PER_BLOCK = 1 << 15
_ELEMENTS_PER_CHUNK = 1 << 17


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.9999,
    vector_col: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each ``vec_id``.

    Pairs below ``min_cosine`` are never linked, and a pair at the threshold is found with probability ``recall``.
    Vectors that are null, empty or zero, or have a null or non-finite element, have no links. Vectors of
    different lengths never link to each other. Rows with a null id are dropped, and duplicate ids resolve to
    the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    typed = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    deduped = deduplicate_by_id(typed, "vec_id", ["vector"])
    by_length = (
        deduped.filter(F.size("vector") > 0)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    count, length = by_length.agg(
        F.sum("count"), F.max_by("length", F.struct("count", "length"))
    ).first()
    lsh = CrossPolytopeHash.tuned(count or 0, length or 1, min_cosine, recall, seed)
    schema = "vec_id long, vector array<double>, norm double, buckets array<long>, signature array<long>"
    max_angle = math.acos(min_cosine)
    with materialized(
        map_batches(
            deduped.filter(F.size("vector") > 0), partial(_hash_batches, lsh), schema
        )
    ) as hashed:
        members, clusters = _cluster_vectors(hashed, lsh, max_angle)

    pairs = materialize(
        _prune_candidate_pairs(find_candidate_pairs(members, lsh), clusters, max_angle)
    )
    self_pairs = clusters.filter(~F.col("is_clique")).select(
        F.col("bundle").alias("left"), F.col("bundle").alias("right")
    )
    fully_linked = pairs.filter("all_link")
    to_verify = (
        pairs.filter(~F.col("all_link")).select("left", "right").union(self_pairs)
    )
    block_links = materialize(_compute_block_links(to_verify, members, min_cosine))

    # Each clique is a single graph node, while each member of an outer cluster is its own node.
    roots = connected_components(
        fully_linked.select("left", "right").union(block_links.select("node", "root"))
    )
    node_links = union_all(
        [
            fully_linked.select(
                F.col("left").alias("node"), F.col("right_size").alias("links")
            ),
            fully_linked.select(
                F.col("right").alias("node"), F.col("left_size").alias("links")
            ),
            roots,
        ]
    )
    nodes = node_links.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    vector_links = union_all(
        [
            deduped.select(
                "vec_id", F.lit(0).alias("links"), F.col("vec_id").alias("root")
            ),
            members.filter("is_clique AND size > 1").selectExpr(
                "vec_id", "size - 1 AS links", "node AS root"
            ),
            skew_join(members, nodes, "node").select("vec_id", "links", "root"),
            block_links.select("vec_id", "links"),
        ]
    )
    totals = vector_links.groupBy("vec_id").agg(
        F.sum("links").alias("n_links"), F.min("root").alias("component_id")
    )
    return totals.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _angle(left: Column, right: Column) -> Column:
    products = F.zip_with(left["vector"], right["vector"], lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) / (
        left["norm"] * right["norm"]
    )
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


def _find_hot_bucket_vectors(hashed: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    """Return the vectors in a hot bucket of any hash table, each with its largest such bucket as ``crowd``."""
    primary_buckets = F.filter(
        "buckets", lambda _, index: index % (lsh.hashes + 1) == 0
    )
    bucket_members = hashed.select("vec_id", F.explode(primary_buckets).alias("crowd"))
    hot_buckets = materialize(
        bucket_members.groupBy("crowd")
        .count()
        .filter(F.col("count") > _DENSE_GROUP_SIZE)
    )
    largest_bucket = F.max(F.struct("count", "crowd"))["crowd"].alias("crowd")
    assignments = materialize(
        bucket_members.join(hot_buckets, "crowd").groupBy("vec_id").agg(largest_bucket)
    )
    return hashed.select("vec_id", "vector", "norm").join(assignments, "vec_id")


def _compute_centroids(hot_vectors: DataFrame) -> DataFrame:
    """Compute the mean of the normalized vectors in each hot bucket."""
    components = hot_vectors.select(
        "crowd", "norm", F.posexplode("vector").alias("axis", "component")
    )
    means = components.groupBy("crowd", "axis").agg(
        F.avg(F.col("component") / F.col("norm")).alias("mean")
    )
    vector = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    norm = F.sqrt(F.sum(F.col("mean") * F.col("mean")))
    return means.groupBy("crowd").agg(
        F.struct(vector.alias("vector"), norm.alias("norm")).alias("centre")
    )


def _cluster_vectors(
    hashed: DataFrame, lsh: CrossPolytopeHash, max_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Return vectors with their cluster's smallest id as ``bundle``, and clusters with ``centre`` and ``radius``."""
    point = F.struct("vector", "norm")
    hot_vectors = materialize(_find_hot_bucket_vectors(hashed, lsh))
    centroids = materialize(_compute_centroids(hot_vectors))
    near_centroid = (
        hot_vectors.join(centroids, "crowd")
        .select("vec_id", "crowd", _angle(point, F.col("centre")).alias("angle"))
        .filter(F.col("angle") <= _HALO_RADIUS_FACTOR * max_angle)
        .withColumn("is_clique", F.col("angle") <= max_angle / 2 - _ANGLE_TOLERANCE)
    )
    cluster_stats = near_centroid.groupBy("crowd", "is_clique").agg(
        F.min("vec_id").alias("bundle"),
        F.count("*").alias("size"),
        F.max("angle").alias("radius"),
    )
    # Materialize so Spark knows the size and, if it is small, broadcasts it instead of shuffling all vectors.
    clustered = materialize(
        skew_join(near_centroid, cluster_stats, ["crowd", "is_clique"]).drop("angle")
    )
    assigned = hashed.join(clustered, "vec_id", "left").withColumn(
        "bundle", F.coalesce("bundle", "vec_id")
    )
    node = F.when(F.col("is_clique"), F.col("bundle")).otherwise(F.col("vec_id"))
    members = materialize(
        assigned.fillna({"is_clique": True, "size": 1, "radius": 0.0}).withColumn(
            "node", node
        )
    )

    representatives = members.filter(F.col("vec_id") == F.col("bundle"))
    singletons = representatives.filter(F.col("crowd").isNull()).withColumn(
        "centre", point
    )
    clusters = singletons.unionByName(representatives.join(centroids, "crowd"))
    return members, clusters.select("bundle", "centre", "radius", "size", "is_clique")


def _prune_candidate_pairs(
    candidates: DataFrame, clusters: DataFrame, max_angle: float
) -> DataFrame:
    """Keep the cluster pairs close enough for members to link. ``all_link`` flags fully linked pairs of cliques."""
    paired_clusters = clusters.join(
        _get_paired_clusters(candidates), "bundle", "left_semi"
    )
    for side in ("left", "right"):
        side_clusters = paired_clusters.select(
            F.col("bundle").alias(side), F.struct("*").alias(f"{side}_bundle")
        )
        candidates = skew_join(candidates, side_clusters, side)
    left = F.col("left_bundle")
    right = F.col("right_bundle")
    # Wrap the angle in a generator so it is evaluated once rather than at every reference.
    with_angle = candidates.withColumn(
        "angle", F.explode(F.array(_angle(left["centre"], right["centre"])))
    )
    angle = F.col("angle")
    margin = left["radius"] + right["radius"] + _ANGLE_TOLERANCE
    return with_angle.filter(angle - margin <= max_angle).select(
        "left",
        "right",
        left["size"].alias("left_size"),
        right["size"].alias("right_size"),
        (left["is_clique"] & right["is_clique"] & (angle + margin <= max_angle)).alias(
            "all_link"
        ),
    )


def _get_paired_clusters(pairs: DataFrame) -> DataFrame:
    """Return the distinct cluster ids in ``pairs``, materialized so that joins are planned with their actual size."""
    return materialize(
        pairs.select(F.explode(F.array("left", "right")).alias("bundle")).distinct()
    )


def _compute_block_links(
    pairs: DataFrame, members: DataFrame, min_cosine: float
) -> DataFrame:
    """For each block pair, return every linked vector's ``links`` count and smallest reachable node (``root``)."""
    block_count = F.ceil(
        F.col("size") * F.greatest(F.size("vector"), F.lit(32)) / _ELEMENTS_PER_BLOCK
    )
    blocks = materialize(
        members.join(_get_paired_clusters(pairs), "bundle", "left_semi")
        .groupBy("bundle", F.pmod(F.xxhash64("vec_id"), block_count).alias("number"))
        .agg(
            F.collect_list(F.struct("vec_id", "node", "vector", "norm")).alias("block")
        )
    )
    # Enumerate block pairs before attaching vectors, so the join key is a block and large clusters cause no skew.
    for side in ("left", "right"):
        pairs = pairs.join(
            blocks.select(
                F.col("bundle").alias(side), F.col("number").alias(f"{side}_number")
            ),
            side,
        )
    tiles = pairs.filter(
        (F.col("left") != F.col("right"))
        | (F.col("left_number") <= F.col("right_number"))
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for side in ("left", "right"):
        keys = [side, f"{side}_number"]
        tiles = disable_broadcast(tiles.repartition(num_partitions, *keys)).join(
            blocks.toDF(*keys, f"{side}_block"), keys
        )
    return map_batches(
        tiles,
        partial(_count_links, min_cosine),
        "vec_id long, links long, node long, root long",
    )


def _hash_batches(lsh: CrossPolytopeHash, batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length = batch.filter(lengths == length)
            chunk_size = max(_ELEMENTS_PER_CHUNK // length, 1)
            for start in range(0, same_length.num_rows, chunk_size):
                yield _hash_same_length_vectors(
                    lsh, same_length.slice(start, chunk_size)
                )


def _hash_same_length_vectors(
    lsh: CrossPolytopeHash, batch: pa.RecordBatch
) -> pa.RecordBatch:
    vectors = _to_matrix(batch["vector"])
    max_abs = np.abs(vectors).max(axis=1)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    vectors = np.ldexp(vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None])
    return pa.record_batch(
        {
            "vec_id": batch["vec_id"].filter(is_valid),
            "vector": _to_list_array(vectors),
            "norm": np.linalg.norm(vectors, axis=1),
            "buckets": _to_list_array(lsh.buckets(vectors)),
            "signature": _to_list_array(lsh.signatures(vectors)),
        }
    )


def _count_links(min_cosine: float, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        block_pairs = zip(batch["left_block"], batch["right_block"])
        results = np.hstack(
            [
                _compute_tile_links(left.values, right.values, min_cosine)
                for left, right in block_pairs
            ]
        )
        yield pa.record_batch(list(results), ["vec_id", "links", "node", "root"])


def _compute_tile_links(
    left: pa.StructArray, right: pa.StructArray, min_cosine: float
) -> np.ndarray:
    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([left.field(name), right.field(name)])

    dot_products = (
        _to_matrix(left.field("vector")) @ _to_matrix(right.field("vector")).T
    )
    adjacency = (
        dot_products / np.outer(left.field("norm"), right.field("norm")) >= min_cosine
    )
    ids = concat_field("vec_id")
    nodes = concat_field("node")
    if ids[0] == ids[len(left)]:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.concatenate([adjacency.sum(axis=1), adjacency.sum(axis=0)])

    roots, previous_roots = nodes, None
    while not np.array_equal(roots, previous_roots):
        left_roots, right_roots = np.split(previous_roots := roots, [len(left)])
        left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, nodes.max()).min(axis=1)
        )
        right_roots = np.minimum(
            right_roots,
            np.where(adjacency, left_roots[:, None], nodes.max()).min(axis=0),
        )
        roots = np.concatenate([left_roots, right_roots])
    return np.array([ids, link_counts, nodes, roots])[:, link_counts > 0]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * math.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(offsets, rows.ravel())
