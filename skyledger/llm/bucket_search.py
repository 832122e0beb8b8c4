"""LSH candidate search for vector bundles that collide in a cross-polytope bucket and have similar signatures.

Embeddings often lie in a narrow cone, so one bucket can hold a large fraction of them even when they are
not near neighbours. A bucket's pairs are therefore never materialized. Each bucket is split into tiles of
bounded size, signatures are compared within each tile's join, and only matching pairs are emitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.cross_polytope import SIGNATURE_WORDS, CrossPolytopeHash
from skyledger.operators.joins import disable_broadcast
from skyledger.scratch import materialize, materialized

# For each signature word, the columns holding its bitwise AND and bitwise OR across members.
_MASKS = [(f"all_{word}", f"any_{word}") for word in range(SIGNATURE_WORDS)]


def find_candidate_pairs(
    members: DataFrame, lsh: CrossPolytopeHash, tile_rows: int = 512
) -> DataFrame:
    """Return ``left``/``right`` bundle pairs where one probes a home bucket of the other and signatures are similar.

    ``members`` has each vector's ``bundle``, that bundle's ``size``, and the vector's ``buckets`` and ``signature``.
    ``tile_rows`` is the approximate number of bundles on each side of a tile; it does not affect the result.
    """
    probes = _build_bucket_probes(members, lsh)
    counts = probes.groupBy("bucket").agg(
        F.count_if("is_home").alias("residents"), F.count("*").alias("visitors")
    )
    block_counts = counts.filter("residents > 0 AND visitors > 1").select(
        "bucket",
        *(
            F.ceil(F.col(side) / tile_rows).alias(f"{side}_blocks")
            for side in ("residents", "visitors")
        ),
    )
    with materialized(block_counts) as shared_buckets:
        collisions = probes.join(shared_buckets, "bucket")
        home_side = _replicate_to_tiles(
            collisions.filter("is_home"), "residents", "visitors"
        )
        probe_side = _replicate_to_tiles(collisions, "visitors", "residents")
        bundle_ids = F.col("residents.bundle"), F.col("visitors.bundle")
        pairs = (
            disable_broadcast(probe_side)
            .join(home_side, ["bucket", "residents_block", "visitors_block"])
            .filter(
                (bundle_ids[0] != bundle_ids[1])
                & (_min_hamming_distance("residents", "visitors") <= lsh.max_flips)
            )
        )
        return materialize(
            pairs.select(
                F.least(*bundle_ids).alias("left"),
                F.greatest(*bundle_ids).alias("right"),
            ).distinct()
        )


def _build_bucket_probes(members: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    """Return one row per bundle and probed bucket. Only multi-member bundles require a shuffle."""
    exploded = members.select(
        "bundle", "size", "signature", F.posexplode("buckets").alias("place", "bucket")
    )
    probes = exploded.select(
        "bucket",
        "bundle",
        "size",
        (F.col("place") % (lsh.hashes + 1) == 0).alias("is_home"),
        *(
            F.col("signature")[word].alias(name)
            for word, names in enumerate(_MASKS)
            for name in names
        ),
    )
    masks = [
        mask
        for all_col, any_col in _MASKS
        for mask in (
            F.bit_and(all_col).alias(all_col),
            F.bit_or(any_col).alias(any_col),
        )
    ]
    aggregated = (
        probes.filter("size > 1")
        .groupBy("bucket", "bundle")
        .agg(F.bool_or("is_home").alias("is_home"), *masks)
    )
    return probes.filter("size = 1").drop("size").unionByName(aggregated)


def _replicate_to_tiles(probes: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash-partition one side of each bucket into blocks, and replicate each for every block of the other side."""
    return probes.withColumns(
        {
            f"{side}_block": F.pmod(F.xxhash64("bundle"), f"{side}_blocks"),
            f"{other_side}_block": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            ),
        }
    ).alias(side)


def _min_hamming_distance(left: str, right: str) -> Column:
    """Return a lower bound on the Hamming distance: the bits where every left member differs from every right one."""

    def bits_only_in(side: str, other_side: str, all_col: str, any_col: str) -> Column:
        return F.col(f"{side}.{all_col}").bitwiseAND(
            F.bitwise_not(f"{other_side}.{any_col}")
        )

    diff_masks = (
        bits_only_in(left, right, *names).bitwiseOR(bits_only_in(right, left, *names))
        for names in _MASKS
    )
    return sum(map(F.bit_count, diff_masks))
