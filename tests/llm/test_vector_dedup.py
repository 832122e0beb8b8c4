import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.bucket_search import find_candidate_pairs
from skyledger.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from skyledger.llm.vector_dedup import find_near_duplicate_vectors
from skyledger.operators.frames import create_small_dataframe
from skyledger.sources.tables import read_table
from tests.llm.corpora import connected_components


def table(spark, rows):
    extra_columns = {
        name: F.lit("extra") for name in ("vector", "norm", "bundle", "kept", "label")
    }
    return (
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
        .repartition(3)
        .withColumns(extra_columns)
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = connected_components(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


def test_tuning_uses_more_hashes_and_tables_for_larger_corpus():
    small, large = (
        CrossPolytopeHash.tuned(count, 64, 0.95, 0.999) for count in (10**3, 10**10)
    )
    assert small.hashes < large.hashes and small.tables < large.tables < 100


@pytest.mark.parametrize("dimensions", [2, 5, 64, 300])
def test_combined_bucket_and_signature_filters_meet_recall_at_threshold(dimensions):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(5000, dimensions, 2))).Q
    left = bases @ [1, 0]
    right = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    lsh = CrossPolytopeHash.tuned(10**4, dimensions, 0.95, 0.99)
    left_buckets = lsh.buckets(left)
    right_buckets = lsh.buckets(right)
    shares_bucket = (
        (left_buckets == right_buckets[..., :1])
        | (right_buckets == left_buckets[..., :1])
    ).any(axis=(1, 2))
    hamming_distances = np.bitwise_count(
        (lsh.signatures(left) ^ lsh.signatures(right)).view(np.uint64)
    ).sum(axis=1)
    assert (shares_bucket & (hamming_distances <= lsh.max_flips)).mean() >= 0.99


@pytest.mark.parametrize("tile_rows", [37, 512])
def test_candidate_pairs_exclude_dissimilar_vectors_in_same_bucket(spark, tile_rows):
    vectors = np.random.default_rng(2).normal(size=(300, 64))
    vectors[[100, 200, 201]] = vectors[[0, 1, 1]] + 0.2 * vectors[[100, 200, 201]]
    lsh = CrossPolytopeHash.tuned(len(vectors), 64, 0.95, 0.9999)
    bundle_ids = [200 if vec_id == 201 else vec_id for vec_id in range(len(vectors))]
    signatures = lsh.signatures(vectors).tolist()
    rows = [
        (bundle_id, bundle_ids.count(bundle_id), [7], signature)
        for bundle_id, signature in zip(bundle_ids, signatures)
    ]
    members_df = create_small_dataframe(
        spark,
        rows,
        "bundle long, size long, buckets array<long>, signature array<long>",
    )
    assert sorted(
        map(tuple, find_candidate_pairs(members_df, lsh, tile_rows).collect())
    ) == [(0, 100), (1, 200)]


@pytest.mark.parametrize("dimensions", [5, 64])
def test_exact_duplicates_clusters_and_chains_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    clusters = [
        rng.normal(size=dimensions) + noise * rng.normal(size=(size, dimensions))
        for size, noise in [
            (150, 0),
            (600, 0.05),
            (150, 0.15),
            (100, 0.23),
            *[(2, 0.22)] * 100,
            (200, 100),
        ]
    ]
    chain = rng.normal(size=dimensions) + np.cumsum(
        0.25 * rng.normal(size=(30, dimensions)), axis=0
    )
    border_points = clusters[1][0] + 0.32 * rng.normal(size=(20, dimensions))
    narrow_cone = rng.normal(size=dimensions) + 0.4 * rng.normal(size=(300, dimensions))
    vectors = rng.permutation(np.vstack([*clusters, chain, border_points, narrow_cone]))
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), recall=1 - 1e-7
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(vectors)


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vector = [1.0, 2.0]
    rows = [
        *enumerate(invalid_vectors),
        (20, vector),
        (20, vector),
        (21, [1e300, 2e300]),
        (22, [*vector, 0.0]),
        (None, vector),
    ]
    rows += [(30, [-3.0, -4.0]), (31, [-4.0, -3.0])]
    *other_rows, left, right = sorted(
        map(
            tuple,
            find_near_duplicate_vectors(
                table(spark, rows), min_cosine=24 / 25
            ).collect(),
        )
    )
    assert (left, right) == ((30, 1, 30, True), (31, 1, 30, False))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert other_rows == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, small_tables, "embeddings").collect())
        ]
    )
    assert sorted(
        map(tuple, queries.embedding_near_duplicates(spark, small_tables).collect())
    ) == brute_force_dedup(vectors)
