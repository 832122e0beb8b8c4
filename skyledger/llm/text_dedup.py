"""Near-duplicate text detection with HyperMinHash, verified against the full word shingle sets.

1. Documents with identical shingle sets are collapsed to one representative.
2. LSH banding over the sketch registers assigns the representatives to buckets.
3. Within buckets, the collision-corrected Jaccard estimate clusters them into candidate groups.
4. Only documents in a candidate group are re-read, and linked if their exact similarity meets the threshold.

Steps 3 and 4 run in ``group_links``, so buckets and candidate groups can be arbitrarily large.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    lengths_to_offsets,
    pack,
    pack_rows,
    concat_ranges,
    slice_text_batches,
    unpack,
    unpack_rows,
)
from skyledger.llm.frames import Batches, map_batches, deduplicate_by_id, select_texts
from skyledger.llm.group_links import Test, cluster_similar_members
from skyledger.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    Sketches,
    shingle_sets,
    compute_sketches,
)
from skyledger.operators.joins import skew_join, disable_broadcast
from skyledger.scratch import materialize, materialized

# Maximum probability that LSH banding misses a pair exactly at the similarity threshold.
_MAX_MISS_PROBABILITY = 1e-5
# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
_MARGIN_STANDARD_ERRORS = 6
_TILE_SHINGLES = 1 << 20


def find_near_duplicate_texts(
    documents: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Documents are linked if the Jaccard similarity of their shingles is at least ``min_similarity``; shingles are
    compared by 64-bit hashes. A text shorter than ``shingle_words`` forms one shingle. Null texts and texts with
    no words are never linked. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. ``tile_rows`` bounds the work per task and does not affect the result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(documents))
    schema = "doc_id long, n_shingles long, fingerprint binary, registers binary"
    with materialized(
        map_batches(texts, partial(_sketch_batches, shingle_words), schema)
    ) as sketches:
        nonempty_sketches = sketches.filter(F.col("n_shingles") > 0)
        exact_duplicates = materialize(_find_exact_duplicates(nonempty_sketches))
        candidates = materialize(
            _find_candidate_groups(
                nonempty_sketches, exact_duplicates, min_similarity, tile_rows
            )
        )
        components = _verify_candidate_groups(
            texts.join(candidates, "doc_id"), shingle_words, min_similarity, tile_rows
        )

        duplicate_components = skew_join(
            exact_duplicates, components.toDF("original", "root"), "original", "left"
        )
        roots = components.toDF("doc_id", "root").union(
            duplicate_components.select("doc_id", F.coalesce("root", "original"))
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        result = materialize(
            sketches.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", component_id
            )
        )
    return result.withColumn("kept", F.col("component_id") == F.col("doc_id"))


def choose_rows_per_band(min_similarity: float) -> int:
    """Return the largest LSH band size (up to 16 registers) within the miss probability limit, or 1 if none is."""
    valid_sizes = (
        rows
        for rows in range(1, 17)
        if (1 - min_similarity**rows) ** (NUM_BUCKETS // rows) <= _MAX_MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to its ``original``, the smallest id with an identical shingle set."""
    fingerprint_groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    duplicates = skew_join(
        sketches, fingerprint_groups.filter(F.col("holders") > 1), "fingerprint"
    )
    return duplicates.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _find_candidate_groups(
    sketches: DataFrame,
    exact_duplicates: DataFrame,
    min_similarity: float,
    tile_rows: int,
) -> DataFrame:
    """Assign a candidate ``group`` to each representative with an estimated near-duplicate in a shared LSH bucket."""
    representatives = sketches.join(
        exact_duplicates, "doc_id", "left_anti"
    ).withColumnRenamed("doc_id", "id")
    items = sketches.select(F.col("doc_id").alias("id"), "n_shingles", "registers")
    with materialized(
        _build_lsh_buckets(representatives, choose_rows_per_band(min_similarity))
    ) as buckets:
        members = buckets.withColumn("load", F.lit(1 / tile_rows))
        components = cluster_similar_members(
            members, items, partial(_make_estimated_jaccard_test, min_similarity)
        )
    return components.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("doc_id")
    ).distinct()


def _verify_candidate_groups(
    candidates: DataFrame, shingle_words: int, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return the connected components within each candidate ``group``, using exact Jaccard similarity."""
    schema = "group long, id long, n_shingles long, registers binary, shingles binary"
    load = F.greatest(F.col("n_shingles") / _TILE_SHINGLES, F.lit(1 / tile_rows)).alias(
        "load"
    )
    with materialized(
        map_batches(candidates, partial(_shingle_batches, shingle_words), schema)
    ) as shingled:
        members = shingled.select("group", "id", load)
        return cluster_similar_members(
            members,
            shingled.drop("group"),
            partial(_make_exact_jaccard_test, min_similarity),
        )


def _build_lsh_buckets(sketches: DataFrame, rows: int) -> DataFrame:
    """Return the members of all non-singleton LSH buckets. Buckets with the same minimum id form one ``group``.

    Near-duplicates collide in most bands, so merging buckets avoids repeating the comparison for every band.
    """
    band_bytes = rows * REGISTER_DTYPE.itemsize
    bands = range(NUM_BUCKETS // rows)
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in bands
    ]
    entries = sketches.select("id", F.explode(F.array(*bucket_keys)).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("group"), F.count("*").alias("size")
    )
    shared_buckets = buckets.filter(F.col("size") > 1).drop("size")
    return (
        skew_join(disable_broadcast(entries), shared_buckets, "bucket")
        .select("group", "id")
        .distinct()
    )


def _sketch_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        digests = [
            hashlib.blake2b(shingles[start:stop], digest_size=16).digest()
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": digests,
                "registers": pack_rows(compute_sketches(shingles, offsets)),
            }
        )


def _shingle_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "group": batch["group"],
                "id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "registers": pack_rows(compute_sketches(shingles, offsets)),
                "shingles": pack(shingles, offsets),
            }
        )


def _make_estimated_jaccard_test(min_similarity: float, rows: pa.RecordBatch) -> Test:
    min_estimate = min_similarity - _MARGIN_STANDARD_ERRORS * math.sqrt(
        min_similarity * (1 - min_similarity) / NUM_BUCKETS
    )
    sketches = Sketches(
        unpack_rows(rows["registers"], REGISTER_DTYPE), rows["n_shingles"].to_numpy()
    )
    return lambda row, candidates: sketches.jaccard(row, candidates) >= min_estimate


def _make_exact_jaccard_test(min_similarity: float, rows: pa.RecordBatch) -> Test:
    prefilter = _make_estimated_jaccard_test(min_similarity, rows)
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    shingles, offsets = unpack(rows["shingles"], np.uint64)
    sizes = np.diff(offsets)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = prefilter(row, candidates)
        candidates = candidates[is_match]
        query_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match[is_match] = (
            threshold.denominator * intersection_sizes
            >= threshold.numerator
            * (len(query_shingles) + sizes[candidates] - intersection_sizes)
        )
        return is_match

    return is_similar
