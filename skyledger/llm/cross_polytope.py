"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to
the nearest signed axis. A table's bucket key combines several such hashes. In addition to its home
bucket, a vector probes each bucket obtained by replacing one hash with its second-nearest axis.

The sign bits of additional rotations form a short signature. Two vectors differ in each bit with
probability angle / pi (Charikar, 2002), which filters out most false positives in a bucket.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from skyledger.llm.words import mix64

SIGNATURE_WORDS = 2

_SIGNATURE_BITS = 64 * SIGNATURE_WORDS
# The fraction of the false-negative budget allocated to the signature filter. The tables get the rest.
_SIGNATURE_MISS_FRACTION = 0.1
_ROTATION_ROUNDS = 3
_MIN_PADDED_DIMENSIONS = 32
_TRIAL_PAIRS = 2000
_BUCKETS_PER_VECTOR = 8


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH scheme with ``tables`` independent hash tables and ``hashes`` hash functions per table.

    Vectors that collide in a bucket are candidates if their signatures' Hamming distance is at most ``max_flips``.
    """

    tables: int
    hashes: int
    seed: int = 0
    max_flips: int = _SIGNATURE_BITS

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimensions: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> Self:
        """Choose enough hashes to make random collisions rare, and enough tables to reach ``recall`` at ``min_cosine``.

        The per-table collision probability is estimated from random pairs at that similarity, then reduced
        by three standard errors. Recall is higher for more similar pairs.
        """
        num_hashes = math.ceil(
            math.log(
                _BUCKETS_PER_VECTOR * max(num_vectors, 1),
                2 * _padded_dimensions(dimensions),
            )
        )
        single_table = cls(1, num_hashes, seed)
        left_keys, right_keys = (
            single_table.buckets(side)[:, 0]
            for side in _random_pairs(_padded_dimensions(dimensions), min_cosine)
        )
        hits = (left_keys == right_keys[:, :1]).any(axis=1) | (
            right_keys == left_keys[:, :1]
        ).any(axis=1)
        collision_prob = max(
            hits.mean() - 3 * hits.std() / math.sqrt(len(hits)) - 1 / len(hits),
            1 / len(hits),
        )
        num_tables = math.ceil(
            math.log((1 - _SIGNATURE_MISS_FRACTION) * (1 - recall), 1 - collision_prob)
        )
        return replace(
            single_table,
            tables=num_tables,
            max_flips=_hamming_threshold(
                min_cosine, _SIGNATURE_MISS_FRACTION * (1 - recall)
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys for each vector and table: the home bucket first, then the additional probes."""
        (num_vectors, dimensions), columns = vectors.shape, self._dense_columns(vectors)
        keys = np.empty((num_vectors, self.tables, 1 + self.hashes), np.uint64)
        for table in range(self.tables):
            terms = [
                self._terms(columns, [self.seed, dimensions, table, hash_idx])
                for hash_idx in range(self.hashes)
            ]
            nearest, second_nearest = np.stack(terms, axis=-1)
            home_keys = nearest.sum(axis=1, keepdims=True)
            keys[:, table] = np.hstack(
                [home_keys, home_keys - nearest + second_nearest]
            )
        return keys.view(np.int64)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``SIGNATURE_WORDS`` words of sign bits per vector, using rotations independent of the hash tables."""
        columns = self._dense_columns(vectors)
        rng = np.random.default_rng([self.seed, vectors.shape[1], self.tables])
        sign_bits = np.vstack(
            [
                _apply_random_rotation(columns, rng) < 0
                for _ in range(0, _SIGNATURE_BITS, len(columns))
            ]
        )[:_SIGNATURE_BITS]
        return np.ascontiguousarray(np.packbits(sign_bits, axis=0).T).view("<i8")

    def _dense_columns(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors as zero-padded columns, rotated twice since once does not randomize sparse vectors."""
        num_vectors, dimensions = vectors.shape
        padded = np.zeros((_padded_dimensions(dimensions), num_vectors), np.float32)
        padded[:dimensions] = vectors.T
        rng = np.random.default_rng(self.seed)
        return _apply_random_rotation(_apply_random_rotation(padded, rng), rng)

    @staticmethod
    def _terms(columns: np.ndarray, seed: list[int]) -> np.ndarray:
        """Return the additive bucket key terms for each column's nearest and second-nearest axes."""
        rng = np.random.default_rng(seed)
        columns, num_vectors = _apply_random_rotation(columns, rng), columns.shape[1]
        magnitudes = np.abs(columns)
        column_indices = np.arange(num_vectors)
        vertices = np.empty((2, num_vectors), np.uint64)
        for vertex_ids in vertices:
            axes = magnitudes.argmax(axis=0)
            vertex_ids[:] = 2 * axes + (columns[axes, column_indices] < 0)
            magnitudes[axes, column_indices] = -1
        return mix64(vertices + rng.integers(1 << 63, dtype=np.uint64))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to columns of power-of-two length. Overwrites the input."""
    half = len(columns) // 2
    buffer = np.empty_like(columns)
    for _ in range(half.bit_length()):
        np.add(columns[::2], columns[1::2], out=buffer[:half])
        np.subtract(columns[::2], columns[1::2], out=buffer[half:])
        columns, buffer = buffer, columns
    return columns


def _apply_random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    dimensions = len(columns)
    for signs in rng.choice(
        np.float32([-1, 1]) / math.sqrt(dimensions), (_ROTATION_ROUNDS, dimensions, 1)
    ):
        columns = hadamard_transform(columns * signs)
    return columns


def _hamming_threshold(cosine: float, max_miss_prob: float) -> int:
    """Return the smallest Hamming distance that a pair at this cosine exceeds with probability <= ``max_miss_prob``."""
    flip_prob = math.acos(cosine) / math.pi
    pmf = [
        math.comb(_SIGNATURE_BITS, flips)
        * flip_prob**flips
        * (1 - flip_prob) ** (_SIGNATURE_BITS - flips)
        for flips in range(_SIGNATURE_BITS + 1)
    ]
    return next(
        flips
        for flips in range(_SIGNATURE_BITS + 1)
        if sum(pmf[flips + 1 :]) <= max_miss_prob
    )


def _padded_dimensions(dimensions: int) -> int:
    return max(_MIN_PADDED_DIMENSIONS, 1 << (dimensions - 1).bit_length())


def _random_pairs(dimensions: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(0).normal(
        size=(2, _TRIAL_PAIRS, dimensions)
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
