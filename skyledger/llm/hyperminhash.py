"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a shingle's hash select one of 256 buckets. A 16-bit register encodes each bucket's
minimum hash as its leading-zero count and the ten bits after the first set bit. Empty buckets are
densified (copied from another bucket and flagged) so that LSH banding also works for short texts.
"""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import lengths_to_offsets, concat_ranges, run_bounds
from skyledger.llm.words import Words, window_hashes

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15

NUM_BUCKETS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes as a flat array with per-text offsets.

    Only A-Z are lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    words = Words.of(texts, fold_case=True)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_words)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = window_hashes(padded_hashes, shingle_words)[
        concat_ranges(padded_offsets[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indexes = run_bounds(shingles, np.repeat(np.arange(len(counts)), counts))[
        :-1
    ]
    return shingles[distinct_indexes], np.searchsorted(distinct_indexes, offsets)


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per sorted shingle set. An empty set gets all zeros, flagged as densified."""
    num_sets = len(offsets) - 1
    bucket_ids = np.repeat(np.arange(num_sets) * NUM_BUCKETS, np.diff(offsets)) + (
        shingles >> 64 - _BUCKET_BITS
    ).view(np.int64)
    min_indexes = run_bounds(bucket_ids)[:-1]
    remaining_bits = shingles[min_indexes] << _BUCKET_BITS
    leading_zeros = np.minimum(
        32 - np.frexp(remaining_bits >> 32)[1], _MAX_LEADING_ZEROS
    ).astype(np.uint64)
    registers = np.full(num_sets * NUM_BUCKETS, _DENSIFIED_FLAG, REGISTER_DTYPE)
    registers[bucket_ids[min_indexes]] = (
        leading_zeros << _MANTISSA_BITS
        | remaining_bits << leading_zeros + 1 >> 64 - _MANTISSA_BITS
    )
    return _densify(registers).reshape(num_sets, NUM_BUCKETS)


class Sketches:
    """Sketches of sets with known cardinalities, preprocessed for Jaccard similarity estimation."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray) -> None:
        self._registers = registers
        self._filled = np.packbits(registers < _DENSIFIED_FLAG, axis=1).view(np.uint64)
        # Probability of each leading-zero count for a bucket's minimum hash.
        tail_probabilities = np.exp(
            -np.outer(
                cardinalities / NUM_BUCKETS, 0.5 ** np.arange(_MAX_LEADING_ZEROS + 2)
            )
        )
        self._zero_chances = np.diff(tail_probabilities, axis=1)

    def jaccard(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to other sets as matches per non-empty bucket, corrected for collisions."""
        match_bits = np.packbits(
            self._registers[other_rows] == self._registers[row], axis=1
        ).view(np.uint64)
        num_matches = np.bitwise_count(match_bits & self._filled[row]).sum(axis=1)
        num_nonempty = np.bitwise_count(
            self._filled[other_rows] | self._filled[row]
        ).sum(axis=1)
        expected_collisions = (
            NUM_BUCKETS
            / (1 << _MANTISSA_BITS)
            * (self._zero_chances[other_rows] @ self._zero_chances[row])
        )
        return (num_matches - expected_collisions) / (
            num_nonempty - expected_collisions
        )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence (Shrivastava, 2017)."""
    densified = registers.copy()
    empty_indexes = np.flatnonzero(registers == _DENSIFIED_FLAG)
    for offsets in _probe_offsets():
        if not len(empty_indexes):
            break
        probed_registers = registers[
            empty_indexes + offsets[empty_indexes & NUM_BUCKETS - 1]
        ]
        densified[empty_indexes] = probed_registers | _DENSIFIED_FLAG
        empty_indexes = empty_indexes[probed_registers == _DENSIFIED_FLAG]
    return densified


@cache
def _probe_offsets() -> np.ndarray:
    """Return the relative offset of the bucket to probe, indexed by attempt and bucket."""
    hashes = window_hashes(
        np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64), 1
    ).reshape(NUM_BUCKETS, NUM_BUCKETS)
    return hashes.argsort(axis=0) - np.arange(NUM_BUCKETS)
