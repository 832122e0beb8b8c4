"""Vectorized word splitting and hashing for batches of text. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import lengths_to_offsets, pack, concat_ranges, unpack

# In Spark regular expressions, whitespace is only the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S++"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of ``data``. Text ``i`` starts at word index ``firsts[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> "Words":
        """Split texts into words, lowercasing ASCII letters first if ``fold_case`` is set."""
        data, offsets = unpack(texts)
        if fold_case:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def values(self) -> pa.Array:
        """Return the bytes of each word."""
        return pack(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            windows[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.view(np.uint64)),
            lengths_to_offsets(extra_chunks)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
