"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010), with escapes.

The top four bits of a word select how many ids are packed into the other sixty. An all-ones slot is an
escape: the id did not fit and is read from a separate list, so a single rare token does not widen the
adjacent slots. Ids are encoded in word-aligned blocks. The block offsets let NumPy vectorise across
blocks and let readers decode only the blocks they need.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.batches import lengths_to_offsets

BLOCK_IDS = 2048

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_SELECTOR_STEPS = np.array(_COUNTS)
# Each block is padded to leave room for the unused slots of its last word.
_STRIDE = BLOCK_IDS + max(_COUNTS)
_ESCAPE_MARKER = 0xFFFFFFFF


@dataclass(frozen=True)
class EncodedIds:
    """Simple-8b encoded ids. Block ``i`` starts at ``words[word_offsets[i]]`` and ``escapes[escape_offsets[i]]``."""

    count: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids. Each word uses the selector with the fewest bits per id, including escapes."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    padded_blocks = np.zeros(
        (n_blocks, _STRIDE), np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32
    )
    padded_blocks[:, :BLOCK_IDS] = np.pad(
        ids, (0, n_blocks * BLOCK_IDS - len(ids))
    ).reshape(n_blocks, BLOCK_IDS)
    values = padded_blocks.ravel()

    best_selectors = _choose_selectors(values)
    starts = _word_starts(best_selectors, n_blocks)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    is_escaped = np.zeros(len(values), bool)
    for word_indices, slots, shifts, slot_mask in _iter_selector_layouts(selectors):
        positions = starts[word_indices] + slots
        slot_values = np.minimum(values[positions], slot_mask)
        is_escaped[positions[slot_values == slot_mask]] = True
        words[word_indices] |= np.bitwise_or.reduce(slot_values << shifts)

    block_bounds = np.arange(n_blocks + 1) * _STRIDE
    escape_indices = np.flatnonzero(is_escaped)
    return EncodedIds(
        len(ids),
        words,
        values[escape_indices],
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escape_indices, block_bounds),
    )


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
    stop = encoded.count if stop is None else min(stop, encoded.count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    block_bounds = encoded.word_offsets[start_block : stop_block + 1]
    words = encoded.words[block_bounds[0] : block_bounds[-1]]
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(_SELECTOR_STEPS[selectors])[:-1]
    starts += np.repeat(
        np.arange(stop_block - start_block) * _STRIDE
        - starts[block_bounds[:-1] - block_bounds[0]],
        np.diff(block_bounds),
    )

    values = np.zeros((stop_block - start_block) * _STRIDE, np.uint32)
    for word_indices, slots, shifts, slot_mask in _iter_selector_layouts(selectors):
        slot_values = words[word_indices] >> shifts & slot_mask
        slot_values[slot_values == slot_mask] = _ESCAPE_MARKER
        values[starts[word_indices] + slots] = slot_values
    values[values == _ESCAPE_MARKER] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return values.reshape(-1, _STRIDE)[:, :BLOCK_IDS].ravel()[
        start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS
    ]


def _iter_selector_layouts(selectors: np.ndarray):
    """Yield word indices, a column of slot indices, bit shifts and the slot mask for each nonzero-width selector used."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if width := _WIDTHS[selector]:
            slots = np.arange(_COUNTS[selector])[:, None]
            shifts = (slots * width).astype(np.uint64)
            yield np.flatnonzero(selectors == selector), slots, shifts, np.uint64(
                (1 << width) - 1
            )


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the lowest-cost selector for a word starting at each position.

    Each candidate packs its cost, in units of 1/32 bit per id, above the four selector bits.
    """
    best = np.full(len(values), 0xFFFF, np.uint16)
    for selector, (count, width) in enumerate(zip(_COUNTS, _WIDTHS)):
        overflow_counts = _window_counts(values >= max((1 << width) - 1, 1), count)
        word_cost = 32 * 64 // count
        escape_cost = 32 * 8 * values.itemsize // count
        penalty = (
            overflow_counts * np.uint16(escape_cost << 4)
            if width
            else (overflow_counts > 0) * np.uint16(0xF000)
        )
        np.minimum(best, penalty + np.uint16(word_cost << 4 | selector), out=best)
    return (best & 15).astype(np.uint8)


def _window_counts(flags: np.ndarray, length: int) -> np.ndarray:
    """Count the set flags in the window of size ``length`` starting at each position, using recursive doubling."""
    if length == 1:
        return flags.view(np.uint8)
    half_counts = _window_counts(flags, length // 2)
    counts = half_counts.copy()
    counts[: -(length // 2)] += half_counts[length // 2 :]
    if length % 2:
        counts[: 1 - length] += flags[length - 1 :].view(np.uint8)
    return counts


def _word_starts(selectors: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return each word's start position by stepping through the selectors, vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(n_blocks) * _STRIDE
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_STEPS[selectors[positions]]
        positions = positions[positions % _STRIDE < BLOCK_IDS]
    return np.flatnonzero(is_start)
