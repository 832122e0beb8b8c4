"""Training sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece. A bitset-based subset-sum search over the other
lengths then finds the combination with the least unused capacity, and those pieces are removed.

Pieces of equal length are interchangeable, so the search needs only a length histogram, which has at
most ``capacity`` entries regardless of corpus size. Spark computes the histogram, ranks the pieces
within each length, and joins them to the placement plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    slice_text_batches,
)
from skyledger.llm.frames import (
    Batches,
    hash_range_bucket,
    map_batches,
    select_texts,
    with_preceding_total,
)
from skyledger.llm.tokenizing import TOKENIZING_BYTES, shared_encoder
from skyledger.operators.frames import create_small_dataframe
from skyledger.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only documents over ``capacity`` into pieces of that length.

    Each piece has a ``doc_id``, ``piece`` index, ``start`` offset in the document, ``length`` and token ``ids``.
    A null or empty text yields only ``end_id``. Rows are not deduplicated, because a mix repeats them on purpose.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    ``id_bytes=2`` halves the data shuffled during packing; a token id that does not fit raises an error.
    """
    return map_batches(
        select_texts(documents),
        partial(_tokenize_and_split, tokenizer, end_id, capacity, id_bytes),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by a hash of
    the whole row, so the result does not depend on partitioning. Duplicate rows are placed separately.
    """
    materialized = materialize(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    # Safe to broadcast: the plan's size is bounded by the capacity alone. See ``generate_packing_patterns``.
    placements = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession,
            list(_plan_placements(length_counts, capacity)),
            _PLACEMENT_SCHEMA,
        )
    )

    rows = materialized.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    sort_key = F.xxhash64("row")
    ranked = with_preceding_total(
        rows,
        "rank",
        F.lit(1),
        ["length"],
        hash_range_bucket(sort_key, sum(length_counts.values())),
        [sort_key],
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(placements, "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def generate_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, repeats) pairs covering all pieces. A pattern holds one sequence's piece counts by length.

    A pattern stays optimal while enough of its pieces remain, so all its repeats are applied at once.
    This at least halves how many pieces of some length a sequence can use, which bounds the number of
    patterns at about twice the capacity.
    """
    length_counts = dict(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = Counter([longest]) + _solve_subset_sum(
            length_counts, lengths, capacity - longest
        )
        length_counts[longest] += 1
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                lengths.remove(length)
        yield pattern, repeats


def _solve_subset_sum(
    length_counts: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter:
    """Select the pieces that best fill ``capacity``, trying long ones first to save short ones for later.

    Bit ``n`` of ``reachable_sums`` is set if a subset of the pieces tried so far sums to ``n``.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(length_counts[length]):
            next_sums = (reachable_sums | reachable_sums << length) & capacity_mask
            if next_sums == reachable_sums:
                break
            steps.append((length, reachable_sums))
            reachable_sums = next_sums
        if reachable_sums >> capacity:
            break

    selected_counts = Counter()
    total = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected_counts[length] += 1
            total -= length
    return selected_counts


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    placed_counts, sequence_id = Counter(), 0
    for pattern, repeats in generate_packing_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, placed_counts[length], placed_counts[
                length
            ] + count * repeats, count, sequence_id, offset
            placed_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _tokenize_and_split(
    tokenizer: str, end_id: int, capacity: int, id_bytes: int, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches, TOKENIZING_BYTES):
        token_ids, offsets = shared_encoder(tokenizer).encode(batch["text"], end_id)
        if int(token_ids.max()) >> 8 * id_bytes:
            raise ValueError(
                f"The id {token_ids.max()} does not fit into {id_bytes} bytes."
            )
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indexes = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indexes = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indexes] - piece_indexes * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indexes),
                "piece": piece_indexes.astype(np.int32),
                "start": piece_indexes * capacity,
                "length": piece_lengths,
                "ids": pack(
                    token_ids.astype(f"<u{id_bytes}", copy=False),
                    lengths_to_offsets(piece_lengths),
                ),
            }
        )
