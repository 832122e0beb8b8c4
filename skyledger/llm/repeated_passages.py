"""Repeated passage deduplication using a sparse word-level suffix array.

A word is *repeated* if it lies in a window of ``min_words`` words that occurs at least twice in the corpus. It is
*removed* if such a window has an earlier occurrence: in a document with a smaller id, or earlier in the same one.

Only suffixes at minimisers are indexed (Roberts et al., 2004). A window's minimiser is its seed of ``seed_words``
words with the smallest hash. Identical windows select the same seed, so no repeat is missed. Suffixes with a
duplicate seed are sorted, adjacent suffixes are compared to extend the match to the right, and the preceding words
extend it to the left. Seeds are compared by 64-bit hashes, and the context of matching seeds by 32-bit word hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import (
    lengths_to_offsets,
    pack,
    pack_rows,
    concat_ranges,
    run_bounds,
    slice_text_batches,
    unpack,
    unpack_rows,
    rebatch_by_group,
)
from skyledger.llm.frames import Batches, map_batches, deduplicate_by_id, select_texts
from skyledger.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes
from skyledger.operators.joins import skew_join
from skyledger.scratch import materialize, materialized

_SUFFIX_SCHEMA = "seed long, part long, doc_id long, position long, least_left long, most_left long, before binary, after binary"
_MATCH_SCHEMA = (
    "doc_id long, start long, stop long, removed boolean, window long, occurrences long"
)
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_repeated_words long, n_removed_words long, "
    "removed array<struct<start: long, length: long>>, text string"
)
_UNSPLIT_PART = -1
_SUFFIXES_PER_CHUNK = 8192


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum passage length and seed length, in words. Seeds with over ``part_rows`` suffixes are salted into parts.

    A longer seed indexes more suffixes, while a shorter one sorts more false candidates. Neither the seed
    length nor ``part_rows`` affects the result.
    """

    min_words: int = 50
    seed_words: int = 16
    part_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError(
                "A seed must have at least one word, and fewer than a passage."
            )

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its seed."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    carry: bool = False,
) -> DataFrame:
    """Return ``n_words``, ``n_repeated_words``, ``n_removed_words``, ``removed`` spans and cleaned ``text`` per document.

    Words must match exactly; whitespace differences are ignored. Removing a word also removes its trailing
    whitespace. Null text is returned as an empty string. Rows with a null id are dropped, and duplicate ids
    keep the lexicographically greatest text.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    With ``carry``, all columns except the text are passed through in the ``others`` struct, saving the caller a join.
    """
    corpus = deduplicate_by_id(documents if carry else select_texts(documents))
    texts = select_texts(corpus)
    shared_seeds = _find_shared_seeds(texts, config)
    # Both joins below reuse this shuffle of the texts.
    partitioned_texts = texts.repartition("doc_id")
    suffixes = map_batches(
        partitioned_texts.join(shared_seeds, "doc_id", "left"),
        partial(_extract_suffixes, config),
        _SUFFIX_SCHEMA,
    )
    suffix_array = suffixes.repartition("seed", "part").sortWithinPartitions(
        "seed", "part", "after"
    )
    matches = map_batches(suffix_array, partial(_extend_matches, config), _MATCH_SCHEMA)
    span = F.struct("start", "stop", "removed")
    spans = (
        _resolve_matches_across_parts(matches)
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )
    with_spans = partitioned_texts.join(spans, "doc_id", "left")
    schema = StructType.fromDDL(_CLEANED_SCHEMA)
    if carry:
        passthrough = corpus.drop("text").select(
            F.col("doc_id").cast("long"), F.struct("*").alias("others")
        )
        with_spans = with_spans.join(passthrough, "doc_id", "left")
        schema = schema.add("others", passthrough.schema["others"].dataType)
    return map_batches(with_spans, _remove_spans, schema)


def _find_shared_seeds(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return each document's seeds that occur more than once in the corpus, with the number of parts per seed."""
    with materialized(
        map_batches(texts, partial(_extract_seeds, config), "doc_id long, seed long")
    ) as seeds:
        counts = seeds.groupBy("seed").count().filter(F.col("count") > 1)
        shared_seeds = counts.select(
            "seed", F.ceil(F.col("count") / config.part_rows).alias("parts")
        )
        by_document = skew_join(seeds, shared_seeds, "seed").groupBy("doc_id")
        return materialize(
            by_document.agg(F.collect_set(F.struct("seed", "parts")).alias("shared"))
        )


def _resolve_matches_across_parts(matches: DataFrame) -> DataFrame:
    """Deduplicate windows across the parts of a salted seed, marking all but the globally first as removed."""
    is_resolved = F.col("window").isNull()
    window_spec = Window.partitionBy(
        "window", F.when(is_resolved, F.col("doc_id"))
    ).orderBy("doc_id", "start")
    ranked = matches.withColumns(
        {
            "removed": F.when(is_resolved, F.col("removed")).otherwise(
                F.row_number().over(window_spec) > 1
            ),
            "has_rival": F.lead("doc_id").over(window_spec).isNotNull(),
        }
    )
    return ranked.filter(
        is_resolved | F.col("removed") | F.col("has_rival") | (F.col("occurrences") > 1)
    )


class _Minimisers:
    """Seeds for a batch of texts. Each is selected by windows starting ``least_left`` to ``most_left`` words earlier."""

    def __init__(self, texts: pa.Array, config: PassageDedupConfig) -> None:
        words = Words.of(texts)
        self.word_hashes = words.hashes()
        seed_hashes = window_hashes(self.word_hashes, config.seed_words)
        # Pack the index into the low bits so ties go to the leftmost seed and the argmin can be recovered.
        rolling_min = seed_hashes >> 32 << 32 | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        span = 1
        while step := min(span, config.reach + 1 - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        window_starts = concat_ranges(
            words.firsts[:-1], np.maximum(words.counts - config.min_words + 1, 0)
        )
        seed_starts = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        bounds = run_bounds(seed_starts)

        self.places = seed_starts[bounds[:-1]]
        self.seeds = seed_hashes[self.places].view(np.int64)
        self.most_left = self.places - window_starts[bounds[:-1]]
        self.least_left = self.places - window_starts[bounds[1:] - 1]
        self.owners = np.searchsorted(words.firsts, self.places, "right") - 1
        self.positions = self.places - words.firsts[self.owners]


def _extract_seeds(config: PassageDedupConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        minimisers = _Minimisers(batch["text"], config)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(minimisers.owners),
                "seed": minimisers.seeds,
            }
        )


def _extract_suffixes(config: PassageDedupConfig, batches: Batches) -> Batches:
    """Yield the suffixes at shared seeds, each with the left and right context covered by its windows."""
    context_offsets = np.arange(config.reach)
    for batch in slice_text_batches(
        input_batch.filter(input_batch["shared"].is_valid()) for input_batch in batches
    ):
        minimisers = _Minimisers(batch["text"], config)
        flat_seeds, flat_part_counts = (
            field.to_numpy() for field in batch["shared"].flatten().flatten()
        )
        shared_seeds, first_indices = np.unique(flat_seeds, return_index=True)
        shared_indices = np.flatnonzero(np.isin(minimisers.seeds, shared_seeds))
        word_hashes = (minimisers.word_hashes >> 32).astype(np.uint32)
        for chunk in np.split(
            shared_indices,
            range(_SUFFIXES_PER_CHUNK, len(shared_indices), _SUFFIXES_PER_CHUNK),
        ):
            doc_ids = batch["doc_id"].to_numpy()[minimisers.owners[chunk]]
            positions = minimisers.positions[chunk]
            seed_starts = minimisers.places[chunk, None]
            min_left = minimisers.least_left[chunk]
            max_left = minimisers.most_left[chunk]
            part_counts = flat_part_counts[
                first_indices[np.searchsorted(shared_seeds, minimisers.seeds[chunk])]
            ]
            salts = mix64(
                mix64(doc_ids.view(np.uint64)) + positions.view(np.uint64)
            ).view(np.int64)
            left_context = word_hashes.take(
                seed_starts - 1 - context_offsets, mode="clip"
            ) * (context_offsets < max_left[:, None])
            right_context = word_hashes.take(
                seed_starts + config.seed_words + context_offsets, mode="clip"
            ) * (context_offsets[::-1] >= min_left[:, None])
            yield pa.record_batch(
                {
                    "seed": minimisers.seeds[chunk],
                    "part": np.where(
                        part_counts > 1, salts % part_counts, _UNSPLIT_PART
                    ),
                    "doc_id": doc_ids,
                    "position": positions,
                    "least_left": min_left,
                    "most_left": max_left,
                    "before": pack_rows(left_context),
                    "after": pack_rows(right_context),
                }
            )


def _extend_matches(config: PassageDedupConfig, batches: Batches) -> Batches:
    """Scan the sorted suffixes for duplicate windows at each possible left context length."""
    for batch, bounds in rebatch_by_group(batches, ["seed", "part"]):
        doc_ids, positions, min_left, max_left = (
            batch[name].to_numpy()
            for name in ("doc_id", "position", "least_left", "most_left")
        )
        is_split = batch["part"].to_numpy() != _UNSPLIT_PART
        right_context = unpack_rows(batch["after"], np.uint32)
        lcp_lengths = np.logical_and.accumulate(
            right_context == np.roll(right_context, 1, axis=0), axis=1
        ).sum(axis=1)
        lcp_lengths[bounds[:-1]] = -1
        seeds = batch["seed"].to_numpy().view(np.uint64)
        left_hashes = _prefix_hashes(seeds, unpack_rows(batch["before"], np.uint32))
        right_hashes = _prefix_hashes(~seeds, right_context)
        corpus_order = np.lexsort((positions, doc_ids))

        is_duplicate = np.zeros(left_hashes.shape, bool)
        occurrences = np.zeros(left_hashes.shape, np.int64)
        for left_length in range(config.reach + 1):
            right_group_ids = np.cumsum(lcp_lengths < config.reach - left_length)
            candidates = corpus_order[
                (min_left[corpus_order] <= left_length)
                & (left_length <= max_left[corpus_order])
            ]
            candidates = candidates[
                np.lexsort(
                    (left_hashes[left_length, candidates], right_group_ids[candidates])
                )
            ]
            match_bounds = run_bounds(
                right_group_ids[candidates], left_hashes[left_length, candidates]
            )
            occurrences[left_length, candidates] = np.repeat(
                np.diff(match_bounds), np.diff(match_bounds)
            )
            is_duplicate[left_length, np.delete(candidates, match_bounds[:-1])] = True

        # All windows of a suffix overlap at its seed, so those with the same removed flag merge into one span.
        for removed, mask in (
            (True, is_duplicate),
            (False, (occurrences > 1) & ~is_duplicate & ~is_split),
        ):
            suffix_indices = np.flatnonzero(mask.any(axis=0))
            starts = positions[suffix_indices] - (
                config.reach - mask[::-1, suffix_indices].argmax(axis=0)
            )
            stops = (
                positions[suffix_indices]
                - mask[:, suffix_indices].argmax(axis=0)
                + config.min_words
            )
            yield _build_match_batch(doc_ids[suffix_indices], starts, stops, removed)
        left_lengths, suffix_indices = np.nonzero(
            (occurrences > 0) & ~is_duplicate & is_split
        )
        starts = positions[suffix_indices] - left_lengths
        window_keys = (
            left_hashes[left_lengths, suffix_indices]
            + right_hashes[config.reach - left_lengths, suffix_indices]
        ).view(np.int64)
        yield _build_match_batch(
            doc_ids[suffix_indices],
            starts,
            starts + config.min_words,
            False,
            window_keys,
            occurrences[left_lengths, suffix_indices],
        )


def _prefix_hashes(seeds: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return an array whose row ``n`` holds a hash of the first ``n`` words of each input row."""
    hashes = [mix64(seeds)]
    for column in word_hashes.T:
        hashes.append(mix64(hashes[-1] + column * GOLDEN_GAMMA))
    return np.array(hashes)


def _build_match_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    removed: bool,
    window_keys: np.ndarray | None = None,
    occurrences: np.ndarray | None = None,
) -> pa.RecordBatch:
    nulls = pa.nulls(len(doc_ids), pa.int64())
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts,
            "stop": stops,
            "removed": np.full(len(doc_ids), removed),
            "window": nulls if window_keys is None else window_keys,
            "occurrences": nulls if occurrences is None else occurrences,
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, (data, offsets) = Words.of(batch["text"]), unpack(batch["text"])
        starts, stops, removed = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["spans"].flatten().flatten()
        )
        doc_indices = np.repeat(
            np.arange(batch.num_rows),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        repeated_doc_indices, _, repeated_lengths = _merge_spans(
            doc_indices, starts, stops
        )
        doc_indices, starts, lengths = _merge_spans(
            doc_indices[removed], starts[removed], stops[removed]
        )

        first_words = words.firsts[doc_indices] + starts
        word_starts = np.append(words.starts, len(data))
        removed_ends = np.minimum(
            word_starts[first_words + lengths], offsets[doc_indices + 1]
        )
        removed_ranges = np.column_stack([word_starts[first_words], removed_ends])
        sizes = np.diff(offsets) - _sum_by_document(
            doc_indices, removed_ranges[:, 1] - removed_ranges[:, 0], batch.num_rows
        )
        spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_repeated_words": _sum_by_document(
                    repeated_doc_indices, repeated_lengths, batch.num_rows
                ),
                "n_removed_words": _sum_by_document(
                    doc_indices, lengths, batch.num_rows
                ),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(doc_indices, np.arange(batch.num_rows + 1)), spans
                ),
                "text": pack(
                    np.concatenate(np.split(data, removed_ranges.ravel())[::2]),
                    lengths_to_offsets(sizes),
                ).view(pa.string()),
                **(
                    {"others": batch["others"]}
                    if "others" in batch.schema.names
                    else {}
                ),
            }
        )


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Return document indices, starts and lengths, in order."""
    starts = np.sort(doc_indices << 32 | starts)
    stops = np.sort(doc_indices << 32 | stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, stops - starts


def _sum_by_document(
    doc_indices: np.ndarray, values: np.ndarray, n_docs: int
) -> np.ndarray:
    return np.bincount(doc_indices, values, n_docs).astype(np.int64)
