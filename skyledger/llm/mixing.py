"""Weighted source mixing, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its slot
count per source from a multinomial. A source's slots are indexed across all shards, and a per-epoch
pseudorandom permutation maps each index to a block. Blocks are therefore sampled without replacement
within an epoch, and each shard can compute its slots independently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import evaluate_once
from skyledger.llm.batches import concat_ranges, slice_text_batches
from skyledger.llm.frames import (
    Batches,
    collect_at_most,
    quoted_columns,
    hash_range_bucket,
    map_batches,
    deduplicate_by_id,
    select_texts,
    with_preceding_total,
)
from skyledger.llm.words import GOLDEN_GAMMA, WORD_PATTERN, Words, mix64
from skyledger.operators.frames import create_small_dataframe
from skyledger.operators.joins import disable_broadcast
from skyledger.scratch import materialize

Weights = Mapping[str | None, float]

_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, using each word at most ``max_epochs`` times."""

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0
    max_sources: int = 100_000


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``layout`` holds each document's offset within its source, and ``slots`` the sampled blocks."""

    corpus: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return each slot's document spans: ``n_words`` starting at ``first_word``, at ``offset`` in the slot."""
        doc_start = F.col("start")
        doc_end = F.col("start") + F.col("size")
        blocks = F.sequence(
            _integer_divide(doc_start, self.block_words),
            _integer_divide(doc_end - 1, self.block_words),
        )
        doc_blocks = self.layout.filter(F.col("size") > 0).select(
            "*", F.explode(blocks).alias("block")
        )
        block_start = F.col("block") * self.block_words
        span_start = F.greatest(doc_start, block_start)
        span_end = F.least(doc_end, block_start + F.col("length"))
        slot_spans = (
            disable_broadcast(doc_blocks)
            .join(self.slots, ["source_number", "block"])
            .filter(span_end > span_start)
        )
        return slot_spans.select(
            "shard",
            "slot",
            (span_start - block_start).alias("offset"),
            "source",
            "epoch",
            "doc_id",
            "size",
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken`` across all epochs."""
        sampled_counts = (
            self.spans().groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(sampled_counts, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per ``shard`` and ``slot``, with its ``source``, ``doc_ids`` and ``text``."""
        spans = F.collect_list(
            F.struct("first_word", "n_words", "shard", "slot", "offset", "source")
        ).alias("parts")
        sampled_docs = select_texts(self.corpus).join(
            self.spans().groupBy("doc_id").agg(spans), "doc_id"
        )
        span_texts = sampled_docs.select(
            "doc_id",
            F.inline(
                F.arrays_zip("parts", _extract_span_texts(F.col("parts")).alias("text"))
            ),
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("parts.offset", "doc_id", "text"))
        )
        return span_texts.groupBy("parts.shard", "parts.slot", "parts.source").agg(
            sorted_spans["doc_id"].alias("doc_ids"),
            F.array_join(sorted_spans["text"], "\n").alias("text"),
        )

    def documents(self) -> DataFrame:
        """Return the mix in the corpus schema, with one row per document for each epoch that samples it.

        If an epoch samples only part of a document, its text is the sampled spans joined by newlines.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        by_epoch = self.spans().groupBy("doc_id", "epoch")
        epoch_spans = by_epoch.agg(
            F.when(F.sum("n_words") < F.max("size"), spans).alias("parts")
        )
        passthrough_columns = quoted_columns(self.corpus.drop("text"))
        sampled_docs = self.corpus.select(
            "doc_id", "text", F.struct(*passthrough_columns).alias("others")
        ).join(epoch_spans, "doc_id")
        partial_text = F.array_join(
            _extract_span_texts(_merge_adjacent_spans(F.col("parts"))), "\n"
        )
        text = F.when(F.col("parts").isNull(), F.col("text")).otherwise(partial_text)
        return (
            sampled_docs.withColumn("text", text)
            .select("others.*", "text")
            .select(*quoted_columns(self.corpus))
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    source_column: str = "source",
    recipe: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix that meets each source's target, rounded to whole words. Deterministic for any partitioning.

    ``weights`` may be a callable, which receives the source names sorted by code point, nulls last.
    Null is treated as a regular source. Sources without a weight and null or empty texts contribute nothing.
    Rows with a null id are dropped, and rows sharing an id are deduplicated to the greatest (text, source).
    Texts of any length are split into blocks, other columns pass through, and empty input returns no rows.
    Every shard samples across all sources, so exceeding ``recipe.max_sources`` raises an error.
    """
    spark = documents.sparkSession
    corpus = deduplicate_by_id(documents, prefer=["text", source_column])
    texts = select_texts(corpus, F.col(source_column).cast("string").alias("source"))
    doc_sizes = materialize(
        map_batches(texts, _count_words, "doc_id long, source string, size long")
    )

    source_totals = collect_at_most(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
        recipe.max_sources,
        "sources",
    )
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in source_totals]
    source_sizes = [row[1] for row in source_totals]
    weight_by_source = weights(names) if callable(weights) else weights
    caps = [recipe.max_epochs * size for size in source_sizes]
    targets = allocate_capped_shares(
        recipe.volume * sum(source_sizes),
        [weight_by_source.get(name, 0) for name in names],
        caps,
    )

    schema = "source_number int, name string, source_size long, target double"
    sources = F.broadcast(
        create_small_dataframe(
            spark, zip(range(len(names)), names, source_sizes, targets), schema
        )
    )
    docs_with_sources = doc_sizes.join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    sort_key = F.xxhash64("doc_id", F.lit(recipe.seed))
    bucket = hash_range_bucket(sort_key, sum(row[2] for row in source_totals))
    layout = with_preceding_total(
        docs_with_sources,
        "start",
        F.col("size"),
        ["source_number"],
        bucket,
        [sort_key, "doc_id"],
    )

    schedule = BlockSchedule(
        np.array(source_sizes, np.int64), np.rint(targets).astype(np.int64), recipe
    )
    num_partitions = min(schedule.shards, spark.sparkContext.defaultParallelism) or 1
    shards = spark.range(schedule.shards, numPartitions=num_partitions)
    slots = map_batches(
        shards, partial(_generate_slots, schedule), BlockSchedule.SLOT_SCHEMA
    )
    return MixPlan(corpus, materialize(layout), slots, recipe.block_words)


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    active_indexes = [index for index, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[index] for index in active_indexes)
    for index in sorted(active_indexes, key=lambda index: caps[index] / weights[index]):
        shares[index] = float(
            min(caps[index], total * weights[index] / remaining_weight)
        )
        total -= shares[index]
        remaining_weight -= weights[index]
    return shares


class BlockSchedule:
    """Assigns a block to each slot, given each source's size and quota in words."""

    SLOT_SCHEMA = (
        "shard long, slot long, source_number int, epoch long, block long, length long"
    )

    def __init__(
        self, sizes: np.ndarray, quotas: np.ndarray, recipe: MixConfig
    ) -> None:
        self._sizes = sizes
        self._quotas = quotas
        self._recipe = recipe
        self._blocks = -(-sizes // recipe.block_words)
        full_epochs, remaining_words = np.divmod(quotas, np.maximum(sizes, 1))
        self._draws = full_epochs * self._blocks + -(
            -remaining_words // recipe.block_words
        )
        self.shards = -(-int(self._draws.sum()) // recipe.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's slots. A source's partial block ends each epoch; its last slot is truncated to its quota."""
        counts, preceding_counts = self._source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self._sizes[sources]
        block_words = self._recipe.block_words
        epochs, positions = np.divmod(
            concat_ranges(preceding_counts, counts), self._blocks[sources]
        )
        keys = mix64(
            mix64((sources << 32 | epochs).view(np.uint64))
            + np.uint64(self._recipe.seed)
        )
        blocks = positions.copy()
        is_full_block = positions < sizes // block_words
        blocks[is_full_block] = permute_indexes(
            positions[is_full_block],
            (sizes // block_words)[is_full_block],
            keys[is_full_block],
        )
        remaining_quota = (
            self._quotas[sources] - epochs * sizes - positions * block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self._recipe.seed, shard]).permutation(
                    len(sources)
                ),
                "source_number": sources.astype(np.int32),
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(
                    np.minimum(sizes - blocks * block_words, block_words),
                    remaining_quota,
                ),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in ``shard`` and its total across all preceding shards.

        Bisects the shard range down to ``shard``, randomly splitting the slots between the halves at each step.
        """
        counts = self._draws
        preceding_counts = np.zeros_like(self._draws)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._recipe.seed, low, high])
            lower_counts = _sample_capped_multinomial(
                counts, (middle - low) * self._recipe.shard_blocks, rng
            )
            if shard < middle:
                counts, high = lower_counts, middle
            else:
                counts = counts - lower_counts
                preceding_counts = preceding_counts + lower_counts
                low = middle
        return counts, preceding_counts


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ mix64(right ^ mix64(key)) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.view(np.int64)


def _sample_capped_multinomial(
    caps: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts in proportion to the remaining capacity, resampling any excess over ``caps``."""
    counts = np.zeros_like(caps)
    while shortfall := num_samples - counts.sum():
        available = caps - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        yield batch.select(["doc_id", "source"]).append_column(
            "size", pa.array(Words.of(batch["text"]).counts)
        )


def _generate_slots(schedule: BlockSchedule, batches: Batches) -> Batches:
    for batch in batches:
        yield from map(schedule.slots, batch["id"].to_pylist())


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans in a sorted array of word spans."""
    starts = spans["first_word"]
    ends = F.zip_with(starts, spans["n_words"], lambda start, count: start + count)
    return F.zip_with(
        F.array_except(starts, ends),
        F.array_except(ends, starts),
        lambda start, end: F.struct(
            start.alias("first_word"), (end - start).alias("n_words")
        ),
    )


def _extract_span_texts(spans: Column) -> Column:
    """Extract each span from the ``text`` column, preserving the whitespace after each word."""

    def extract_span(words: Column, span: Column) -> Column:
        positions = F.sequence(
            span["first_word"], span["first_word"] + span["n_words"] - 1
        )
        return F.concat_ws(
            "", F.transform(positions, lambda position: words[position.cast("int")])
        )

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"{WORD_PATTERN}\s*"), 0
    )
    return evaluate_once(
        words_with_whitespace,
        lambda words: F.transform(spans, lambda span: extract_span(words, span)),
    )
