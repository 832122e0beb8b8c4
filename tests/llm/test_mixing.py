from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.mixing import (
    MixConfig,
    BlockSchedule,
    allocate_capped_shares,
    mix_sources,
    permute_indexes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, words_of

RECIPE = MixConfig(volume=1.5, block_words=16, shard_blocks=10)


def count_sampled_by_source(rows) -> Counter:
    sampled_counts = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    return sampled_counts


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares(
        100, [5, 2, 1, 0], [10, 50, 100, 100]
    ) == pytest.approx([10, 50, 40, 0])
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    first, second = (
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first.tolist() != second.tolist()


def test_shards_are_full_and_proportional_with_unique_blocks_per_epoch():
    quotas = np.array([600_000, 300_005, 100_000, 0])
    schedule = BlockSchedule(
        np.array([350_001, 900_000, 50_000, 7]),
        quotas,
        MixConfig(block_words=10, shard_blocks=2000),
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shards))
    ).to_pandas()
    assert (
        slots.groupby("source_number")["length"].sum().tolist() == quotas[:3].tolist()
    )
    assert not slots.duplicated(["source_number", "epoch", "block"]).any()
    assert not slots.duplicated(["shard", "slot"]).any()
    counts = slots.groupby(["shard", "source_number"]).size().unstack().to_numpy()[:-1]
    assert (counts.sum(axis=1) == 2000).all() and counts[:, 0].std() > 5
    assert np.abs(counts / 2000 - [0.6, 0.3, 0.1]).max() < 0.1


def test_word_counts_match_across_usage_blocks_and_documents(spark):
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 45))
        for doc_id in range(80)
    ]
    sources = [["hot", "hot", "a", "b", None][doc_id % 5] for doc_id in range(80)]
    documents_df = corpus(spark, texts, source=sources)
    mix = mix_sources(documents_df, queries.source_weights, recipe=RECIPE)
    usage = collect_by_id(mix.usage())
    assert count_sampled_by_source(usage.values()) == {
        row.source: round(row.target) for row in usage.values()
    }
    assert usage == collect_by_id(
        mix_sources(
            documents_df.repartition(7), queries.source_weights, recipe=RECIPE
        ).usage()
    )

    blocks = mix.blocks().collect()
    mixed_df = mix.documents()
    assert (
        mixed_df.columns == documents_df.columns
        and max(len(words_of(block.text)) for block in blocks) == 16
    )
    block_word_counts = Counter(
        word for block in blocks for word in words_of(block.text)
    )
    assert block_word_counts == Counter(
        word for row in mixed_df.collect() for word in words_of(row.text)
    )
    assert max(block_word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        {doc_id: row.taken for doc_id, row in usage.items()}
    )


def test_usage_handles_edge_case_rows(spark):
    num_edge_cases = len(EDGE_CASE_TEXTS)
    texts = [*EDGE_CASE_TEXTS, "one", "no id", "no weight"]
    doc_ids = [*range(num_edge_cases), 3, None, 50]
    documents_df = corpus(
        spark, texts, doc_id=doc_ids, source="a" * (num_edge_cases + 2) + "b"
    )
    usage = collect_by_id(
        mix_sources(documents_df, {"a": 1}, recipe=MixConfig(volume=3)).usage()
    )
    expected = {
        doc_id: 2 * len(words_of(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert {doc_id: row.taken for doc_id, row in usage.items()} == {**expected, 50: 0}
    assert mix_sources(corpus(spark, []), {}).usage().isEmpty()


def test_query_meets_all_source_targets(spark, small_tables):
    rows = queries.source_mix(spark, small_tables).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert dict(count_sampled_by_source(rows)) == pytest.approx(targets, abs=0.5)
