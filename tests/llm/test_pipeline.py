from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from skyledger.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    words_of,
)


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    passage = generate_text("passage", 60)
    texts = [
        generate_text(0, 300),
        "too short",
        replace_random_words(generate_text(0, 300), 1, 2),
        f"{generate_text(3, 100)} {passage}",
        f"{passage} {generate_text(4, 100)}",
        passage,
        generate_text(6, 200),
    ]
    input_df = df = corpus(spark, texts, source="aaaabbb")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df = materialize(stage(spark, df, "unused"))
        results.append(sorted(df.collect()))
    filtered, near_deduped, passage_deduped, mixed, packed = results

    assert [row.doc_id for row in filtered] == [0, 2, 3, 4, 5, 6]
    assert [row.doc_id for row in near_deduped] == [0, 3, 4, 5, 6]
    assert [row.text for row in passage_deduped] == [
        texts[0],
        texts[3],
        generate_text(4, 100),
        texts[6],
    ]
    assert Counter(row.source for row in mixed for _ in words_of(row.text)) == {
        "a": 814,
        "b": 326,
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == "extra"
        for row in passage_deduped + mixed
    )
    packed_ids = [np.frombuffer(row.ids, "<u2").tolist() for row in packed]
    assert sorted(packed_ids) == sorted(plain_ids(row.text) for row in mixed)


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", {10}),
        ("minhash_near_dedup", set(range(11))),
        ("suffix_array_dedup", set(range(11))),
        ("source_mixing", set(range(3, 11))),
        ("best_fit_packing", {*range(11), None}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, doc_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = corpus(
        spark,
        [*EDGE_CASE_TEXTS, "one", generate_text(0, 30)],
        doc_id=[*range(11), 3, None],
    )
    assert {
        row.doc_id for row in stage(spark, edge_case_df, "unused").collect()
    } == doc_ids
    assert stage(spark, corpus(spark, []), "unused").isEmpty()


def test_pipeline_produces_nearly_full_sequences(spark, small_tables):
    fill_sizes = dict(
        corpus_pipeline.run(spark, small_tables)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(fill_sizes.values()) == 4096 and sum(
        fill_sizes.values()
    ) > 0.97 * 4096 * len(fill_sizes)
