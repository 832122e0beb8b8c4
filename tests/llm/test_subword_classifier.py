import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.subword_classifier import TrainingConfig, train_classifier
from skyledger.operators.frames import create_small_dataframe
from skyledger.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, generate_text

CLASS_SYLLABLES = [
    ["ka", "lo", "mi", "ru"],
    ["zé", "qü", "xo", "wy"],
    ["ba", "di", "gu", "fe"],
]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, kind int")


def test_classifies_unseen_words_from_subwords(spark):
    texts = [
        generate_text(doc_id, 30, CLASS_SYLLABLES[doc_id % 3]) for doc_id in range(90)
    ]
    model = train_classifier(
        corpus(spark, texts),
        labels(spark, [(n, n % 3) for n in range(90)]),
        "kind",
        classes=3,
    )
    predictions = collect_by_id(
        model.classify(
            corpus(spark, ["".join(syllables * 2) for syllables in CLASS_SYLLABLES])
        )
    )
    assert [np.argmax(predictions[doc_id].probabilities) for doc_id in range(3)] == [
        0,
        1,
        2,
    ]


def test_training_is_deterministic_with_edge_case_rows_and_labels(spark):
    documents_df = corpus(
        spark,
        [*EDGE_CASE_TEXTS, "one", "no id"],
        doc_id=[*range(len(EDGE_CASE_TEXTS)), 3, None],
    )
    labels_df = labels(
        spark,
        [
            *((n, n % 2) for n in range(len(EDGE_CASE_TEXTS))),
            (2, 1),
            (3, None),
            (4, 7),
            (None, 1),
            (99, 0),
        ],
    )
    first, second = (
        train_classifier(documents_df.repartition(num_partitions), labels_df, "kind")
        for num_partitions in (1, 4)
    )
    assert np.array_equal(first.embeddings, second.embeddings)
    scores = np.array(
        [row.probabilities for row in first.classify(documents_df).collect()]
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and (scores >= 0).all()
    assert scores.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_examples=1), TrainingConfig(max_features=9)]
)
def test_training_sample_respects_size_limits(spark, training):
    labels_df = labels(spark, [(0, 0), (1, 1), (2, 1)])
    model = train_classifier(
        corpus(spark, ["abc", "def", "ghi"]), labels_df, "kind", training=training
    )
    assert model.embeddings.any(axis=1).sum() == len(
        ["abc", "first word", " ab", "abc", "bc ", " abc", "abc "]
    )


def test_predicts_uniform_probabilities_without_training_examples(spark):
    model = train_classifier(corpus(spark, []), labels(spark, []), "kind")
    assert model.classify(corpus(spark, ["text"])).first().probabilities == [0.5, 0.5]
    assert model.classify(corpus(spark, [])).isEmpty()


def test_query_predicts_quality_of_held_out_documents(spark, medium_tables):
    scored_df = queries.subword_quality_scores(spark, medium_tables)
    held_out = (
        scored_df.filter("held_out")
        .join(read_table(spark, medium_tables, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out]) > 0.97
