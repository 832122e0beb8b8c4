"""A fastText-style classifier using learned subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and character n-grams are hashed to buckets in an embedding table. A document is
represented by the mean of its embeddings, and a softmax layer maps that to class probabilities. Both
are trained by stochastic gradient descent on a bounded sample, and Spark scores every document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
    unpack,
)
from skyledger.llm.frames import Batches, map_batches, select_texts
from skyledger.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes
from skyledger.operators.frames import create_small_dataframe
from skyledger.scratch import materialized

_FEATURE_DTYPE = np.dtype([("row", "<u4"), ("share", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The training sample is the first ``max_examples`` labelled documents, ordered by a hash of their id.
    It is truncated if their distinct features total more than ``max_features`` (8 bytes each).
    The sample is reshuffled every epoch, and training stops after ``steps`` examples.
    """

    table_bits: int = 18
    dimensions: int = 16
    gram_lengths: tuple[int, ...] = (3, 4)
    steps: int = 12_000
    learning_rate: float = 4.0
    max_examples: int = 4000
    max_features: int = 8_000_000
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A trained model: one embedding per hash bucket, plus the softmax layer."""

    training: TrainingConfig
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and class ``probabilities`` for each input row, based only on its text.

        Duplicate rows and null ids are scored like any other row. Null texts and texts with no words map to
        the zero vector, so their prediction depends only on the bias.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        # The output projection is linear, so per-bucket logits can be precomputed before mean pooling.
        bucket_logits = np.ascontiguousarray((self.embeddings @ self.weights).T)
        classify = partial(_classify, self.training, bucket_logits, self.bias)
        return map_batches(
            select_texts(documents),
            classify,
            "doc_id long, probabilities array<double>",
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: int = 2,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model to predict ``label_col`` of ``labels``, joined on ``doc_id``, with values in ``[0, classes)``.

    Out-of-range, null and unmatched labels are ignored. Duplicate ids keep the greatest label and text.
    With no training examples, all classes are equally likely. Training is deterministic.
    """
    examples = _sample_training_examples(
        select_texts(documents), labels, label_col, classes, training
    )
    features, offsets = unpack(examples["features"].combine_chunks(), _FEATURE_DTYPE)
    return _fit_sgd(
        np.split(features, offsets[1:-1]),
        examples["label"].to_numpy(),
        classes,
        training,
    )


def _sample_training_examples(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str,
    classes: int,
    training: TrainingConfig,
) -> pa.Table:
    valid_labels = labels.filter(F.col(label_col).between(0, classes - 1)).select(
        F.col("doc_id").cast("long"), F.col(label_col)
    )
    labelled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(label_col).cast("int"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_rows = labelled.orderBy(F.xxhash64("doc_id", F.lit(training.seed))).take(
        training.max_examples
    )
    ranked_rows = [
        (doc_id, label, rank) for rank, (doc_id, label) in enumerate(sampled_rows)
    ]
    sampled_labels = F.broadcast(
        create_small_dataframe(
            texts.sparkSession, ranked_rows, "doc_id long, label int, turn long"
        )
    )
    examples = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("turn", "label")
        .agg(F.max("text").alias("text"))
    )
    bags = map_batches(
        examples,
        partial(_extract_feature_bags, training),
        "turn long, label int, features binary",
    )
    with materialized(bags) as materialized_bags:
        sizes = [
            size
            for _, size in sorted(
                materialized_bags.select("turn", F.length("features")).collect()
            )
        ]
        n_examples = int(
            np.searchsorted(
                np.cumsum(sizes),
                training.max_features * _FEATURE_DTYPE.itemsize,
                "right",
            )
        )
        return (
            materialized_bags.filter(F.col("turn") < n_examples)
            .toArrow()
            .sort_by("turn")
        )


def _fit_sgd(
    bags: list[np.ndarray], labels: np.ndarray, classes: int, training: TrainingConfig
) -> SubwordModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.table_bits, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, classes)
    ).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    epochs = -(-training.steps // len(labels)) if len(labels) else 1
    example_order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(epochs)]
    )[: training.steps]
    for step, example in enumerate(example_order):
        learning_rate = training.learning_rate * (1 - step / len(example_order))
        buckets = bags[example]["row"].astype(np.intp)
        frequencies = bags[example]["share"].copy()
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ weights + bias)
        error[labels[example]] -= 1
        if len(buckets):
            # Scale the update so the document embedding moves by a full step regardless of the feature count.
            vectors -= frequencies[:, None] * (
                learning_rate / (frequencies @ frequencies) * (weights @ error)
            )
            embeddings[buckets] = vectors
        output_learning_rate = (
            learning_rate / (1 + doc_embedding @ doc_embedding) / training.dimensions
        )
        weights -= output_learning_rate * np.outer(doc_embedding, error)
        bias -= output_learning_rate * error
    return SubwordModel(training, embeddings, weights, bias)


class _Features:
    """Hashed features for a batch of texts. Character n-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array, training: TrainingConfig) -> None:
        words = Words.of(texts)
        encoded = words.values().dictionary_encode()
        self.firsts = words.firsts
        self.word_numbers = encoded.indices.to_numpy()

        word_hashes = Words.of(encoded.dictionary).hashes()
        ngram_word_ids, ngram_hashes = _character_ngrams(
            encoded.dictionary, training.gram_lengths
        )
        shift = 64 - training.table_bits
        self.owners = np.concatenate([np.arange(len(word_hashes)), ngram_word_ids])
        self.word_rows = (np.concatenate([word_hashes, ngram_hashes]) >> shift).view(
            np.int64
        )
        self.word_sizes = np.bincount(self.owners)

        # Bigrams are hashed by the difference of their word hashes, so all bigrams of identical words share a bucket.
        current_hashes = word_hashes[self.word_numbers]
        previous_hashes = np.roll(current_hashes, 1)
        previous_hashes[self.firsts[self.firsts < len(current_hashes)]] = 0
        self.pair_rows = (
            mix64(current_hashes - previous_hashes + GOLDEN_GAMMA) >> shift
        ).view(np.int64)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` (one scalar per hash bucket) over each text's features."""
        word_sums = np.bincount(self.owners, bucket_values[self.word_rows])
        sums = self._per_text(
            word_sums[self.word_numbers] + bucket_values[self.pair_rows]
        )
        return sums / np.maximum(
            self._per_text(self.word_sizes[self.word_numbers] + 1), 1
        )

    def bags(self) -> list[np.ndarray]:
        """Return each text's distinct hash buckets with their relative frequencies."""
        buckets_by_word = self.word_rows[np.argsort(self.owners, kind="stable")]
        starts = lengths_to_offsets(self.word_sizes)
        bags = []
        for word_ids, bigram_buckets in zip(
            *(
                np.split(values, self.firsts[1:-1])
                for values in (self.word_numbers, self.pair_rows)
            )
        ):
            buckets = np.concatenate(
                [
                    buckets_by_word[
                        concat_ranges(starts[word_ids], self.word_sizes[word_ids])
                    ],
                    bigram_buckets,
                ]
            )
            distinct_buckets, counts = np.unique(buckets, return_counts=True)
            bags.append(
                np.rec.fromarrays(
                    [distinct_buckets, counts / max(len(buckets), 1)], _FEATURE_DTYPE
                )
            )
        return bags

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        counts = np.diff(self.firsts)
        return np.where(
            counts > 0, np.add.reduceat(np.append(word_values, 0), self.firsts[:-1]), 0
        )


def _character_ngrams(
    words: pa.Array, lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash of each character n-gram, padding every word with a space on both sides."""
    padded = b"".join(b" %b " % word for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(
        padded.decode(errors="replace").encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_word_ids = (np.cumsum(code_points == ord(" ")) - 1) // 2
    word_ids, hashes = [], []
    for length in lengths:
        ngram_hashes = window_hashes(code_points, length)
        within_word = np.flatnonzero(
            char_word_ids[: len(ngram_hashes)] == char_word_ids[length - 1 :]
        )
        word_ids.append(char_word_ids[within_word])
        hashes.append(ngram_hashes[within_word])
    return np.concatenate(word_ids), np.concatenate(hashes)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _extract_feature_bags(training: TrainingConfig, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        bags = pa.array(
            [bag.tobytes() for bag in _Features(batch["text"], training).bags()],
            pa.binary(),
        )
        yield pa.record_batch(
            {"turn": batch["turn"], "label": batch["label"], "features": bags}
        )


def _classify(
    training: TrainingConfig,
    bucket_logits: np.ndarray,
    bias: np.ndarray,
    batches: Batches,
) -> Batches:
    for batch in slice_text_batches(batches):
        features = _Features(batch["text"], training)
        probabilities = _softmax(
            np.column_stack([features.means(logits) for logits in bucket_logits]) + bias
        )
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(bias)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "probabilities": pa.ListArray.from_arrays(
                    offsets, probabilities.ravel()
                ),
            }
        )
