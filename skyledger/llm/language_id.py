"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent n-grams of one to three characters. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own. Texts are lowercased, and
each run of non-letters is collapsed to a single space. Frequency ties are broken by n-gram length
and then by code point.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import as_bytes, slice_text_batches
from skyledger.llm.frames import (
    Batches,
    collect_at_most,
    map_batches,
    select_texts,
    text_or_empty,
)
from skyledger.operators.frames import top_n_per_group

UNDETERMINED = "und"

# Each n-gram's code points are packed into a single integer, so counting needs no hashing.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARACTERS_PER_CHUNK = 1 << 18
_MAX_BUFFERED_NGRAMS = 1 << 20

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    grams: dict[str, list[int]]
    size: int

    def identify(self, documents: DataFrame, document_grams: int = 300) -> DataFrame:
        """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

        Scores range from 0 (no shared n-grams) to 1 (identical ranks). Ties go to the language that sorts
        first. The result is "und" with score 0 if the text is null or has no letters, or if no profiles
        were learned. Duplicate rows and null ids are processed like any other row.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        identify_batches = partial(
            _identify_languages, self, min(document_grams, self.size)
        )
        return map_batches(
            select_texts(documents),
            identify_batches,
            "doc_id long, lang_pred string, score double",
        )


def learn_profiles(
    documents: DataFrame,
    language_column: str = "lang",
    size: int = 1000,
    max_languages: int = 500,
) -> LanguageProfiles:
    """Build n-gram profiles from all rows with a non-null language label. Rows are not deduplicated.

    Each task pre-aggregates its counts before the shuffle, so a dominant language does not cause skew.
    The profiles are sent to every task, so exceeding ``max_languages`` raises an error.
    """
    labelled = documents.select(
        F.col(language_column).cast("string").alias("lang"), text_or_empty()
    ).dropna()
    partial_counts = map_batches(
        labelled, _count_by_language, "lang string, gram long, occurrences long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )
    ranked = top_n_per_group(
        total_counts, ["lang"], [F.desc("occurrences"), "gram"], size
    )
    profiles = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank_no", "gram")))["gram"]
    )
    return LanguageProfiles(
        dict(sorted(collect_at_most(profiles, max_languages, "languages"))), size
    )


def _count_ngrams(text: bytes) -> NgramCounts:
    """Return a text's distinct n-grams in ascending order, with their counts. N-grams never span two words."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = _letter_table().take(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]

    partial_counts = []
    for start in range(0, len(code_points), _CHARACTERS_PER_CHUNK):
        unigrams = code_points[start : start + _CHARACTERS_PER_CHUNK + 2].astype(
            np.int64
        )
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        chunk_unigrams = unigrams[:_CHARACTERS_PER_CHUNK]
        ngrams = (
            chunk_unigrams[chunk_unigrams != _SPACE],
            bigrams[:_CHARACTERS_PER_CHUNK],
            trigrams[unigrams[1:-1] != _SPACE],
        )
        partial_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    return (
        partial_counts[0] if len(partial_counts) == 1 else _merge_counts(partial_counts)
    )


@cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    distinct_ngrams, inverse_indexes = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse_indexes, counts).astype(np.int64)


def _count_by_language(batches: Batches) -> Batches:
    buffer: dict[str, NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, (ngrams, counts) = buffer.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "occurrences": counts,
                }
            )

    for batch in slice_text_batches(batches):
        texts = as_bytes(batch["text"])
        langs = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(langs.dictionary.to_pylist()):
            counts = _count_ngrams(
                b" ".join(texts[langs.indices.to_numpy() == lang_index])
            )
            buffer[lang] = (
                _merge_counts([buffer[lang], counts]) if lang in buffer else counts
            )
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
            yield from flush()
    yield from flush()


def _identify_languages(
    profiles: LanguageProfiles, document_grams: int, batches: Batches
) -> Batches:
    langs = list(profiles.grams)
    # The last entry is a sentinel for out-of-vocabulary n-grams.
    vocabulary = np.unique(
        np.concatenate([[np.iinfo(np.int64).max], *profiles.grams.values()])
    )
    ranks = np.full(
        (len(vocabulary), len(langs)),
        2 * profiles.size,
        np.min_scalar_type(2 * profiles.size),
    )
    for lang_index, ngrams in enumerate(profiles.grams.values()):
        ranks[np.searchsorted(vocabulary, ngrams), lang_index] = np.arange(len(ngrams))

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not langs:
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:document_grams]]
        vocab_indexes = np.searchsorted(vocabulary, doc_profile)
        vocab_indexes[vocabulary[vocab_indexes] != doc_profile] = -1
        rank_differences = np.abs(
            ranks.take(vocab_indexes, axis=0).T - np.arange(len(doc_profile))
        )
        distances = np.minimum(rank_differences, profiles.size).sum(axis=1)
        best_index = distances.argmin()
        return langs[best_index], 1 - distances[best_index] / (
            len(doc_profile) * profiles.size
        )

    for batch in slice_text_batches(batches):
        predictions, scores = zip(*map(predict_language, as_bytes(batch["text"])))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
        )
