from collections import Counter

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.language_id import learn_profiles
from skyledger.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, generate_text

LANGUAGE_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru"],
    "bb": ["zé", "qü", "ka", "wy"],
    "cc": ["да", "не", "то", "мы"],
}


def build_ngram_profile(text: str | None, size: int) -> list[str]:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_language(
    text: str | None, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    doc_profile = build_ngram_profile(text, 30)
    distances = {
        lang: sum(
            abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
            for rank, ngram in enumerate(doc_profile)
        )
        for lang, ngrams in profiles.items()
    }
    lang = min(distances, key=distances.get)
    return (
        (lang, 1 - distances[lang] / (len(doc_profile) * size))
        if doc_profile
        else ("und", 0.0)
    )


def test_predictions_match_brute_force_out_of_place_distance(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for seed in (1, 2, 2)
    ]
    langs, texts = zip(
        *rows, (None, "unlabelled " * 500), ("aa", None), ("silent", "123")
    )
    model = learn_profiles(corpus(spark, texts, lang=langs), size=50)
    profiles = {
        lang: build_ngram_profile(
            " ".join(text for doc_lang, text in rows if doc_lang == lang), 50
        )
        for lang in LANGUAGE_SYLLABLES
    }

    test_texts = [
        *EDGE_CASE_TEXTS,
        "ДАНЕ, то!",
        *(generate_text(9, 10, syllables) for syllables in LANGUAGE_SYLLABLES.values()),
    ]
    predictions = collect_by_id(
        model.identify(corpus(spark, test_texts), document_grams=30)
    )
    for doc_id, text in enumerate(test_texts):
        assert tuple(predictions[doc_id][1:]) == pytest.approx(
            predict_language(text, profiles, 50)
        )
    assert [
        predictions[len(test_texts) - offset].lang_pred for offset in (4, 3, 2, 1)
    ] == ["cc", "aa", "bb", "cc"]


def test_breaks_ties_alphabetically_by_language(spark):
    same_text_df = corpus(spark, ["same words"] * 2, lang="zy")
    assert {
        row[1:] for row in learn_profiles(same_text_df).identify(same_text_df).collect()
    } == {("y", 1.0)}


def test_predicts_undetermined_without_language_profiles(spark):
    model = learn_profiles(corpus(spark, []))
    predictions = model.identify(
        corpus(spark, ["text"] * 3, doc_id=[1, 1, None])
    ).collect()
    assert Counter(map(tuple, predictions)) == {
        (1, "und", 0.0): 2,
        (None, "und", 0.0): 1,
    }
    assert model.identify(corpus(spark, [])).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(corpus(spark, "abc", lang="xyz"), max_languages=2)


def test_query_predicts_language_of_held_out_documents(spark, medium_tables):
    held_out_df = queries.language_profiles(spark, medium_tables).filter("held_out")
    rows = held_out_df.join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
