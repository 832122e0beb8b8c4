import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.hyperminhash import Sketches, shingle_sets, compute_sketches
from skyledger.llm.text_dedup import find_near_duplicate_texts
from skyledger.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    lower_ascii,
    generate_text,
    connected_components,
    words_of,
)


def brute_force_dedup(texts: list[str | None], shingle_size: int) -> list[tuple]:
    doc_shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (words_of(lower_ascii(text)) for text in texts)
    ]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(doc_shingles)
            if shingles
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    return [
        (i, len(doc_shingles[i]), root, root == i)
        for i, root in enumerate(connected_components(len(texts), edges))
    ]


@pytest.mark.parametrize(("size", "shared"), [(40, 30), (3000, 2000), (3000, 0)])
def test_corrected_jaccard_estimate_is_unbiased(size, shared):
    starts = 0, size - shared
    texts = [
        " ".join(f"{pair}-{start + n}" for n in range(size))
        for pair in range(200)
        for start in starts
    ]
    shingles, offsets = shingle_sets(pa.array(texts), 1)
    sketches = Sketches(compute_sketches(shingles, offsets), np.diff(offsets))
    estimates = [
        sketches.jaccard(row, np.array([row + 1]))[0] for row in range(0, len(texts), 2)
    ]
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=0.01 if shared else 1.5e-4
    )


@pytest.mark.parametrize("tile_rows", [1024, 8])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_rows):
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 60)
    chain = [generate_text("chain", 100)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 2))
    numbers = [str(number) for number in range(14)]
    texts = [
        *(replace_random_words(base, seed, seed % 6) for seed in range(1, 120)),
        *(f"{boilerplate} {generate_text(seed, 5 + seed % 9)}" for seed in range(40)),
        *chain,
        *(generate_text(seed, 40) for seed in range(30)),
        *(" ".join(numbers[:count]) for count in (14, 12, 10)),
        *("Two Words", "two\n words ", "words two", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 500),
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicate_texts(corpus(spark, texts), tile_rows=tile_rows)
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(texts, 5)


def test_ignores_duplicate_rows_and_null_ids(spark):
    result_df = find_near_duplicate_texts(
        corpus(spark, ["same"] * 4, doc_id=[7, 7, -2, None])
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (-2, 1, -2, True),
        (7, 1, -2, False),
    ]
    assert find_near_duplicate_texts(corpus(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    texts = [
        row.text
        for row in read_table(spark, small_tables, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert sorted(
        map(tuple, queries.text_near_duplicates(spark, small_tables).collect())
    ) == brute_force_dedup(texts, 4)
