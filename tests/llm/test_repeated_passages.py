import random
import re
from collections import defaultdict

import pytest

from skyledger.llm import queries
from skyledger.llm.repeated_passages import PassageDedupConfig, remove_repeated_passages
from skyledger.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    words_of,
)


def assert_matches_brute_force(
    result_df, texts: list[str | None], min_length: int
) -> None:
    occurrences = defaultdict(list)
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - min_length + 1):
            occurrences[tuple(words[start : start + min_length])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for first, *duplicates in occurrences.values():
        for doc_id, start in duplicates:
            removed[doc_id].update(range(start, start + min_length))
        for doc_id, start in [first, *duplicates] if duplicates else []:
            repeated[doc_id].update(range(start, start + min_length))

    rows_by_id = collect_by_id(result_df)
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        leading_space, *words_with_space = re.split(
            r"(?<!\S)(?=\S)", text or "", flags=re.ASCII
        )
        assert row[1:4] == (
            len(words_with_space),
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        assert [
            span.start + offset for span in row.removed for offset in range(span.length)
        ] == sorted(removed[doc_id])
        assert row.text == leading_space + "".join(
            word
            for position, word in enumerate(words_with_space)
            if position not in removed[doc_id]
        )


def test_removes_only_repeated_passages_of_at_least_fifty_words(spark):
    at_threshold = generate_text("fifty", 50)
    below_threshold = generate_text("forty-nine", 49)
    rewrapped = at_threshold.replace(" ", "\n", 9)
    texts = [
        f"a {at_threshold} b {below_threshold}",
        f"c {rewrapped}  d",
        f"e {below_threshold} f",
        at_threshold,
        *EDGE_CASE_TEXTS * 2,
    ]
    result_df = remove_repeated_passages(corpus(spark, texts))
    assert_matches_brute_force(result_df, texts, 50)
    assert [row.text for row in sorted(result_df.filter("doc_id < 4").collect())] == [
        texts[0],
        "c d",
        texts[2],
        "",
    ]


@pytest.mark.parametrize(
    ("seed_words", "part_rows"), [(4, 1024), (4, 3), (11, 2), (1, 50)]
)
def test_overlapping_and_frequent_passages_match_brute_force_for_any_partitioning(
    spark, seed_words, part_rows
):
    rng = random.Random(1)
    shared_words = words_of(generate_text("common", 40))
    excerpts = [
        " ".join(shared_words[rng.randrange(20) : rng.randrange(20, 41)])
        for _ in range(60)
    ]
    texts = [
        *(
            f"{generate_text(seed, seed % 7)} {excerpt} {generate_text(-seed, seed % 5)}"
            for seed, excerpt in enumerate(excerpts)
        ),
        *(" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)),
    ]
    result_df = remove_repeated_passages(
        corpus(spark, texts), PassageDedupConfig(12, seed_words, part_rows)
    )
    assert_matches_brute_force(result_df, texts, 12)


def test_duplicate_rows_do_not_count_as_repeated_passages(spark):
    rows = remove_repeated_passages(
        corpus(spark, [generate_text(0, 80)] * 3, doc_id=[5, 5, None])
    ).collect()
    assert [row[:4] for row in rows] == [(5, 80, 0, 0)]
    assert remove_repeated_passages(corpus(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    texts = [
        row.text
        for row in read_table(spark, small_tables, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert_matches_brute_force(
        queries.repeated_passage_removal(spark, small_tables), texts, 50
    )
