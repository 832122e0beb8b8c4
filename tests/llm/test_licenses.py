import re

import pytest

from skyledger.llm import queries
from skyledger.llm.licenses import LicenseScanConfig, scan_licenses
from skyledger.sources.tables import read_table
from tests.comparison import get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, lower_ascii

LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
NOTICE_WORDS = [f"w{i}" for i in range(20)]


def base_columns(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for label, phrase in zip(
            LICENSE_PHRASES, map(str.split, LICENSE_PHRASES.values())
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_phrase_counts_match_brute_force(spark):
    texts = [
        "CC_BY-NC",
        "cc by nc " * 500,
        "cc by cc by nc, under the under\nthe MIT license; Apache License (version 2.0)",
        "under the mit the mit license",
        "under the mit x the mit license under the mit license",
        "under the MİT license, apache licenſe version 2, cc by nç, apache license version 20",
        "cc by",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(scan_licenses(corpus(spark, texts)))
    assert [tuple(rows_by_id[doc_id][1:6]) for doc_id in range(len(texts))] == list(
        map(base_columns, texts)
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, min(row.n_base, 1))
        for row in rows_by_id.values()
    )


def test_merges_nearby_diagonals_into_one_verified_span(spark):
    cases = {
        "verbatim": (NOTICE_WORDS, [(2, 20, 1.0)]),
        "two words added": (
            [*NOTICE_WORDS[:10], "x", "y", *NOTICE_WORDS[10:]],
            [(2, 22, 20 / 22)],
        ),
        "one word missing": (
            [*NOTICE_WORDS[:10], *NOTICE_WORDS[11:]],
            [(2, 19, 19 / 20)],
        ),
        "one word changed": (
            [*NOTICE_WORDS[:10], "x", *NOTICE_WORDS[11:]],
            [(2, 20, 19 / 20)],
        ),
        "twice": (NOTICE_WORDS * 2, [(2, 20, 1.0), (22, 20, 1.0)]),
        "halves far apart": ([*NOTICE_WORDS[:10], *"x" * 30, *NOTICE_WORDS[10:]], []),
        "halves swapped": ([*NOTICE_WORDS[10:], *NOTICE_WORDS[:10]], []),
    }
    texts = [" ".join(["before", "it", *words, "after"]) for words, _ in cases.values()]
    rows_by_id = collect_by_id(
        scan_licenses(
            corpus(spark, texts),
            LicenseScanConfig(
                notices=[("own", " ".join(NOTICE_WORDS)), ("short", "it")]
            ),
        )
    )
    for doc_id, (_, expected_spans) in enumerate(cases.values()):
        assert [
            (span.start, span.length, pytest.approx(span.similarity))
            for span in rows_by_id[doc_id].spans
        ] == expected_spans
        assert rows_by_id[doc_id].labels == ("own" if expected_spans else "")


def test_distinguishes_license_versions_by_title(spark):
    row = scan_licenses(
        corpus(spark, ["All rights reserved. GNU General Public License, version 3"])
    ).first()
    assert (row.base_labels, row.labels) == ("", "all-rights-reserved,gpl-3")


def test_deduplicates_rows_and_drops_null_ids(spark):
    rows = scan_licenses(corpus(spark, ["cc by nc"] * 3, doc_id=[1, 1, None])).collect()
    assert [(row.doc_id, row.n_base) for row in rows] == [(1, 1)]
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_query_matches_brute_force_without_python_udfs(spark, medium_tables):
    result_df = queries.license_scan(spark, medium_tables)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    for row in read_table(spark, medium_tables, "documents").collect():
        assert tuple(rows_by_id[row.doc_id][1:6]) == base_columns(row.text)
