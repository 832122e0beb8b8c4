import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.host_rules import fit_beta_prior, extract_host, evaluate_documents
from skyledger.operators.frames import create_small_dataframe
from skyledger.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    words_of,
)


def measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    repeated_phrase = generate_text("refrain", 15)
    at_threshold, above_threshold = (
        f"{repeated_phrase} {generate_text(1, num_words)} {repeated_phrase}"
        for num_words in (70, 69)
    )
    texts = [
        at_threshold,
        above_threshold,
        "a\n\n \na\na\r\n \nb",
        "x " * 8,
        "x " * 9,
        "<#> a|b",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(evaluate_documents(corpus(spark, texts)))
    assert [tuple(rows_by_id[doc_id][1:7]) for doc_id in range(len(texts))] == list(
        map(measures, texts)
    )
    assert [doc_id for doc_id in sorted(rows_by_id) if rows_by_id[doc_id].kept] == [
        0,
        len(texts) - 1,
    ]


def test_blocks_entire_low_quality_host_unless_sample_is_small(spark):
    host_counts = {f"good{i}.example": (40 - 2 * i, 2 * i) for i in range(8)}
    host_counts |= {
        "https://www.Spam.example/page": (6, 54),
        "new.example": (0, 1),
        None: (2, 30),
    }
    rows = [
        (host, text)
        for host, (good, bad) in host_counts.items()
        for text in [generate_text(0, 50)] * good + ["junk"] * bad
    ]
    hosts, texts = zip(*rows)
    results = evaluate_documents(corpus(spark, texts, source=hosts)).collect()
    assert {row.host for row in results if row.host_blocked} == {"spam.example"}
    assert all(
        row.kept == (not row.base_failed and row.host != "spam.example")
        for row in results
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 10, len(doc_counts)))
    counts_df = create_small_dataframe(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_documents long, n_failed long",
    )
    assert fit_beta_prior(counts_df, (2, 1000)) == pytest.approx((2, 10), rel=0.1)


def test_extracts_host_from_urls_and_source_names(spark):
    expected_hosts = {
        "HTTP://me@www.A.example:80/x?y": "a.example",
        "src7": "src7",
        "http://[::1]/": "[::1]",
        " ": None,
    }
    df = create_small_dataframe(spark, zip(expected_hosts), "origin string")
    assert (
        dict(df.select("origin", extract_host(F.col("origin"))).collect())
        == expected_hosts
    )


def test_evaluates_rows_with_duplicate_or_null_ids(spark):
    rows = evaluate_documents(
        corpus(spark, [generate_text(0, 30)] * 3, doc_id=[4, 4, None], source="aaa")
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in rows) == {
        (4, True): 2,
        (None, True): 1,
    }
    assert evaluate_documents(corpus(spark, [])).isEmpty()


def test_query_matches_brute_force_and_quality_labels(spark, medium_tables):
    rows_by_id = collect_by_id(queries.host_quality_rules(spark, medium_tables))
    for row in read_table(spark, medium_tables, "documents").collect():
        assert tuple(rows_by_id[row.doc_id][1:7]) == measures(row.text)
    labels = [
        row
        for row in read_table(spark, medium_tables, "labels").collect()
        if not rows_by_id[row.doc_id].base_failed
    ]
    assert (
        np.mean([rows_by_id[row.doc_id].kept == row.quality for row in labels]) > 0.99
    )
