from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.packing import (
    assemble_sequences,
    generate_packing_patterns,
    pack_pieces,
    tokenize_into_pieces,
)
from skyledger.llm.tokenizing import ID_TYPE
from skyledger.operators.frames import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text


def get_contiguous_fill_sizes(packed_pieces: list) -> Counter:
    fill_sizes = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_sizes[piece.sequence_id]
        fill_sizes[piece.sequence_id] += piece.length
    return fill_sizes


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_packs_longest_remaining_piece_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in generate_packing_patterns(remaining, 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subset_sums = {
                longest + sum(subset)
                for count in range(len(others) + 1)
                for subset in combinations(others, count)
            }
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            assert pattern <= remaining and longest in pattern
            remaining = remaining - pattern
    assert not remaining


def test_packing_preserves_tokens_of_every_row(spark, tokenizer, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(generate_text(i, 3 * i) for i in range(40)),
        "no id",
        "one",
    ]
    doc_ids = [*range(len(texts) - 2), None, EDGE_CASE_TEXTS.index("one")]
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(spark, texts, doc_id=doc_ids), tokenizer, 1, 256),
        256,
    )
    pieces = packed_df.collect()
    expected = [
        (
            doc_id,
            start // 256,
            start,
            np.array(token_ids[start : start + 256], ID_TYPE).tobytes(),
        )
        for doc_id, token_ids in zip(doc_ids, map(plain_ids, texts))
        for start in range(0, len(token_ids), 256)
    ]
    assert Counter(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces
    ) == Counter(expected)
    assert max(get_contiguous_fill_sizes(pieces).values()) == 256

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = create_small_dataframe(
        spark, enumerate([7] * 500 + [*range(1, 51)]), "name long, length long"
    )
    first, second = (
        sorted(pack_pieces(pieces_df.repartition(num_partitions), 50).collect())
        for num_partitions in (1, 5)
    )
    assert first == second
    assert len(get_contiguous_fill_sizes(first)) <= 98


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert pack_pieces(
        tokenize_into_pieces(corpus(spark, []), tokenizer, 1, 16), 16
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(spark, zip([0, 5, 17, None]), "length long"), 16
        )


def test_query_sequence_count_is_near_optimal(spark, medium_tables):
    fill_sizes = get_contiguous_fill_sizes(
        queries.minimum_slack_packing(spark, medium_tables).collect()
    )
    assert max(fill_sizes.values()) == 4096
    assert len(fill_sizes) <= -(-fill_sizes.total() // 4096) + 1
