import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries, simple8b
from skyledger.llm.token_files import (
    serialize_frame,
    parse_frame,
    read_token_files,
    write_token_files,
)
from skyledger.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer
from skyledger.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, generate_text

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=12)
TEXT_FRAGMENTS = [*"aZs.,'1 \n\t ́̌JΣİ日😀", "'ll", "<|endoftext|>"]


@settings(deadline=None, database=None)
@given(RUNS, st.integers(0, 5000), st.integers(0, 5000))
def test_ids_round_trip_with_full_and_range_decoding(runs, start, length):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(1 << bits, size=count) for bits, count in runs]
    ids = np.concatenate([[], *chunks]).astype(np.uint32)
    encoded = parse_frame(
        serialize_frame(np.array([7]), np.array([0, len(ids)]), simple8b.encode(ids))
    )[2]
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert (
        simple8b.decode(encoded, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_rare_large_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(simple8b.BLOCK_IDS, 2, np.uint32)
    ids[15::30] = 0xFFFFFFFF
    encoded = simple8b.encode(ids)
    assert len(encoded.words) == -(-len(ids) // 30) and len(encoded.escapes) == len(
        ids[15::30]
    )
    assert simple8b.decode(encoded).tolist() == ids.tolist()


def test_packs_240_zeros_per_word():
    assert len(simple8b.encode(np.zeros(simple8b.BLOCK_IDS, np.uint32)).words) == -(
        -simple8b.BLOCK_IDS // 240
    )


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer, remembered_bytes=1000)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    forgetful_encoder, plain_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts), 1)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_latin_1_characters_match_full_text_tokenization(forgetful_encoder, plain_ids):
    text = " ".join(f"{char} a{char}b {char}{char}." for char in map(chr, range(0x180)))
    assert forgetful_encoder.encode(pa.array([text]), 1)[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    text = "two  spaces,\n\nand a break."
    ids, _ = Encoder(tokenizer_json).encode(pa.array([text]), 9)
    assert ids.tolist() == [*Tokenizer.from_str(tokenizer_json).encode(text).ids, 9]


def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, tokenizer, plain_ids
):
    regular_texts = [generate_text(seed, 90) for seed in range(40)]
    texts = {
        -5 + 37 * i % 61: text
        for i, text in enumerate([*EDGE_CASE_TEXTS, *regular_texts])
    }
    documents_df = corpus(
        spark,
        [*texts.values(), "no id", "lesser", "twice", "twice"],
        doc_id=[*texts, None, 99, 99, 99],
    )
    texts[99] = "twice"
    output_dir = tmp_path / "token files"
    write_token_files(documents_df, str(output_dir), tokenizer, 1)
    (output_dir / "shards" / "000000-left-by-a-lost-executor.s8b").write_bytes(
        b"cut off"
    )

    rows_by_id = collect_by_id(read_token_files(spark, str(output_dir)))
    expected = {doc_id: plain_ids(texts[doc_id]) for doc_id in sorted(texts)}
    assert {
        doc_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for doc_id, row in rows_by_id.items()
    } == expected
    end_offsets = [
        rows_by_id[doc_id].start + rows_by_id[doc_id].n_tokens for doc_id in expected
    ]
    assert end_offsets == [*accumulate(map(len, expected.values()))]


def test_empty_corpus_round_trips(spark, tmp_path, tokenizer):
    write_token_files(corpus(spark, []), str(tmp_path), tokenizer, 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_returns_checksum_per_document(spark, small_tables, plain_ids):
    rows_by_id = collect_by_id(queries.simple8b_token_files(spark, small_tables))
    start = 0
    for row in read_table(spark, small_tables, "documents").orderBy("doc_id").collect():
        ids = np.array(plain_ids(row.text), ID_TYPE)
        assert rows_by_id[row.doc_id] == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
