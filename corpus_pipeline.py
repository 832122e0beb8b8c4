"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns, including extra ones, and recompute ``n_chars`` when they
shorten a text. They drop rows with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the text that sorts last.
The last stage packs every row, since mixing intentionally repeats documents. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import quoted_columns, deduplicate_by_id
from skyledger.llm.host_rules import evaluate_documents
from skyledger.llm.mixing import mix_sources
from skyledger.llm.packing import pack_pieces, tokenize_into_pieces
from skyledger.llm.queries import (
    END_ID,
    MIX_RECIPE,
    SEQUENCE_TOKENS,
    TOKENIZER,
    read_documents,
    source_weights,
)
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.text_dedup import find_near_duplicate_texts
from skyledger.llm.tokenizing import read_tokenizer
from skyledger.scratch import IterationCheckpointer, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or whose source mostly fails."""
    docs = deduplicate_by_id(docs, prefer=["text", "source"])
    return _filter_kept_documents(docs, evaluate_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest ID per group. Texts with no words are kept."""
    docs = deduplicate_by_id(docs, prefer=["text", "source"])
    return _filter_kept_documents(
        docs, find_near_duplicate_texts(docs, shingle_words=5, min_similarity=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages and drop documents that lose every word. Null texts become empty."""
    docs = deduplicate_by_id(docs, prefer=["text", "source"])
    removed_word_count = F.col("n_removed_words")
    cleaned = remove_repeated_passages(docs, carry=True).filter(
        (removed_word_count == 0) | (removed_word_count < F.col("n_words"))
    )
    return _with_lengths(
        cleaned.select("others.*", "text").select(*quoted_columns(docs))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample, truncate and drop documents to meet each source's target word count. Copies keep their ``doc_id``."""
    return _with_lengths(
        mix_sources(docs, source_weights, recipe=MIX_RECIPE).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into pieces of 16-bit ``ids`` and pack them. A null or empty text yields only the end token."""
    pieces = tokenize_into_pieces(
        docs, read_tokenizer(TOKENIZER), END_ID, SEQUENCE_TOKENS, id_bytes=2
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each to Parquet in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_kept_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop rejected documents. Their IDs are materialized so Spark can broadcast a small set and not shuffle the texts."""
    rejected_ids = materialize(filter_results.filter(~F.col("kept")).select("doc_id"))
    return docs.join(rejected_ids, "doc_id", "left_anti").select(*quoted_columns(docs))


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
