"""Queries that run the corpus operators with production parameters, given a Spark session and a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import repartition_if_small
from skyledger.llm.host_rules import evaluate_documents
from skyledger.llm.language_id import learn_profiles
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.mixing import MixConfig, Weights, mix_sources
from skyledger.llm.packing import pack_pieces, tokenize_into_pieces
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.subword_classifier import train_classifier
from skyledger.llm.text_dedup import find_near_duplicate_texts
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import read_tokenizer
from skyledger.llm.vector_dedup import find_near_duplicate_vectors
from skyledger.scratch import scratch_folder
from skyledger.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
MIX_RECIPE = MixConfig(volume=1.5, max_epochs=2)
MIN_QUALITY_SCORE = 0.3


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and its source's smoothed failure rate."""
    return evaluate_documents(read_documents(spark, data_dir))


def simple8b_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's location and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), output_dir, read_tokenizer(TOKENIZER), END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir))


def subword_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on 80% of the labels."""
    documents = read_documents(spark, data_dir)
    is_held_out = _fold(5) == 0
    model = train_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out), "quality"
    )
    score = F.col("probabilities")[1]
    predicted = (score >= MIN_QUALITY_SCORE).cast("int")
    scored = model.classify(documents)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license phrases and notices in every document."""
    return scan_licenses(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to 1.5 times the corpus size and return the number of words sampled from each document."""
    return mix_sources(
        read_documents(spark, data_dir), source_weights, recipe=MIX_RECIPE
    ).usage()


def language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language using profiles trained on 75% of the documents."""
    documents = read_documents(spark, data_dir)
    is_held_out = _fold(4) == 2
    predictions = learn_profiles(documents.filter(~is_held_out)).identify(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def minimum_slack_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's placement and checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir),
        read_tokenizer(TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 over four-word shingles."""
    return find_near_duplicate_texts(
        read_documents(spark, data_dir), shingle_words=4, min_similarity=0.8
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping only the first occurrence."""
    return remove_repeated_passages(read_documents(spark, data_dir))


QUERIES = (
    host_quality_rules,
    simple8b_token_files,
    subword_quality_scores,
    license_scan,
    source_mix,
    language_profiles,
    minimum_slack_packing,
    embedding_near_duplicates,
    text_near_duplicates,
    repeated_passage_removal,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ``documents`` table, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def source_weights(sources: list[str | None]) -> Weights:
    """Assign the production weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle([5, 2, 1])))


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
