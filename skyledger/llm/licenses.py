"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word trigram in a text is hashed and joined to the template trigrams. Each match votes for a
diagonal: its position in the text minus its position in the template. An exact copy puts all votes
on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one, so nearby
diagonals are merged. Each candidate span is then verified by counting the template words that it
contains in the correct order.

Words are runs of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.arrays import evaluate_once
from skyledger.llm.frames import deduplicate_by_id, select_texts
from skyledger.llm.license_templates import NOTICES, PHRASES
from skyledger.operators.frames import create_small_dataframe

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3
_NGRAM_COLUMNS = [f"word_{index}" for index in range(_NGRAM_SIZE)]
# Cap the size of the templates because they are broadcast. The limit fits several hundred full licenses.
_MAX_TEMPLATE_CHARACTERS = 4_000_000


@dataclass(frozen=True)
class LicenseScanConfig:
    """The (label, text) templates and thresholds for a scan. Templates shorter than three words never match.

    ``phrases`` and notices shorter than ``min_fuzzy_words`` must match exactly, since every word in a title
    matters. Longer notices must reach ``min_similarity``. Diagonals at most ``max_drift`` apart are merged.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    notices: Sequence[tuple[str, str]] = NOTICES
    min_similarity: float = 0.75
    min_fuzzy_words: int = 10
    max_drift: int = 4

    def __post_init__(self) -> None:
        if (
            sum(len(text) for _, text in [*self.phrases, *self.notices])
            > _MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"The templates have more than {_MAX_TEMPLATE_CHARACTERS} characters."
            )


def scan_licenses(
    documents: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return one row per document with the licenses detected in its text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe phrase matches only.
    ``labels`` and ``score`` (the highest similarity) also cover notices, and ``spans`` lists every match.
    Documents with no match, including null or empty texts, get empty labels, null positions and score 0.
    Rows with a null id are dropped, and rows sharing an id are deduplicated to the text that sorts last.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    matches = _match_template_ngrams(
        deduplicate_by_id(select_texts(documents)),
        _build_template_ngrams(documents.sparkSession, config),
    )
    # Shuffle only the matches, and only once: every later step groups within a document.
    spans = _verify_candidates(
        _merge_diagonals(
            _aggregate_diagonals(matches.repartition("doc_id")), config.max_drift
        ),
        config,
    )

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("template.label")))), ","
        )

    is_match = F.col("found")
    is_phrase_match = is_match & F.col("template.is_phrase")
    span = F.struct("start", "length", "template.label", "similarity")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(is_phrase_match).alias("n_base"),
        F.min(F.when(is_phrase_match, F.col("start"))).alias("first_word"),
        F.max(F.when(is_phrase_match, F.col("start"))).alias("last_word"),
        collect_labels(is_phrase_match).alias("base_labels"),
        collect_labels(is_match).alias("labels"),
        F.max(F.when(is_match, F.col("similarity")).otherwise(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(is_match, span))).alias("spans"),
    )


def _explode_ngrams(texts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per n-gram with its ``position`` and ``hash``. A text with none gets one null n-gram row."""

    def build_ngrams(words: Column) -> Column:
        num_ngrams = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
        shifted_words = [
            F.slice(words, index + 1, num_ngrams).alias(name)
            for index, name in enumerate(_NGRAM_COLUMNS)
        ]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.arrays_zip(*shifted_words).alias("grams"),
        )

    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    tokenized = texts.select(
        *passthrough_columns, F.inline(F.array(evaluate_once(words, build_ngrams)))
    )
    ngrams = tokenized.select(
        *passthrough_columns,
        "n_words",
        F.posexplode_outer("grams").alias("position", "gram"),
    )
    return ngrams.withColumn("hash", F.xxhash64("gram"))


def _build_template_ngrams(spark: SparkSession, config: LicenseScanConfig) -> DataFrame:
    labelled_texts = [*config.phrases, *config.notices]
    rows = [
        (index, label, index < len(config.phrases), text)
        for index, (label, text) in enumerate(labelled_texts)
    ]
    templates = create_small_dataframe(
        spark, rows, "number int, label string, is_phrase boolean, text string"
    )
    return _explode_ngrams(templates, "number", "label", "is_phrase").select(
        F.struct("number", "label", "is_phrase", "n_words").alias("template"),
        F.col("position").alias("template_position"),
        F.col("gram").alias("template_gram"),
        "hash",
    )


def _match_template_ngrams(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return exact template n-gram matches, plus each text's first n-gram so unmatched documents are retained."""
    joined = _explode_ngrams(texts, "doc_id").join(
        F.broadcast(template_ngrams), "hash", "left"
    )
    is_match = F.col("template_position").isNotNull() & (
        F.col("gram") == F.col("template_gram")
    )
    return joined.filter(is_match | (F.coalesce("position", F.lit(0)) == 0)).select(
        "doc_id",
        "n_words",
        F.when(is_match, F.col("template")).alias("template"),
        F.col("position").cast("long"),
        F.col("template_position").cast("long"),
    )


def _aggregate_diagonals(matches: DataFrame) -> DataFrame:
    """Group matches by diagonal, setting ``verbatim`` where every n-gram of the template matched."""
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    votes = F.collect_list(F.struct("position", "template_position")).alias("votes")
    diagonals = matches.groupBy("doc_id", "n_words", "template", diagonal).agg(votes)
    return diagonals.withColumn(
        "verbatim", F.size("votes") == F.col("template.n_words") - (_NGRAM_SIZE - 1)
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each run of nearby diagonals into one row. Verbatim diagonals are already complete and stay separate."""
    window = Window.partitionBy("doc_id", "template.number").orderBy("diagonal")
    continues_run = (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    ) & ~(F.col("verbatim") | F.lag("verbatim").over(window))
    with_run_starts = diagonals.withColumn(
        "opens", F.when(continues_run, 0).otherwise(1)
    )
    runs = with_run_starts.withColumn("run", F.sum("opens").over(window)).groupBy(
        "doc_id", "n_words", "template", "run"
    )
    return runs.agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))


def _verify_candidates(candidates: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Align each span with its template. ``similarity`` is the matched word count divided by the longer length."""
    position_fields = ("position", "template_position")

    def extend_alignment(acc: Column, vote: Column) -> Column:
        added_words = F.least(
            *(vote[field] - acc[field] for field in position_fields), F.lit(_NGRAM_SIZE)
        )
        return F.when(
            added_words > 0, vote.withField("agreeing", acc["agreeing"] + added_words)
        ).otherwise(acc)

    initial_positions = [
        F.lit(-_NGRAM_SIZE).cast("long").alias(field) for field in position_fields
    ]
    aligned = candidates.withColumns(
        {
            "start": F.get("votes", 0)["position"],
            "aligned": F.aggregate(
                "votes",
                F.struct(*initial_positions, F.lit(0).cast("long").alias("agreeing")),
                extend_alignment,
            ),
        }
    )
    length = F.col("aligned.position") + _NGRAM_SIZE - F.col("start")
    similarity = F.col("aligned.agreeing") / F.greatest(
        length, "template.n_words", F.lit(1)
    )
    requires_exact_match = F.col("template.is_phrase") | (
        F.col("template.n_words") < config.min_fuzzy_words
    )
    is_match = F.col("template").isNotNull() & (
        similarity >= F.when(requires_exact_match, 1.0).otherwise(config.min_similarity)
    )
    return aligned.withColumns(
        {"length": length, "similarity": similarity, "found": is_match}
    )
