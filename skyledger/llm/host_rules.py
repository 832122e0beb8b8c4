"""Document quality rules and host-level filtering.

If most of a host's documents fail, the rest are unlikely to be good. The raw failure rate is too
noisy to act on for hosts with few documents, so it is shrunk towards a beta prior fitted to all
hosts (empirical Bayes). Only built-in Spark functions are used, and each text is read once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import evaluate_once
from skyledger.llm.frames import salted_join, select_texts
from skyledger.llm.words import WORD_PATTERN
from skyledger.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Captures the host of a URL or bare name, excluding the scheme, user info, "www.", port and path.
_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. ``prior_weight`` bounds the prior's effective sample size, in documents."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    prior_weight: tuple[float, float] = (2.0, 1000.0)


def evaluate_documents(
    documents: DataFrame,
    source_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and flag the documents to keep. ``source_column`` holds the URL or source name.

    Returns one row per input row, so duplicates are counted separately and null ids stay null. Each row has the
    metrics, ``failed_rules``, ``base_failed`` (too short or too repetitive, including null or empty text), ``host``,
    ``host_failure_rate``, ``host_blocked``, and ``kept`` (no rule failed and the host is not blocked).
    Values exactly at a threshold pass. Documents without a host are evaluated on their text alone.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    metrics = materialize(
        _compute_text_metrics(
            select_texts(documents, extract_host(F.col(source_column)).alias("host")),
            rules.repeat_window,
        )
    )
    conditions = _failure_conditions(rules)
    evaluated = metrics.withColumns(
        {
            "base_failed": conditions["too_short"] | conditions["repeated_words"],
            "failed_rules": F.concat_ws(
                ",",
                *(F.when(condition, name) for name, condition in conditions.items())
            ),
        }
    )
    has_failures = F.col("failed_rules") != ""
    host_stats = evaluate_hosts(
        evaluated.select("host", has_failures.alias("failed")), rules
    )
    host_lookup = host_stats.select("host", "host_failure_rate", "host_blocked")
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return salted_join(
        evaluated, host_lookup, "host", F.struct("doc_id", "word_chars")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~has_failures & ~is_blocked).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or source name, or return null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source.cast("string"))), _HOST_PATTERN, 1),
        F.lit(""),
    )


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate rows of ``host`` and ``failed`` into per-host counts, posterior mean failure rate and blocked flag.

    A host is blocked only if its rate exceeds the threshold by more than two posterior standard deviations.
    """
    host_counts = materialize(
        outcomes.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_documents"), F.count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(host_counts, rules.prior_weight)
    posterior_weight = F.col("n_documents") + alpha + beta
    rate = F.round((F.col("n_failed") + alpha) / posterior_weight, 9)
    lower_bound = rate - 2 * F.sqrt(rate * (1 - rate) / (posterior_weight + 1))
    return host_counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": lower_bound > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(
    host_counts: DataFrame, weight_range: tuple[float, float]
) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    The less the rates vary beyond sampling noise, the greater the prior's weight.
    """
    n_docs = F.col("n_documents").cast("double")
    n_failed = F.col("n_failed").cast("double")
    aggregates = (
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    )
    n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.agg(*aggregates).first()
    )
    min_weight, max_weight = weight_range
    if not n_hosts:
        return 0.0, min_weight
    mean = total_failed / total_docs
    dispersion = weighted_sum_sq_rates - total_docs * mean**2
    binomial_dispersion = mean * (1 - mean) * (n_hosts - 1)
    max_dispersion = mean * (1 - mean) * (total_docs - sum_sq_sizes / total_docs)
    is_overdispersed = n_hosts > 1 and dispersion > binomial_dispersion
    weight = (
        (max_dispersion - dispersion) / (dispersion - binomial_dispersion)
        if is_overdispersed
        else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    n_words = F.col("n_words")
    return {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": 100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words,
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > rules.max_duplicate_line_percent * F.col("n_lines"),
    }


def _compute_text_metrics(texts: DataFrame, repeat_window: int) -> DataFrame:
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(
            F.col("words"), repeat_window
        ),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_words_in_repeated_windows(words: Column, window_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Only texts with duplicate hashes are sorted."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(window_size)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    def build_ngram(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(window_size))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - window_size), build_ngram)
    may_repeat = (F.size(words) > window_size) & (
        F.size(F.array_distinct(_window_hashes(words, window_size))) < F.size(words)
    )
    return F.when(
        may_repeat,
        evaluate_once(
            evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _window_hashes(words: Column, window_size: int) -> Column:
    """Hash the window starting at each word by recursively combining the hashes of two half-size windows."""
    if window_size == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted_hashes = F.slice(half_hashes, window_size // 2 + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes, shifted_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return evaluate_once(
        _window_hashes(words, window_size - window_size // 2), combine_halves
    )
