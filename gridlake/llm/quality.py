"""Document-level and host-level quality filtering.

A host whose pages mostly fail the rules is likely a spam site, so its few passing pages are rejected
too. Small samples, such as two failures in two pages, are weak evidence, so each host's failure rate
is shrunk towards the mean across hosts using a beta prior fitted to the corpus (empirical Bayes).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from gridlake.llm.arrays import let, find_matches, total
from gridlake.llm.frames import store, with_fields
from gridlake.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 3

# Bounds on the prior's effective sample size in documents, regardless of the variance across hosts.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts.

    Attributes:
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        max_symbol_percent: Maximum number of symbols per 100 words.
        max_dup_line_percent: Maximum percentage of non-blank lines that duplicate an earlier line.
        word_length: Minimum and maximum mean word length.
        max_host_rate: Maximum fraction of a host's documents that may fail.
        host_margin: Standard deviations by which a host must exceed that rate to be rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 20
    max_dup_line_percent: int = 50
    word_length: tuple[int, int] = (2, 15)
    max_host_rate: float = 0.5
    host_margin: float = 2.0


def filter_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns."""
    nested_df = docs.select(
        struct("*").alias("document"), col(host).alias("address"), "text"
    )
    evaluated_df = apply_quality_rules(
        with_quality_metrics(nested_df).drop("text"), thresholds, host="address"
    )
    return evaluated_df.filter("kept").select("document.*")


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``. All are 0 for null or empty text.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words covered by repeated trigrams).
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, non_blank_lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(non_blank_lines),
            "n_dup_lines": size(non_blank_lines)
            - size(array_distinct(non_blank_lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    return with_fields(
        docs,
        let(
            find_matches(text, WORD_PATTERN),
            lambda w: let(lines, lambda x: build_metrics(w, x)),
        ),
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add document and host check results to the output of ``with_quality_metrics``.

    The input is materialized once with all its columns. Adds ``failed_rules`` (rule names),
    ``base_failed`` (too short or repetitive), ``domain``, ``host_rate``, ``host_rejected`` and
    ``kept`` (no rule failed and the host is not rejected). ``host`` names a column of URLs or host
    names. Rows without a host are evaluated on their text alone. Duplicate rows count separately.
    """
    conditions = _failure_conditions(thresholds)
    failed_rules = array(*(when(failed, name) for name, failed in conditions.items()))
    checked_df = store(
        metrics_df.drop("host_rate", "host_rejected").withColumns(
            {
                "failed_rules": array_compact(failed_rules),
                "base_failed": conditions["too_short"] | conditions["repetitive"],
                "domain": extract_domain(col(host)),
            }
        ),
        compression="zstd",
    )
    hosts_df = evaluate_hosts(checked_df, thresholds).select(
        "domain", "host_rate", "host_rejected"
    )
    is_rejected = coalesce("host_rejected", lit(False))
    return lookup(checked_df, store(hosts_df), ["domain"]).withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (size("failed_rules") == 0) & ~is_rejected,
        }
    )


def evaluate_hosts(
    checked_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, smoothed ``host_rate`` and ``host_rejected`` per ``domain``.

    A host is rejected if both its observed failure rate and its smoothed rate minus
    ``host_margin`` standard deviations exceed ``max_host_rate``.
    """
    hosts_df = store(
        checked_df.filter(col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_prior(hosts_df)
    weight = col("n_docs") + alpha + beta
    rate = (col("n_failed") + alpha) / weight
    stddev = sqrt(rate * (1 - rate) / (weight + 1))
    lower_bound = least(
        rate - thresholds.host_margin * stddev, col("n_failed") / col("n_docs")
    )
    return hosts_df.withColumns(
        {"host_rate": rate, "host_rejected": lower_bound > thresholds.max_host_rate}
    )


def fit_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Hosts are weighted equally so that a large host cannot dominate the prior. The expected sampling
    variance is subtracted from the variance of the observed rates.
    """
    rate = col("n_failed") / col("n_docs")
    moments_df = hosts_df.agg(avg(rate), var_pop(rate), avg(1 / col("n_docs")))
    mean, variance, noise = moments_df.first()
    if mean is None:
        return 1.0, 1.0
    overdispersion = (
        variance / (mean * (1 - mean)) - noise if 0 < mean < 1 and noise < 1 else 0
    )
    weight = (
        (1 - noise) / overdispersion - 1 if overdispersion > 0 else MAX_PRIOR_WEIGHT
    )
    weight = min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def extract_domain(url: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without ``www.``; null if absent."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/:?#\s]*)"
    )
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def _failure_conditions(thresholds: QualityThresholds) -> dict[str, Column]:
    n_words, (min_length, max_length) = col("n_words"), thresholds.word_length
    return {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "symbols": 100 * col("n_symbols") > thresholds.max_symbol_percent * n_words,
        "dup_lines": 100 * col("n_dup_lines")
        > thresholds.max_dup_line_percent * col("n_lines"),
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams makes duplicates adjacent. Their start positions are then sorted so that
    words in overlapping n-grams are counted only once.
    """

    def build_ngram(start: Column) -> Column:
        content = concat_ws(" ", *(words[start + i] for i in range(NGRAM_SIZE)))
        return struct(content.alias("content"), start.alias("at"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_content, next_content = (
                get(ngrams, i + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == prev_content) | (
                ngram["content"] == next_content
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(NGRAM_SIZE))

        return total(transform(starts, count_new_words))

    ngrams = transform(sequence(lit(0), size(words) - NGRAM_SIZE), build_ngram)
    count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(size(words) > NGRAM_SIZE, count).otherwise(0)
