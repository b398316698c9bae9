from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gridlake.llm import quality, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_column,
    make_documents_df,
    generate_random_text,
    generate_prose,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(c in "#*$%&|<>" for c in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def collect_counts(df):
    return [row[1:] for row in sorted(df.select("doc_id", *COUNT_COLUMNS).collect())]


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y " * 50_000,
        generate_prose(1, 50_000),
        generate_prose(2, 50),
    ]
    texts += [
        generate_random_text(seed, ["a ", "b ", "é\n", "#", "\r\n", " \n"], seed)
        for seed in range(150)
    ]
    result_df = quality.apply_quality_rules(
        quality.with_quality_metrics(make_documents_df(spark, texts))
    )
    assert collect_counts(result_df) == list(map(plain_counts, texts))


def test_reports_failed_rules_by_name(spark):
    # Synthetic low-quality test data.
    texts = [
        generate_prose(1),
        generate_prose(2, 49),
        f"{generate_prose(3, 20)} ".replace("\n", " ") * 5,
        generate_prose(4).replace(" ", " | "),
        "".join(f"{generate_prose(seed, 9)}\nmenu\nback\nhome\n" for seed in range(12)),
        generate_prose(5, 900).replace(" ", "", 800).replace(",", " "),
    ]
    result_df = quality.apply_quality_rules(
        quality.with_quality_metrics(
            make_documents_df(spark, texts, sources=[None] * 6)
        )
    )
    rule_names = ["too_short", "repetitive", "symbols", "dup_lines", "word_length"]
    assert collect_column(result_df, "failed_rules") == [
        [],
        *([name] for name in rule_names),
    ]
    assert collect_column(result_df, "kept") == [True] + [False] * 5


def test_rejects_host_only_with_sufficient_evidence(spark):
    counts_by_host = {f"good{n}.example": (n % 3, 20) for n in range(12)}
    counts_by_host |= {"spam.example": (45, 5), "new.example": (2, 1), None: (30, 1)}
    pages = [
        (
            host and f"https://www.{host}/{n}",
            "short" if n < n_failed else generate_prose(n, 60),
        )
        for host, (n_failed, n_passed) in counts_by_host.items()
        for n in range(n_failed + n_passed)
    ]
    docs_df = make_documents_df(
        spark, [text for _, text in pages], sources=[url for url, _ in pages]
    )
    expected = [
        r
        for r in docs_df.collect()
        if r.text != "short" and "spam" not in str(r.source)
    ]
    assert sorted(quality.filter_documents(docs_df).collect()) == expected


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = np.append(rng.integers(1, 60, 5000), 10**7)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        pa.table({"n_docs": doc_counts, "n_failed": failure_counts})
    )
    assert quality.fit_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_extracts_domain_from_url(spark):
    cases = {
        "HTTPS://user:x@WWW.Example.org:8080/a?b#c": "example.org",
        "example.org/a@b": "example.org",
        " src7": "src7",
        "http://[::1]/": "[::1]",
        "": None,
        None: None,
    }
    df = make_documents_df(spark, list(cases)).withColumn(
        "domain", quality.extract_domain(col("text"))
    )
    assert collect_column(df, "domain") == list(cases.values())


def test_query_matches_sample_labels(spark, sample, sample_texts):
    verdicts_df = queries.quality_verdicts(spark, sample)
    assert collect_counts(verdicts_df) == list(map(plain_counts, sample_texts))
    labelled_rows = verdicts_df.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    ).collect()
    assert labelled_rows and all(
        r.kept == (r.quality == 1 and not r.base_failed) for r in labelled_rows
    )
