import string
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql.functions import lit

from gridlake.llm import jaccard, queries, queries_sql
from gridlake.llm.jaccard import JaccardJoin, find_components, deduplicate
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    apply_random_edits,
    generate_random_text,
    generate_prose,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, percent):
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    }


def label_components(node_count, edges):
    labels = list(range(node_count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_mixed_corpus():
    """Build a corpus of edge cases, exact duplicates and near-duplicates.

    It includes clusters on both sides of any threshold, a chain of overlapping texts and a shared
    passage.
    """
    chain_words = generate_prose(50, 400).split()
    long_text = generate_prose(51, 20_000)
    return [
        *EDGE_CASE_TEXTS * 2,
        "TWO   Words",
        "ÉCOLE",
        "école",
        *(apply_random_edits(generate_prose(n % 4, 90), n, n % 5) for n in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)),
        *(
            f"{generate_prose(60, 70)} {generate_prose(seed, seed % 25)}"
            for seed in range(100, 150)
        ),
        *(
            generate_random_text(seed, ["a ", "b ", "c "], 10 + seed)
            for seed in range(60)
        ),
        long_text,
        apply_random_edits(long_text, 1, 100),
    ]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_join_matches_all_pairs_comparison(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "ENTRIES_PER_TILE", 7)
    texts = make_mixed_corpus()
    shingle_sets = [shingles(text, words) for text in texts]
    similar_pairs = find_similar_pairs(shingle_sets, percent)
    docs_df = make_documents_df(spark, texts).repartition(4)
    join = JaccardJoin(docs_df, words, percent)

    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            label_components(len(shingle_sets), similar_pairs),
        )
    )
    assert sorted(find_components(docs_df, words, percent).collect()) == expected

    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted(join.copies().collect()) == list(enumerate(canonical_ids))
    canonical_pairs = [
        (a, b, s)
        for (a, b), s in similar_pairs.items()
        if canonical_ids[a] == a and canonical_ids[b] == b
    ]
    assert sorted(join.pairs().collect()) == canonical_pairs

    degrees = Counter(doc_id for pair in similar_pairs for doc_id in pair)
    assert sorted(join.link_counts().collect()) == [
        (n, degrees[n]) for n in range(len(shingle_sets))
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(part)
        for part in (words[:12], words[:11], words[100:111], words[100:110])
    ]
    components = find_components(make_documents_df(spark, texts), 3, 90).collect()
    assert sorted(components) == [(0, 10, 0), (1, 9, 0), (2, 9, 2), (3, 8, 3)]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    original = generate_prose(1, 200)
    texts = [apply_random_edits(original, seed, 1) for seed in range(1500)] + [
        original
    ] * 1500
    verified_pairs = []
    original_verify = JaccardJoin._verify

    def record_and_verify(join, pairs):
        verified_pairs.extend(pairs.collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", record_and_verify)
    components = find_components(make_documents_df(spark, texts)).collect()
    assert [row.component_id for row in components] == [0] * 3000
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * 1500


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, apply_random_edits(text_a, 1, 1)),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (1, None), (1, None), (2, None), (3, " ")]
    docs_df = make_documents_df(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("identity", "row", "group", "a.b")}
    )
    deduplicated_df = deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (1, None),
        (2, None),
        (3, " "),
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    components = find_components(make_documents_df(spark, texts)).collect()
    assert sorted(components) == [(n, 0, n) for n in range(len(texts))]
    counts = JaccardJoin(make_documents_df(spark, texts)).link_counts().collect()
    assert sorted(counts) == [(n, 0) for n in range(len(texts))]


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(queries_sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert sorted(queries.near_duplicate_components(spark, sample).collect()) == sorted(
        expected
    )
