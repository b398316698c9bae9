import struct
from collections import Counter
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from gridlake.llm.fingerprints import (
    signature_to_hex,
    with_signature,
    signature_similarity,
    signature,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def chained_hash(*parts: bytes) -> int:
    """Compute Spark's ``xxhash64``, dropping the low bits reserved for a k-mer's position."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return struct.unpack("q", struct.pack("Q", seed))[0] >> 31


def select_min_hash_tuples(text):
    """Yield each permutation's two smallest (bigram, occurrence) hashes, in text order."""
    words = text.encode().split()
    occurrences = Counter()
    kmers = []
    for bigram in zip(words, words[1:]):
        parts = struct.pack("<q", chained_hash(*bigram)), struct.pack(
            "<i", occurrences[bigram]
        )
        kmers.append((len(kmers), chained_hash(*parts)))
        occurrences[bigram] += 1
    for origin in range(-(2**32), 2**32, 2**27):
        min_kmers = sorted(kmers, key=lambda kmer: (kmer[1] - origin) % 2**33)[:2]
        yield [kmer_hash for _, kmer_hash in sorted(min_kmers)]


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [
        r[0]
        for r in df.select(
            signature_similarity(signature(df.a), signature(df.b))
        ).collect()
    ]


def test_signatures_match_brute_force_reference(spark):
    texts = [
        generate_prose(1),
        generate_prose(2, 5),
        "a b " * 40 + generate_prose(3, 30) + " a b c" * 9,
        generate_prose(4, 3000),
    ]
    tuples = [(list(select_min_hash_tuples(text)),) for text in texts]
    tuples_df = spark.createDataFrame(tuples, "t array<array<long>>")
    expected = [
        row[0]
        for row in tuples_df.select(transform("t", lambda t: F.hash(t))).collect()
    ]
    assert (
        collect_column(with_signature(make_documents_df(spark, texts)), "signature")
        == expected
    )


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_prose(seed, 400) for seed in range(8)]
    edit_counts = (0, 4, 20, 60, 200)
    similarities = compute_similarities(
        spark,
        [(t, apply_random_edits(t, 1, edits)) for edits in edit_counts for t in texts],
    )
    means = [mean(similarities[i : i + 8]) for i in range(0, len(similarities), 8)]
    assert (
        means == sorted(set(means), reverse=True) and means[0] == 1 and means[1] > 0.85
    )
    assert max(compute_similarities(spark, list(zip(texts, texts[1:])))) == 0


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    passages = [generate_prose(seed, 100) for seed in range(12)]
    reordered_pair = (" ".join(passages), " ".join(reversed(passages)))
    repeated_pair = (passages[0], " ".join([passages[0]] * 4))
    assert max(compute_similarities(spark, [reordered_pair, repeated_pair])) < 0.3


def test_signature_does_not_truncate_long_text(spark):
    prefix = generate_prose(1, 50_000)
    (similarity,) = compute_similarities(
        spark, [(f"{prefix} {'la ' * 50_000}", f"{prefix} {generate_prose(2, 50_000)}")]
    )
    assert similarity == pytest.approx(1 / 9, abs=0.1)


def test_edge_case_texts_have_deterministic_fingerprints(spark):
    signatures_df = with_signature(make_documents_df(spark, EDGE_CASE_TEXTS * 2))
    fingerprints = collect_column(
        signatures_df.withColumn("hex", signature_to_hex(signatures_df.signature)),
        "hex",
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints} == {256}
    assert (
        len(set(fingerprints[:4])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 3
    )
