import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridlake.llm import bin_slack, queries
from gridlake.llm.packing import assemble_sequences, chunk_documents, pack
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    tokenizer_path,
)


def reference_token_bytes(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    )
    return [np.array(ids, "<u4").tobytes() for ids in encoded]


def chunk_and_pack(docs_df, capacity):
    return pack(
        chunk_documents(docs_df, queries.PACKING_TOKENIZER, 2, capacity), capacity
    )


def get_contiguous_lengths(rows, id_column, offset_column):
    """Return each document's or sequence's length, asserting its chunks are contiguous from 0."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row[offset_column]):
        assert row[offset_column] == lengths[row[id_column]] and row.length > 0
        lengths[row[id_column]] += row.length
    return [lengths[id_] for id_ in range(len(lengths))]


def test_closest_subset_sum_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        histogram = {rng.randint(1, 40): rng.randint(0, 6) for _ in range(4)}
        capacity = rng.randint(0, 90)
        candidates = product(
            *(range(0, n * count + 1, n) for n, count in histogram.items())
        )
        subset = bin_slack.closest_subset_sum(iter(histogram.items()), capacity)
        assert subset <= Counter(histogram)
        assert sum(subset.elements()) == max(
            s for s in map(sum, candidates) if s <= capacity
        )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**13 // (length + 300) ** 2 for length in range(1, 4097)}
    slots = bin_slack.plan_slots(histogram, 4096, 40)
    assert len(slots) < 10 * 4096
    assert sum(s.count for s in slots) == sum(histogram.values())
    assert sum(s.count for s in slots if s.stride != 4096) < 4096


def test_query_packs_every_sample_token_exactly_once(spark, sample, sample_texts):
    rows = queries.packed_pieces(spark, sample).collect()
    expected = reference_token_bytes(sample_texts)
    assert get_contiguous_lengths(rows, "doc_id", "start") == [
        len(ids) // 4 for ids in expected
    ]
    for row in rows:
        token_bytes = expected[row.doc_id]
        assert row.ids_crc32 == zlib.crc32(
            token_bytes[4 * row.start :][: 4 * row.length]
        )
        assert row.doc_tokens == len(token_bytes) // 4
    lengths = get_contiguous_lengths(rows, "sequence_id", "offset")
    assert max(lengths) == 4096 and len(lengths) == -(-sum(lengths) // 4096)
    assert sum(row.start % 4096 > 0 for row in rows) <= 2


def test_sequences_preserve_tokens_of_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 5000),
        *(generate_prose(seed, seed % 30) for seed in range(80)),
    ]
    chunks_df = chunk_and_pack(make_documents_df(spark, texts), 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 7, 100).collect()
    }
    restored = [b""] * len(texts)
    for row in sorted(chunks_df.collect()):
        assert row.offset in sequences[row.sequence_id].offsets
        restored[row.doc_id] += sequences[row.sequence_id].ids[4 * row.offset :][
            : 4 * row.length
        ]
    assert restored == reference_token_bytes(texts)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == b"\x07\0\0\0" * padding


def test_splits_chunks_that_pack_poorly(spark):
    texts = [f"{'a ' * 31}{'bcd'[n % 3]}" for n in range(200)]
    rows = chunk_and_pack(make_documents_df(spark, texts), 64).collect()
    expected = reference_token_bytes(texts)
    assert get_contiguous_lengths(rows, "sequence_id", "offset") == [64] * 103 + [8]
    assert get_contiguous_lengths(rows, "doc_id", "start") == [33] * 200
    assert all(r.ids == expected[r.doc_id][4 * r.start :][: 4 * r.length] for r in rows)


def test_packs_duplicate_rows_and_null_ids_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, ["a b c"] * 6 + [None, "d"], ids=[1, 1, 1, None, None, 2, 3, 3]
    )
    coalesced_rows, repartitioned_rows = (
        chunk_and_pack(df, 10).collect()
        for df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert Counter(coalesced_rows) == Counter(repartitioned_rows)
    assert sum(get_contiguous_lengths(coalesced_rows, "sequence_id", "offset")) == 27


def test_empty_input_returns_no_chunks(spark):
    assert chunk_and_pack(make_documents_df(spark, []), 64).collect() == []


def test_rejects_chunks_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="more than 8 ids"):
        pack(
            chunk_documents(
                make_documents_df(spark, ["a " * 20]), queries.PACKING_TOKENIZER, 2
            ),
            8,
        )
