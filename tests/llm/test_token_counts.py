import json
import string
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridlake.llm import batches, queries
from gridlake.llm.byte_pairs import BytePairEncoder
from gridlake.llm.token_counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    generate_prose,
    tokenizer_path,
)

TEXT_FRAGMENTS = [
    *"aab e's1.\n\t  éß中\u00a0\u2003\u0301-=",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "🏁",
]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_counts(texts):
    counts = map(len, reference_token_ids(queries.COUNTING_TOKENIZER, texts))
    return [(len((text or "").encode()), n, n > 1024) for text, n in zip(texts, counts)]


def collect_counts(df):
    rows = df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    return [row[1:] for row in sorted(rows)]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_bpe_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(batches, "MAX_MEMO_BYTES", 30_000)
    unicode_sample = [chr(c) for c in range(1, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            generate_random_text(seed, TEXT_FRAGMENTS, seed % 60)
            for seed in range(1500)
        ),
        generate_random_text(1, list(string.ascii_lowercase), 50_000),
        generate_random_text(2, list("acgt"), 20_000),
        "a".join(unicode_sample),
        " ".join(f"A{chr(c)}{chr(c)}" for c in range(0x600)),
    ]
    encoder = BytePairEncoder(Path(tokenizer_path(name)).read_bytes())
    chunks = (
        pa.array(texts)[start : start + 200] for start in range(0, len(texts), 200)
    )
    actual = [ids for chunk in chunks for ids in encoder.encode(chunk).to_pylist()]
    assert actual == reference_token_ids(name, texts)


def test_count_tokens_handles_edge_cases_long_texts_and_token_limit(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 1024, " a" * 1025, generate_prose(1, 100_000)]
    counts_df = count_tokens(
        make_documents_df(spark, texts), queries.COUNTING_TOKENIZER
    )
    assert collect_counts(counts_df) == expected_counts(texts)


def test_token_counts_query_matches_reference(spark, sample, sample_texts):
    assert collect_counts(queries.token_counts(spark, sample)) == expected_counts(
        sample_texts
    )


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    config = {"model": {"type": "WordPiece"}, "pre_tokenizer": None, "added_tokens": []}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(make_documents_df(spark, ["a"]), str(tmp_path / "other.json"))


def test_slices_cover_all_rows_in_order():
    sizes = pa.array([4, None, 5, 30, 0, 1, 9, 9])
    bounds = [
        (row_slice.start, row_slice.stop)
        for row_slice in batches.slice_by_size(sizes, 10)
    ]
    assert bounds == [(0, 4), (4, 6), (6, 8)]
