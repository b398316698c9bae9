from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gridlake.llm import queries
from gridlake.llm.sentence_pieces import Lattice, decode, encode
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    generate_prose,
    tokenizer_path,
)

TEXT_FRAGMENTS = [*"aaeht ns1.\n\t   é中▁𐍈-=", "the", "ing", "tion", "🏁"]


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_path(queries.PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(definition):
    return SentencePieceProcessor(model_proto=definition)


def test_bpe_token_ids_match_sentencepiece(definition, library):
    texts = [
        generate_random_text(seed, TEXT_FRAGMENTS, seed % 50) for seed in range(2000)
    ]
    texts += [" " * n + "x" for n in range(40)] + [
        generate_random_text(1, list("aeinrst"), 20_000)
    ]
    assert Lattice(definition).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_unigram_model_selects_highest_scoring_segmentation(definition):
    # Appending these four bytes sets the model type to unigram without changing pieces or scores.
    unigram_proto = definition + b"\x12\x02\x18\x01"
    processor = SentencePieceProcessor(model_proto=unigram_proto)
    scores = {
        processor.id_to_piece(i): processor.get_score(i) for i in range(len(processor))
    }

    def score_segmentations(text):
        prefix_lengths = (n for n in range(1, len(text) + 1) if text[:n] in scores)
        return (
            [
                scores[text[:n]] + s
                for n in prefix_lengths
                for s in score_segmentations(text[n:])
            ]
            if text
            else [0]
        )

    words = generate_prose(1, 2000).split()
    token_ids = Lattice(unigram_proto).encode(pa.array(words)).to_pylist()
    assert processor.decode(token_ids) == words
    for word, ids in zip(words, token_ids):
        assert sum(map(processor.get_score, ids)) == max(
            score_segmentations(f"▁{word}")
        )


def test_shared_prefix_is_scored_once(definition, monkeypatch):
    lattice, scored_prefixes = Lattice(definition), []
    original_best_step = lattice._best_step

    def spy_best_step(word, path):
        scored_prefixes.append(word[: len(path)])
        return original_best_step(word, path)

    monkeypatch.setattr(lattice, "_best_step", spy_best_step)
    lattice.encode(pa.array(["races track racer race races"]))
    assert len(scored_prefixes) == len(set(scored_prefixes)) == len("▁racers" + "track")


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    encoded_df = encode(make_documents_df(spark, texts), queries.PIECE_MODEL)
    rows = sorted(
        decode(encoded_df, queries.PIECE_MODEL)["doc_id", "ids", "decoded"].collect()
    )
    assert [row[1:] for row in rows] == [
        (library.encode(t or ""), t or "") for t in texts
    ]


def test_decode_handles_special_and_invalid_ids(spark, library):
    valid_ids = [
        [],
        [1, *library.encode("a b"), 2],
        [0],
        [library.piece_to_id("<0xE2>"), 300],
    ]
    invalid_ids = [None, [-1, None, 10**6]]
    df = spark.createDataFrame(
        [(ids,) for ids in valid_ids + invalid_ids], "ids array<int>"
    )
    decoded = [row.decoded for row in decode(df, queries.PIECE_MODEL).collect()]
    assert decoded == [*(library.decode(ids) for ids in valid_ids), None, ""]


def test_sentence_piece_ids_query_matches_reference(
    spark, sample, sample_texts, library
):
    expected = [
        (n, len(ids), ids, True) for n, ids in enumerate(library.encode(sample_texts))
    ]
    assert sorted(queries.sentence_piece_ids(spark, sample).collect()) == expected
