"""SentencePiece encoding with a prefix-sharing Viterbi search, and decoding as Spark expressions.

The best segmentation of a word's prefix does not depend on the characters that follow. Each task
therefore sorts its distinct words, which is equivalent to a depth-first traversal of their trie,
and computes only one forward score per trie node.

A unigram model allows any piece to follow any other. A BPE model allows only pairs that its merges
would leave unchanged. Exactly one path then remains, and it matches the result of running BPE on
the whole word (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    lit,
    make_valid_utf8,
    replace,
    split,
    struct,
    substr,
    transform,
    unhex,
)
from sentencepiece import SentencePieceProcessor

from gridlake.llm.arrays import let
from gridlake.llm.batches import (
    CachedWordEncoder,
    broadcast_tokenizer,
    build_safe_split_mask,
    lengths_to_offsets,
    iter_text_slices,
)
from gridlake.llm.frames import valid_utf8_text, with_fields

# SentencePiece's space marker, and its placeholder text and score penalty for unknown pieces.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

MAX_CACHED_PAIRS = 250_000


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode the full ``text`` into an ``ids`` column, matching the ``sentencepiece`` library.

    No BOS or EOS id is added, and a null or empty text has no ids. No shuffle is required.

    Args:
        model: Path, or file name in ``TOKENIZER_DIR``, of a BPE or unigram model without
            user-defined symbols.
    """
    model_broadcast = broadcast_tokenizer(docs.sparkSession, model)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Lattice(model_broadcast.value).encode, iter_text_slices(batches))

    return with_fields(docs, struct(encode_udf(valid_utf8_text()).alias("ids")))


def decode(df: DataFrame, model: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, which is null if ``ids`` is null.

    Control ids, nulls and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    With byte fallback and no normalization, every text round-trips, except that a literal space
    marker (U+2581) decodes to a space.
    """
    model_broadcast = broadcast_tokenizer(df.sparkSession, model)
    processor = SentencePieceProcessor(model_proto=model_broadcast.value)
    hex_by_id = split(
        lit(",".join(_piece_to_hex(processor, i) for i in range(len(processor)))), ","
    )
    joined_hex = array_join(transform("ids", lambda i: get(hex_by_id, i)), "")
    adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)

    def hex_to_text(hex_string: Column) -> Column:
        prefix_length = (hex_string.startswith(" ") & adds_dummy_prefix).cast("int")
        raw_bytes = unhex(
            replace(substr(hex_string, prefix_length + 1), lit(" "), lit("20"))
        )
        return make_valid_utf8(raw_bytes.cast("string"))

    return df.withColumn("decoded", let(joined_hex, hex_to_text))


class Lattice:
    """Viterbi search for the best segmentation under a SentencePiece model's vocabulary."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        self._ids = {processor.id_to_piece(i): (i,) for i in normal_ids}
        self._scores = dict(zip(self._ids, map(processor.get_score, normal_ids)))
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._endings = {piece[i:] for piece in self._ids for i in range(len(piece))}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._may_follow = (
            lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)
            if _is_bpe(processor)
            else lambda _left, _right: True
        )
        split_mask = build_safe_split_mask(piece.encode() for piece in self._ids)
        split_mask[:, 0x80:0xC0] = False
        self._memo = CachedWordEncoder(self._encode_words, split_mask)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        normalized = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.string()
        )
        return _collapse_unknown_runs(
            self._memo.encode(normalized), self._library.unk_id()
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        order = pc.sort_indices(words)
        ids, offsets = [], [0]
        # One (score, last piece) entry per trie node from the root to the current node.
        path, prev_word = [(0.0, "")], ""
        for word in words.take(order).to_pylist():
            depth = len(prev_word)
            for i, (char, prev_char) in enumerate(zip(word, prev_word)):
                if char != prev_char:
                    depth = i
                    break
            del path[depth + 1 :]
            while len(path) <= len(word):
                path.append(self._best_step(word, path))
            ids += self._backtrack(path)
            offsets.append(len(ids))
            prev_word = word
        sorted_encodings = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        return sorted_encodings.take(pc.sort_indices(order))

    def _best_step(self, word: str, path: list[tuple[float, str]]) -> tuple[float, str]:
        """Return the best (score, piece) for the next character. Ties go to the longest piece."""
        end, best = len(path), (-math.inf, "")
        start, piece = end - 1, word[end - 1]
        score = self._scores.get(piece, self._unknown_score)
        while True:
            if score is not None:
                forward_score, prev_piece = path[start]
                if forward_score + score >= best[0] and self._may_follow(
                    prev_piece, piece
                ):
                    best = (forward_score + score, piece)
            start -= 1
            if start < 0 or (piece := word[start:end]) not in self._endings:
                return best
            score = self._scores.get(piece)

    def _backtrack(self, path: list[tuple[float, str]]) -> list[int]:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            ids += self._ids.get(piece) or [
                self._byte_ids[byte] for byte in piece.encode()[::-1]
            ]
            end -= len(piece)
        return ids[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE merges on ``left + right``, best score first, yield the same pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Check whether the model is BPE.

    SentencePiece does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _collapse_unknown_runs(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids into one, as SentencePiece does without byte fallback."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
    )


def _piece_to_hex(processor: SentencePieceProcessor, piece_id: int) -> str:
    """Hex-encode a piece's bytes, replacing each space marker with a literal space."""
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return piece.removeprefix("<0x").removesuffix(">")
    if processor.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode().hex()
    if processor.is_control(piece_id):
        return ""
    return " ".join(part.encode().hex() for part in piece.split(SPACE_MARK))
