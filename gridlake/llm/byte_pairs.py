"""Vectorized byte-level BPE that applies merges in rank order to ragged arrays of pre-tokens."""

import json
import re
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridlake.llm.batches import (
    CachedWordEncoder,
    find_split_offsets,
    build_safe_split_mask,
    from_binary,
    lengths_to_offsets,
    concat_list_groups,
)

# The only supported split pattern besides the ByteLevel pre-tokenizer's own. Drops whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that give the same result whether applied to the full text or word by word.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Latin, Greek and Cyrillic.
_COMMON_LETTERS = [c for c in map(chr, range(0x530)) if c.isalpha()]

# In the vocabulary, these bytes map to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rows: np.ndarray):
        pairs = rows[:, 0].astype(np.int64) << 32 | rows[:, 1]
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)
        self._joined = rows[:, 2].astype(np.int32)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each sequence until none remain. Sequences must be non-empty.

        On each iteration, every sequence merges all occurrences of its lowest-ranked pair, and
        finished sequences are removed from the working set. Returns a copy of ``symbols`` with each
        final token id at the position of its first byte and -1 elsewhere.
        """
        result, symbols = symbols.copy(), symbols.copy()
        positions, lengths = np.arange(len(symbols), dtype=np.int32), np.diff(offsets)
        ranks = np.full(len(symbols), _NO_RANK, np.int32)
        is_stale = np.ones(len(symbols), bool)
        while len(symbols):
            bounds = lengths_to_offsets(lengths)
            is_stale[bounds[1:] - 1], ranks[bounds[1:] - 1] = False, _NO_RANK
            stale = np.flatnonzero(is_stale)
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])

            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_RANK
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[left] = result[positions[left]] = self._joined[ranks[left]]
            result[positions[left + 1]], is_active[left + 1] = -1, False

            is_stale[:] = False
            is_stale[left] = is_stale[left - 1] = True
            lengths = np.add.reduceat(is_active, bounds[:-1], dtype=np.int32)[
                min_ranks != _NO_RANK
            ]
            active = np.flatnonzero(is_active)
            symbols, positions, ranks, is_stale = (
                a[active] for a in (symbols, positions, ranks, is_stale)
            )
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


class BytePairEncoder:
    """BPE encoder that produces the same ids as ``tokenizers`` for a given JSON definition.

    Special tokens are never added, but any that appear in the text are encoded as a single id.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        # Fast path: most words are all letters and form one pre-token, so need no library call.
        (probe,) = self._split(" A")
        self._keeps_space = probe.startswith(b" ")
        self._keeps_case = probe.endswith(b"A")
        normalized = self._fold(pa.array(_COMMON_LETTERS)).to_pylist()
        letters = "".join(
            c
            for c, norm in zip(_COMMON_LETTERS, normalized)
            if self._split(c) == [norm]
        )
        self._plain_word = f"^ ?[{letters}]+$"

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_CODEPOINT_TO_BYTE]), key=_token_to_bytes
        )
        self._byte_ids = np.array([vocab[c] for c in alphabet], np.int32)
        self._last_byte_ids = np.array([vocab[c + suffix] for c in alphabet], np.int32)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        rows = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self._merges = MergeTable(rows.reshape(-1, 3))
        self._cuts = build_safe_split_mask(
            _token_to_bytes(token.removesuffix(suffix)) for token in vocab
        )

        boundary_mask = _build_word_boundary_mask() & build_safe_split_mask(
            map(str.encode, self._specials)
        )
        self._memo = CachedWordEncoder(self._encode_words, boundary_mask)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._memo.encode(texts)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        split_words = [
            self._split(word) for word in words.filter(~is_plain).to_pylist()
        ]
        fallback_pre_tokens = pa.array(
            list(chain.from_iterable(split_words)), pa.binary()
        )
        pre_tokens = pa.concat_arrays(
            [fallback_pre_tokens, self._fold(words.filter(is_plain))]
        )
        counts = np.append(
            np.fromiter(map(len, split_words), int), np.ones(is_plain.sum(), int)
        )

        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._encode_pre_tokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        inverse_order = np.argsort(np.argsort(is_plain, stable=True))
        return concat_list_groups(ids, lengths_to_offsets(counts)).take(inverse_order)

    def _fold(self, words: pa.StringArray) -> pa.BinaryArray:
        words = words if self._keeps_space else pc.ascii_ltrim(words, " ")
        return (words if self._keeps_case else pc.utf8_lower(words)).cast(pa.binary())

    def _split(self, word: str) -> list[bytes]:
        pre_tokens = []
        normalizer = self._library.normalizer
        for part in self._special.split(word):
            if part in self._specials:
                pre_tokens.append(part.encode())
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                splits = self._library.pre_tokenizer.pre_tokenize_str(normalized)
                pre_tokens.extend(_token_to_bytes(pre_token) for pre_token, _ in splits)
        return pre_tokens

    def _encode_pre_tokens(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        content, offsets = from_binary(pre_tokens, "u1")
        symbols = self._byte_ids[content]
        last = offsets[1:] - 1
        symbols[last] = self._last_byte_ids[content[last]]
        # Long pre-tokens need many iterations, so split them at boundaries no merge can cross.
        merged = self._merges.apply(
            symbols, find_split_offsets(content, offsets, self._cuts)
        )
        for special, special_id in self._specials.items():
            if (index := pre_tokens.index(special.encode()).as_py()) >= 0:
                merged[offsets[index] : offsets[index + 1]] = -1
                merged[offsets[index]] = special_id
        is_token = merged >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], merged[is_token]
        )


def check_supported(tokenizer_json: bytes) -> None:
    """Raise ``ValueError`` if ``BytePairEncoder`` might produce different ids than the library."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    normalizer = config.get("normalizer") or {"normalizers": []}
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_plain = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_plain &= all(
        step in _WORD_LEVEL_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    )
    for token in config["added_tokens"]:
        is_plain &= token["content"][0] in punctuation and not any(
            map(token.get, unsupported_flags)
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] if is_plain:
            return
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            is_plain and pattern == _WORD_SPLIT_PATTERN
        ):
            return
    raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_word_boundary_mask() -> np.ndarray:
    """Mark pre-token boundaries: before a whitespace run, and between a letter and punctuation."""
    mask = np.zeros((256, 256), bool)
    whitespace_last_bytes = {
        c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()
    }
    mask[np.ix_(sorted(set(range(256)) - whitespace_last_bytes), list(b" \n"))] = True
    mask[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    return mask


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), from left to right."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
