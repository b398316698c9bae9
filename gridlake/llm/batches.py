"""Helpers for operators that run in Python workers: size-bounded slices and ragged arrays."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from gridlake.config import MB

# Amount of text a task processes at a time. Memory usage is roughly 20x this size.
SLICE_BYTES = 4 * MB
# A task clears its cache of encoded words once the cache exceeds this size.
MAX_MEMO_BYTES = 48 * MB
MAX_TOKENIZER_BYTES = 64 * MB


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(file.read_bytes())


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices, each smaller than ``limit`` excluding its last row."""
    start_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    _, start_rows = np.unique(start_offsets // limit, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(sizes)])
    )


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.StringArray]:
    """Yield the texts in order as size-bounded slices, replacing nulls with empty strings."""
    for texts in batches:
        for row_slice in slice_by_size(pc.binary_length(texts)):
            yield texts[row_slice].cast(pa.string()).fill_null("")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in a ragged array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of lists delimited by ``offsets`` into a single list."""
    value_offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(value_offsets[offsets], lists.flatten())


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize a ragged array to a binary column, which Spark transfers as opaque bytes."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, content]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column that contains no nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offset_buffer, content = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


class CachedWordEncoder:
    """Encodes text word by word, caching the token ids because most words repeat.

    Args:
        encode_words: Function that maps an array of distinct words to their lists of token ids.
        split_mask: A 256x256 boolean mask of the byte pairs that form a word boundary.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        split_mask: np.ndarray,
    ):
        self._encode_words = encode_words
        self._cuts = split_mask.ravel()
        self._forget()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            self._forget()
        content, text_offsets = from_binary(texts, "u1")
        word_offsets = find_split_offsets(content, text_offsets, self._cuts)
        words = to_binary(content, word_offsets).view(pa.string()).dictionary_encode()

        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        if is_new.any():
            cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
            new_words = words.dictionary.filter(is_new)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        word_ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return concat_list_groups(word_ids, np.searchsorted(word_offsets, text_offsets))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def find_split_offsets(
    content: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> np.ndarray:
    """Return the sorted union of ``offsets`` and the byte boundaries marked by ``split_mask``."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = split_mask.ravel()[
        content[:-1].astype(np.uint16) << 8 | content[1:]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def build_safe_split_mask(tokens: Iterable[bytes]) -> np.ndarray:
    """Mark the byte pairs that occur in no token. Splitting there does not change the encoding."""
    split_mask = np.ones((256, 256), bool)
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        split_mask[pair] = False
    return split_mask
