"""Per-document word shingle sets, ordered by ascending corpus frequency.

A corpus has about as many shingles as words, so shuffling one row per shingle would move several
times the corpus size. Shingles are shuffled as packed arrays instead, in three steps:

1. Each block of documents hash-partitions its distinct shingles and their counts into buckets. Even
   a shingle that occurs in every document is therefore sent only once per block.
2. Each bucket sums the counts and responds with a token for each shingle. Tokens sort by count.
3. Each block attaches the tokens to its documents.

A shingle unique to one set sorts first and cannot be in any intersection, so it is counted but gets
no token. Shingles are identified by at least 56 hash bits, and sets by 128.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64, zeroifnull

from gridlake.config import MB
from gridlake.llm.batches import (
    from_binary,
    lengths_to_offsets,
    slice_by_size,
    to_binary,
)

# Target bytes of corpus text per block and per bucket.
BLOCK_BYTES = 8 * MB
BUCKET_BYTES = 16 * MB
# Each document counts as at least this size so that its index within a block fits in 16 bits.
_MIN_DOCUMENT_BYTES = BLOCK_BYTES >> 16

# Token layout, from high to low bits: log-scaled count, bucket id, index within the bucket.
_BUCKET_BITS = 24
_NUMBER_BITS = 26
_STEPS_PER_DOUBLING = 128
MIN_BUCKETS, MAX_BUCKETS = 256, 1 << _BUCKET_BITS

# The bucket id encodes the high bits of a hash, so only this many low bytes are shuffled.
_TRUNCATED_HASH_BYTES = 6

_DOCUMENT_SCHEMA = "doc_id long, text_hash long, set_key binary, n_shingles long"
_ORDERED_SET_SCHEMA = f"{_DOCUMENT_SCHEMA}, tokens array<long>"
# One message per block also carries the block metadata needed in step 3.
_MESSAGE_SCHEMA = f"""
    block long, bucket long, shingles binary, counts binary,
    documents array<struct<{_DOCUMENT_SCHEMA}>>, owners binary
"""


def build_ordered_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``set_key``, ``n_shingles`` and ``tokens`` for each row.

    Equal sets have equal keys. ``tokens`` is sorted ascending. It is populated for at least one
    document per set that shares at least ``percent`` percent of its shingles with other sets, and
    is empty otherwise.
    """
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        coalesce("text", lit("")).alias("text"),
    )
    (total_bytes,) = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    buckets = min(max(total_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)
    return (
        # Sort so that a retried task produces identical blocks.
        texts_df.sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            partial(_emit_token_requests, words=words, buckets=buckets), _MESSAGE_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_resolve_token_requests, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            lambda responses: _attach_tokens(responses, percent), _ORDERED_SET_SCHEMA
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[split.offsets]
    encoded = split.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text to fill its trailing windows. A padded window is kept only when the text
    # is shorter than one shingle.
    padded = np.insert(hashes[encoded.indices], np.repeat(offsets[1:], words - 1), 0)
    windows = np.zeros(len(padded) - words + 1, np.uint64)
    for shift in range(words):
        windows = mix64(windows + padded[shift : shift + len(windows)])
    for doc_index, (start, end) in enumerate(pairwise(offsets.tolist())):
        n_windows = max(end - start - words + 1, min(end - start, 1))
        doc_shingles = np.sort(windows[start + doc_index * (words - 1) :][:n_windows])
        yield doc_shingles[_run_start_mask(doc_shingles)]


def _emit_token_requests(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        sizes = pc.max_element_wise(
            pc.binary_length(batch["text"]), _MIN_DOCUMENT_BYTES
        )
        for row_slice in slice_by_size(sizes, BLOCK_BYTES):
            yield _build_request_batch(
                batch[row_slice], next(block_ids), words, buckets
            )


def _build_request_batch(
    block: pa.RecordBatch, block_id: int, words: int, buckets: int
) -> pa.RecordBatch:
    set_keys, set_sizes, distinct_sets = [], [], {}
    for doc_index, doc_shingles in enumerate(_shingle_sets(block["text"], words)):
        set_keys.append(xxhash.xxh3_128_digest(doc_shingles))
        set_sizes.append(len(doc_shingles))
        distinct_sets.setdefault(
            set_keys[-1],
            (doc_shingles, np.full(len(doc_shingles), doc_index, np.uint16)),
        )
    hashes, doc_indices = map(np.concatenate, zip(*distinct_sets.values()))
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(_run_start_mask(hashes[order]))
    shingles = hashes[order[run_starts]]
    counts = np.diff(run_starts, append=len(order)).astype(np.uint32)

    # The block metadata message has no shingles, so it can be routed through any bucket.
    bucket_ids = ((shingles >> 32) * buckets >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(_run_start_mask(bucket_ids))
    offsets = np.concatenate([[0], bucket_starts, [len(bucket_ids)]])
    low_bytes = (
        shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TRUNCATED_HASH_BYTES]
    )
    documents = pa.StructArray.from_arrays(
        [block["doc_id"], block["text_hash"], pa.array(set_keys), pa.array(set_sizes)],
        ["doc_id", "text_hash", "set_key", "n_shingles"],
    )
    metadata_offsets = np.minimum(np.arange(len(offsets)), 1)
    return pa.record_batch(
        {
            "block": np.full(len(bucket_starts) + 1, block_id),
            "bucket": np.append(
                xxhash.xxh64_intdigest(b"", block_id) % buckets,
                bucket_ids[bucket_starts],
            ),
            "shingles": to_binary(low_bytes.ravel(), offsets * _TRUNCATED_HASH_BYTES),
            "counts": to_binary(counts, offsets),
            "documents": pa.ListArray.from_arrays(
                metadata_offsets * len(documents), documents
            ),
            "owners": to_binary(doc_indices[order], metadata_offsets * len(order)),
        }
    )


def _resolve_token_requests(questions: pa.Table) -> pa.Table:
    """Replace each shingle in a bucket's requests with its token, or 0 if it occurs only once."""
    low_bytes, _ = from_binary(questions["shingles"], "u1")
    counts, offsets = from_binary(questions["counts"], "u4")
    padded = np.pad(
        low_bytes.reshape(-1, _TRUNCATED_HASH_BYTES),
        ((0, 0), (0, 8 - _TRUNCATED_HASH_BYTES)),
    )
    _, inverse_indices = np.unique(padded.ravel().view("<u8"), return_inverse=True)
    totals = np.bincount(inverse_indices, weights=counts)

    log_counts = np.round(np.log2(totals) * _STEPS_PER_DOUBLING).astype(np.int64)
    bucket = questions["bucket"][0].as_py()
    tokens = (log_counts << _BUCKET_BITS | bucket) << _NUMBER_BITS | np.cumsum(
        totals > 1
    )
    packed_tokens = to_binary(np.where(totals > 1, tokens, 0)[inverse_indices], offsets)
    return questions.drop_columns("shingles").append_column("shingles", packed_tokens)


def _attach_tokens(responses: pa.Table, percent: int) -> pa.Table:
    responses = responses.sort_by("bucket")
    documents = pa.Table.from_struct_array(pc.list_flatten(responses["documents"]))
    tokens, counts, doc_indices = (
        from_binary(responses[name], dtype)[0]
        for name, dtype in (("shingles", "i8"), ("counts", "u4"), ("owners", "u2"))
    )
    tokens = np.repeat(tokens, counts)
    shared_counts = np.bincount(doc_indices[tokens != 0], minlength=len(documents))
    is_candidate = 100 * shared_counts >= percent * documents["n_shingles"].to_numpy()

    keep_mask = (tokens != 0) & is_candidate[doc_indices]
    tokens = tokens[keep_mask]
    doc_indices = doc_indices[keep_mask]
    sorted_tokens = tokens[np.lexsort((tokens, doc_indices))]
    token_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(shared_counts * is_candidate), sorted_tokens
    )
    return documents.append_column("tokens", token_lists)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
