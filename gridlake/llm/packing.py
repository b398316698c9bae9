"""Tokenize documents and pack them into training sequences with minimal padding.

Only a histogram of chunk lengths is collected to the driver. ``bin_slack`` uses it to plan which
lengths share a sequence, and each chunk is assigned a slot by its rank among chunks of the same
length. The result is independent of input partitioning and ordering.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from gridlake.llm import bin_slack
from gridlake.llm.batches import (
    broadcast_tokenizer,
    lengths_to_offsets,
    iter_text_slices,
    to_binary,
)
from gridlake.llm.byte_pairs import BytePairEncoder, check_supported
from gridlake.llm.frames import store, valid_utf8_text

MAX_SEQUENCE_LENGTH = 4096

# Token ids are stored as little-endian uint32, which a trainer can memory-map.
ID_TYPE = np.dtype("<u4")

# Chunks of each length are ranked in this many hash buckets to avoid skew on common lengths.
RANK_GROUPS = 1024


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize the full ``text``, append ``end_id`` and split into chunks of up to ``capacity`` ids.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. Null or empty text produces one chunk containing only ``end_id``.
    Duplicate rows and rows with a null id are processed normally. Other columns are ignored.

    Args:
        tokenizer: Path to a ``tokenizers`` library file, or its name in ``TOKENIZER_DIR``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    check_supported(tokenizer_broadcast.value)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(tokenizer_broadcast.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices([batch["text"]]):
                yield _build_chunk_batch(
                    doc_ids, encoder.encode(texts), end_id, capacity
                )
                doc_ids = doc_ids[len(texts) :]

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(chunk_batches, schema)


def pack(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    max_padding: float = 0.01,
    keep: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each chunk from ``chunk_documents`` a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled contiguously from offset 0. A chunk is split again only
    if no combination of whole chunks would fill its sequence to within ``max_padding``.

    Args:
        max_padding: Maximum fraction of padding in each sequence except the last.
        keep: Transform applied to the output ``ids``. Returning a checksum, for example, avoids
            shuffling the token ids themselves.
    """
    materialized = store(
        chunks.select("doc_id", "start", "length", "doc_tokens", "ids").withColumn(
            "draw", xxhash64("doc_id", "start", "ids")
        )
    )
    length_counts = materialized.groupBy(least("length", lit(capacity + 1))).count()
    histogram = dict(length_counts.collect())
    if capacity + 1 in histogram:
        raise ValueError(f"some pieces have more than {capacity} ids")
    slots = bin_slack.plan_slots(histogram, capacity, int(max_padding * capacity))

    may_split = col("length").isin([s.length for s in slots if s.stride != capacity])
    ids = col("ids")
    payload_columns = {"kept": when(~may_split, keep(ids)), "ids": when(may_split, ids)}
    positioned = _with_position(
        _with_rank(materialized.withColumns(payload_columns)), slots
    )

    length = col("length")
    position = col("position")
    head_length = least(length, capacity - position % capacity)
    spans = ((lit(0).cast("long"), head_length), (head_length, length - head_length))
    parts = array(
        *(struct(skip.alias("skip"), size.alias("size")) for skip, size in spans)
    )
    skip = col("skip")
    size = col("size")
    bytes_per_id = ID_TYPE.itemsize
    part_ids = substring(
        ids, (skip * bytes_per_id + 1).cast("int"), (size * bytes_per_id).cast("int")
    )
    return positioned.select(
        "*", inline(F.filter(parts, lambda part: part["size"] > 0))
    ).select(
        "doc_id",
        (col("start") + skip).alias("start"),
        size.alias("length"),
        coalesce("kept", keep(part_ids)).alias("ids"),
        "doc_tokens",
        expr(f"(position + skip) div {capacity}").alias("sequence_id"),
        ((position + skip) % capacity).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    n_tokens = col("n_tokens")
    size_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * ID_TYPE.itemsize
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, size_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(
        encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    )
    doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    chunk_counts = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    start = (
        np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
    ) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary(ids.astype(ID_TYPE), lengths_to_offsets(length)),
        }
    )


def _with_rank(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the hash bucket's offset plus the index within it."""
    bucketed = chunks.withColumn("group", pmod("draw", lit(RANK_GROUPS)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    bucket_sizes = bucketed.groupBy("length", "group").count()
    bucket_offsets = bucket_sizes.select(
        "length", "group", (running_count - col("count")).alias("earlier")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "group").orderBy("draw")
    )
    rank = col("earlier") + local_rank - 1
    return bucketed.join(bucket_offsets, ["length", "group"]).withColumn("rank", rank)


def _with_position(ranked: DataFrame, slots: list[bin_slack.SlotRange]) -> DataFrame:
    """Add each chunk's ``position`` by joining to the slot plan.

    The plan is safe to broadcast because its size is bounded by the sequence capacity alone.
    """
    column_names = [f"slots_{name}" for name in bin_slack.SlotRange._fields]
    columns = np.array(slots, np.int64).reshape(-1, len(column_names)).T
    slots_df = broadcast(
        ranked.sparkSession.createDataFrame(pa.table(list(columns), column_names))
    )
    slot_index = "(rank - slots_first_rank)"
    join_condition = (
        f"length = slots_length AND {slot_index} BETWEEN 0 AND slots_count - 1"
    )
    position = f"""
        slots_position + {slot_index} div slots_per_stride * slots_stride
                       + {slot_index} % slots_per_stride * length
    """
    return ranked.join(slots_df, expr(join_condition)).withColumn(
        "position", expr(position)
    )
