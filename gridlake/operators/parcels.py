"""Group rows by key with a packed shuffle, which exchanges compressed Parquet payloads.

Spark's row-based shuffle uses at least eight bytes per field and only light compression. Here each
task encodes its rows for a target partition as a Parquet payload (parcel), which is far smaller.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import ArrayType

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its buffered rows into payloads once they reach this size.
BLOCK_BYTES = 64 * 2**20
# With more target partitions, payloads hold too few rows to amortize the Parquet metadata.
MAX_TASKS = 4_000
KEYS_PER_BATCH = 10_000

# Types with the same equality semantics in Arrow and Spark.
_KEY_TYPES = {"tinyint", "smallint", "int", "bigint", "boolean", "date", "string"}
ROWS, _TASK = "_rows", "_task"


def supports_packed_shuffle(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> bool:
    """Return whether ``collect_rows_by_key`` supports these key types and this partition count."""
    return num_partitions <= MAX_TASKS and all(
        dtype in _KEY_TYPES for _, dtype in rows.select(*key).dtypes
    )


def collect_rows_by_key(
    rows: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    partition_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Return one row per key, with ``value_cols`` collected into ``ROWS``, an array of structs.

    The output is partitioned as by ``repartition(num_partitions, *partition_cols)``, but Spark's
    planner is unaware of this. Rows with the same key must have equal ``partition_cols``, and each
    partition must fit in a task's memory.
    """
    partition_id = pmod(F.hash(*partition_cols), lit(num_partitions)).alias(_TASK)
    packed_df = rows.select(partition_id, *key, *value_cols).mapInArrow(
        _pack_batches, f"{_TASK} int, parcel binary"
    )
    schema = rows.select(*key).schema.add(
        ROWS, ArrayType(rows.select(*value_cols).schema)
    )
    return packed_df.repartitionById(num_partitions, _TASK).mapInArrow(
        partial(_unpack_batches, key=[*key]), schema
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= BLOCK_BYTES:
            block = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffer_bytes = 0
            yield block
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _coalesce_batches(batches):
        rows, partition_ids = block.drop_columns(_TASK), block[_TASK].to_numpy()
        order = np.argsort(partition_ids, kind="stable")
        unique_ids, offsets = np.unique(partition_ids[order], return_index=True)
        payloads = [
            _serialize_parquet(rows.take(indices))
            for indices in np.split(order, offsets[1:])
        ]
        yield pa.record_batch(
            {_TASK: unique_ids, "parcel": pa.array(payloads, pa.binary())}
        )


def _serialize_parquet(rows: pa.Table) -> bytes:
    """Serialize to Parquet, dictionary-encoding only the low-cardinality columns that benefit."""
    flat_cols = (
        field.name for field in rows.schema if not pa.types.is_nested(field.type)
    )
    dict_cols = [
        name for name in flat_cols if 4 * len(rows[name].unique()) <= len(rows)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows, sink, compression="zstd", use_dictionary=dict_cols, write_statistics=False
    )
    return sink.getvalue().to_pybytes()


def _deserialize_parquet(parcel: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    payloads = [payload for batch in batches for payload in batch["parcel"]]
    if not payloads:
        return
    rows = pa.concat_tables(map(_deserialize_parquet, payloads)).combine_chunks()
    values = rows.drop_columns(key).to_struct_array()
    indexed_keys = rows.select(key).append_column(
        "_row", pa.array(np.arange(len(rows)))
    )
    groups = indexed_keys.group_by(key, use_threads=False).aggregate([("_row", "list")])
    # Presorting the keys speeds up the sort before a bucketed write.
    for batch in groups.sort_by([(name, "ascending") for name in key]).to_batches(
        KEYS_PER_BATCH
    ):
        indices = batch["_row_list"]
        offsets = indices.offsets.to_numpy()
        batch_values = values.take(indices.flatten()).combine_chunks()
        grouped_values = pa.ListArray.from_arrays(offsets - offsets[0], batch_values)
        yield batch.select(key).append_column(ROWS, grouped_values)
