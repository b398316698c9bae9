"""Ingests results files as they land, without waiting for the rest of their batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from gridlake.concurrency import run_concurrently
from gridlake.config import BRONZE
from gridlake.lake import Lake
from gridlake.plans.bronze import (
    QUARANTINE_COLUMNS,
    split_malformed,
    with_ingestion_time,
)
from gridlake.schema import RESULTS, TableSpec
from gridlake.scratch import cached
from gridlake.streaming.runner import CATCH_UP_CONFIG, MicroBatchConfig, start

# Each micro-batch overwrites its own partitions, so replaying it does not create duplicates.
_MICRO_BATCH_COLUMNS = {"piece": "bigint"}
_PARTITION_COLUMNS = ("batch_id", "piece")

STREAMED_RESULTS = TableSpec(
    BRONZE,
    "streamed_results",
    RESULTS.bronze.columns | _MICRO_BATCH_COLUMNS,
    partition_by=_PARTITION_COLUMNS,
)
STREAMED_QUARANTINE = TableSpec(
    BRONZE,
    "streamed_results_quarantine",
    QUARANTINE_COLUMNS | _MICRO_BATCH_COLUMNS,
    partition_by=_PARTITION_COLUMNS,
)


def start_results_ingest(
    lake: Lake, pace: MicroBatchConfig = CATCH_UP_CONFIG
) -> StreamingQuery:
    """Ingest each results file once, quarantining malformed records without failing the stream.

    Files must appear in their batch folder atomically, e.g. by rename, and not change afterwards.
    """

    def write_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(micro_batch_df) as cached_df:
            bronze_df = with_ingestion_time(cached_df).withColumn(
                "piece", lit(micro_batch_id)
            )
            valid_df, quarantined_df = split_malformed(bronze_df)
            run_concurrently(
                lake.spark,
                lambda: lake[STREAMED_RESULTS].replace_partitions(valid_df),
                lambda: lake[STREAMED_QUARANTINE].replace_partitions(quarantined_df),
            )

    stream_df = lake.landing.read_stream(RESULTS, **pace.source_options)
    return start(lake, "results_ingest", stream_df, write_micro_batch, pace)


def compute_file_totals(lake: Lake) -> DataFrame:
    """Return the loaded and quarantined row counts and total loaded points per streamed file."""
    loaded_df = (
        lake[STREAMED_RESULTS].read().select("batch_id", "source_file", "points")
    )
    quarantined_df = (
        lake[STREAMED_QUARANTINE].read().select("batch_id", "source_file", "reason")
    )
    combined_df = loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
    file_name = substring_index("source_file", "/", -1).alias("file_name")
    return combined_df.groupBy("batch_id", file_name).agg(
        count_if(col("reason").isNull()).alias("loaded_rows"),
        count("reason").alias("quarantined_rows"),
        F.sum("points").alias("total_points"),
    )
