"""Monitors the lag between a race and the ingestion of its results.

Rerunning a batch replaces its bronze files, and a stream treats the new files as additional rows.
To avoid double counting, metrics are stored per file and deleted files are excluded from totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from gridlake.config import CONTROL
from gridlake.lake import Lake
from gridlake.schema import RESULTS, TableSpec
from gridlake.scratch import materialize
from gridlake.sources.tables import STORED_FILE_COLUMN
from gridlake.streaming.runner import CATCH_UP_CONFIG, MicroBatchConfig, start

LATE_AFTER_DAYS = 30

_LAG_COLUMNS = {
    "race_month": "date",
    "row_count": "bigint",
    "late_rows": "bigint",
    "max_lag_days": "int",
}
DELIVERY_LAG = TableSpec(
    CONTROL, "delivery_lag", _LAG_COLUMNS | {"mean_lag_days": "double"}
)
LAG_BY_FILE = TableSpec(
    CONTROL,
    "delivery_lag_by_file",
    _LAG_COLUMNS
    | {"lag_days": "bigint", STORED_FILE_COLUMN: "string", "batch_id": "string"},
    partition_by=("batch_id",),
)


def start_lag_monitor(
    lake: Lake, pace: MicroBatchConfig = CATCH_UP_CONFIG
) -> StreamingQuery:
    """Start a stream that maintains ``DELIVERY_LAG``: row counts and lag in days per race month.

    No watermark is used, because it would drop the late rows being counted. Emptying or withdrawing
    a batch writes no new file, so that is only detected the next time the stream starts.
    """
    bronze_table = lake[RESULTS.bronze]
    file_lag_table = lake[LAG_BY_FILE]

    def filter_to_existing_files(
        metrics_df: DataFrame, batch_filter: Column
    ) -> DataFrame:
        files_df = bronze_table.files().filter(batch_filter)
        return metrics_df.filter(batch_filter).join(
            files_df, ["batch_id", STORED_FILE_COLUMN], "semi"
        )

    def write_micro_batch(micro_batch_df: DataFrame, _micro_batch_id: int) -> None:
        new_metrics_df = materialize(_aggregate_lag_by_file(micro_batch_df))
        affected_batch_ids = [
            batch_id
            for (batch_id,) in new_metrics_df.select("batch_id").distinct().collect()
        ]
        all_metrics_df = file_lag_table.read().unionByName(new_metrics_df).distinct()
        file_lag_table.replace_partitions(
            filter_to_existing_files(
                all_metrics_df, col("batch_id").isin(affected_batch_ids)
            )
        )
        lake[DELIVERY_LAG].overwrite(_aggregate_lag_by_month(file_lag_table.read()))

    if file_lag_table.exists():
        file_lag_table.overwrite(
            materialize(filter_to_existing_files(file_lag_table.read(), lit(True)))
        )
        lake[DELIVERY_LAG].overwrite(_aggregate_lag_by_month(file_lag_table.read()))
    return start(
        lake,
        "delivery_lag",
        bronze_table.read_stream(**pace.source_options),
        write_micro_batch,
        pace,
    )


def _aggregate_lag_by_file(results: DataFrame) -> DataFrame:
    lag_days = datediff(col("ingestion_timestamp").cast("date"), "date")
    return results.groupBy(
        "batch_id", STORED_FILE_COLUMN, trunc("date", "month").alias("race_month")
    ).agg(
        count("*").alias("row_count"),
        count_if(lag_days > LATE_AFTER_DAYS).alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
        F.sum(lag_days).alias("lag_days"),
    )


def _aggregate_lag_by_month(file_lag_df: DataFrame) -> DataFrame:
    dated_df = file_lag_df.filter(col("race_month").isNotNull())
    return dated_df.groupBy("race_month").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_lag_days").alias("max_lag_days"),
        (F.sum("lag_days") / F.sum("row_count")).alias("mean_lag_days"),
    )
