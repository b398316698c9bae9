"""Starts streaming queries that checkpoint to the lake, so that they resume after a restart."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.config import CONTROL
from gridlake.lake import Lake


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings. They never affect the result.

    Attributes:
        files_per_piece: Maximum number of files read from each source per micro-batch.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the stream processes all
            available files and stops.
    """

    files_per_piece: int = 10_000
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        # By default Spark skips files last modified more than a week before the newest one.
        return {"maxFilesPerTrigger": str(self.files_per_piece), "maxFileAge": "36500d"}


CATCH_UP_CONFIG = MicroBatchConfig()


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    batch_config: MicroBatchConfig,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and ID.

    A micro-batch interrupted by a failure is replayed with the same ID, so ``write_batch``
    must be idempotent.
    """
    trigger = (
        {"processingTime": batch_config.interval}
        if batch_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(f"{lake.config.name}_{name}")
        .option("checkpointLocation", f"{lake.config.folder(CONTROL)}/streams/{name}")
        .outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
