"""Run resumable streaming queries, checkpointing offsets and state in the output directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellpulse.sources.store import Store


def run(writer: DataStreamWriter, output_dir: str, every_s: int | None = None) -> None:
    """Process all available data and return, or keep triggering every ``every_s`` seconds."""
    trigger = (
        {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/_checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_into_store(
    stream_df: DataFrame,
    output_dir: str,
    merge_fn: Callable[[Store, DataFrame, int], object],
    every_s: int | None = None,
) -> Store:
    """Run a stream, calling ``merge_fn`` with the store, each micro-batch and its batch id.

    Spark replays interrupted micro-batches, so ``merge_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(Store(batch_df.sparkSession, output_dir), batch_df, batch_id)

    run(stream_df.writeStream.foreachBatch(process_batch), output_dir, every_s)
    return Store(stream_df.sparkSession, output_dir)
