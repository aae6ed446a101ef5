"""Helpers for running a stream over all available input with exactly-once batch semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.session import default_settings
from daybook.sources.stored import StoredTable

FILES_PER_BATCH = 1000

# State that is never evicted outgrows the heap. RocksDB keeps it on disk and checkpoints deltas.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output: str, name: str
) -> None:
    """Process all input that has arrived since the checkpoint stored under ``output``.

    After an interruption, Spark replays the unfinished batch. Batch handlers must therefore be
    idempotent: rerunning a fully or partially applied batch must equal applying it once.
    """
    writer = writer.option("checkpointLocation", f"{output}/progress/{name}")
    with default_settings(spark, _STATE_STORE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def aggregate_with_new_flag(
    stream_df: DataFrame, grouping_sets: Sequence[Sequence[str]], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by grouping sets, setting ``is_new`` in the batch that first sees a group.

    This replaces ``dropDuplicates`` but merges duplicates before the shuffle. The flag is based on
    the batch timestamp, which Spark checkpoints and reuses when it replays a batch.
    The last grouping set must contain the columns of all the others.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        is_new.alias("is_new"), *agg_exprs
    )


def foreach_batch_idempotent(
    aggregated_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each batch's updated groups to ``process_batch``, skipping already committed batches.

    ``process_batch`` must commit to ``table`` with a ``batch_id`` note, which identifies replays.
    """

    def process_once(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Fully consume even a replayed batch, since that is what commits the streaming state.
            batch_df.persist().count()
            if table.notes().get("batch_id") != batch_id:
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_once)
