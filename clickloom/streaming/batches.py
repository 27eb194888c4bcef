"""Publish each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.sources.compaction import limit_folder_count
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store


def publish_batches(
    stream_df: DataFrame,
    destination: str,
    job_name: str,
    process_batch: Callable[[Store, DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``process_batch``. The caller sets a trigger and starts it.

    The batch ID is committed atomically with the tables that ``process_batch`` changes. Spark may replay
    a batch after a restart, and the ID shows whether it was already committed. The stream's checkpoint
    is also stored in the destination, so it stays paired with those tables. Batches occasionally also
    compact the small folders left by earlier batches.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, destination)
        with temporary_tables(spark), store.transaction():
            # Stateful operators save their state as the batch is computed, so replayed batches are computed too.
            # Read it back in the caller's session, since the stream's session may have adaptive execution disabled.
            materialized_df = materialize(batch_df, spark)
            if batch_id > store.progress.get(job_name, -1):
                previous_folders = {name: store.folders(name) for name in store.names}
                process_batch(store, materialized_df)
                for name in store.names:
                    if store.folders(name) != previous_folders.get(name):
                        limit_folder_count(store, name)
                store.progress[job_name] = batch_id

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{destination}/_checkpoints/{job_name}")
