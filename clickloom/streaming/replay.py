"""Replay a stored table through a streaming job, for backfills and testing."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.schema import Table
from clickloom.session import setting
from clickloom.sources.files import Location
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table

DEFAULT_BATCHES = 3
# A batch may come from only a few of the table's files; small row groups let Spark split it across all tasks.
_ROW_GROUP_BYTES = 4 << 20
# Called with the input stream and the destination path.
StreamingJob = Callable[[DataFrame, str], DataStreamWriter]

_query_start_lock = threading.Lock()


def read_stream(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the table's schema."""
    return spark.readStream.schema(table.schema).parquet(
        str(input_dir), recursiveFileLookup=True
    )


def replay(
    spark: SparkSession,
    name: str,
    data_dir: str,
    table: Table,
    order_col: str,
    job: StreamingJob,
    destination: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> Store:
    """Run ``job`` over ``table`` in batches of ascending ``order_col`` and return the output store.

    The query starts and stops once per batch, like a scheduled job. An interrupted replay resumes
    when rerun with the same ``name`` and destination. Batches are staged in the destination; if any
    have been deleted in the meantime, the replay fails rather than skipping rows.
    """
    store = Store(spark, destination)
    source_df = read_table(spark, data_dir, table)
    root = Location(spark, store.root)
    progress_key = f"replay of {name}"
    created_dir = None
    if progress_key not in store.progress:
        with store.transaction():
            created_dir = root / (reserved_path := store.reserve_folder("replay"))
            _write_batches(source_df, order_col, batches, str(created_dir / "waiting"))
            store.progress[progress_key] = {
                "folder": reserved_path,
                "files": created_dir.file_count(),
                "finished": False,
            }
    replay_state = store.progress[progress_key]
    if replay_state["finished"]:
        return store
    replay_dir = root / replay_state["folder"]
    if replay_dir.file_count() != replay_state["files"]:
        raise FileNotFoundError(
            f"batches are missing from {replay_dir}; replay into a new destination"
        )

    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    # Run once even if no staged batches remain, to finish processing the last batch that was moved.
    for batch_name in sorted(
        staging_dir.names(), key=lambda entry: (len(entry), entry)
    ) or [None]:
        if batch_name:
            (staging_dir / batch_name).move_to(input_dir / batch_name)
        _start_query(
            job(read_stream(spark, input_dir, table), store.root), source_df
        ).awaitTermination()

    store = Store(spark, store.root)
    with store.transaction():
        store.progress[progress_key]["finished"] = True
        store.release_folder(replay_state["folder"])
    if created_dir:
        created_dir.remove()
    return store


def _start_query(writer: DataStreamWriter, source_df: DataFrame) -> StreamingQuery:
    """Start an ``availableNow`` query, capping its state partitions based on the size of ``source_df``.

    Adaptive query execution cannot coalesce state partitions. No-data micro-batches are disabled,
    so expired state is evicted by the next run.
    """
    spark = source_df.sparkSession
    partitions_conf = "spark.sql.shuffle.partitions"
    max_partitions = 2 * max(source_df.rdd.getNumPartitions(), 1)
    with (
        _query_start_lock,
        setting(
            spark,
            partitions_conf,
            min(max_partitions, int(spark.conf.get(partitions_conf))),
        ),
        setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"),
    ):
        return writer.trigger(availableNow=True).start()


def _write_batches(
    df: DataFrame, order_col: str, batches: int, output_dir: str
) -> None:
    """Write ``df`` in batches, splitting at quantiles of ``order_col`` to avoid a shuffle.

    An empty table is written as a single empty file.
    """
    quantiles = F.percentile_approx(
        order_col, [(n + 1) / batches for n in range(batches)], 100 * batches
    )
    data_type = df.schema[order_col].dataType
    if upper_bounds := df.agg(quantiles.cast("array<string>")).first()[0]:
        above_bound_flags = (
            (F.col(order_col) > F.lit(bound).cast(data_type)).cast("int")
            for bound in upper_bounds[:-1]
        )
        writer = df.withColumn(
            "batch", sum(above_bound_flags, F.lit(0))
        ).write.partitionBy("batch")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(output_dir)
    else:
        df.write.parquet(output_dir)
