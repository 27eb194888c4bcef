"""Shuffle large numbers of small records by bucket, using only a few bytes per record.

Spark's per-row shuffle overhead far exceeds the size of a word or a hash. Each task therefore serializes
its records for a bucket into a compressed payload (the ``parcel`` column), and Spark groups the payloads.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from clickloom.llm.arrays import mark_run_starts, mix64, release_memory

PAYLOAD_SCHEMA = "bucket int, parcel binary"
TEXT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.large_binary())])

_PAYLOAD_ARROW_SCHEMA = pa.schema([("bucket", pa.int32()), ("parcel", pa.binary())])
_MIN_BUCKET_BYTES = 1 << 18
_BUFFER_BYTES = 1 << 24
_ZSTD_LEVEL = 5


@dataclass(frozen=True)
class Buckets:
    """Hash partitioner with ``count`` buckets, one per task.

    With a very large bucket count, a task would emit roughly one payload per record. Above ``fan_out``
    buckets, records are therefore routed through multiple shuffle stages, each narrowing the bucket range.
    """

    count: int
    fan_out: int = 4096

    @classmethod
    def for_bytes(
        cls, spark: SparkSession, total_bytes: int, bucket_bytes: int
    ) -> "Buckets":
        """Create enough buckets to hold ``total_bytes``, and to use the whole cluster if the data is large enough."""
        parallelism = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_bytes // _MIN_BUCKET_BYTES,
        )
        return cls(max(1, parallelism, math.ceil(total_bytes / bucket_bytes)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit key to a uniformly distributed bucket id."""
        return (mix64(keys) % np.uint64(self.count)).astype(np.int32)

    def by_document(self, records: pa.Table) -> pa.Table:
        """Append a ``bucket`` column to ``records`` by hashing ``doc_id``."""
        return records.append_column(
            "bucket", pa.array(self.of(records["doc_id"].to_numpy()))
        )

    def pack(self, records: pa.Table) -> pa.Table:
        """Serialize ``records`` into payloads by their ``bucket`` column. Must run inside a Spark task."""
        return self._pack(records, self._strides()[0])

    def grouped(self, payloads: DataFrame) -> GroupedData:
        """Shuffle payloads to their final partitions and group them by bucket."""
        for stride in self._strides()[1:]:
            repack = partial(self._pack_all, _deserialize_batches, stride)
            payloads = payloads.repartitionById(self.count, "bucket").mapInArrow(
                repack, PAYLOAD_SCHEMA
            )
        return payloads.repartitionById(self.count, "bucket").groupBy("bucket")

    def deal(
        self,
        df: DataFrame,
        to_records: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.Table]],
    ) -> GroupedData:
        """Apply ``to_records`` to ``df``, then serialize and group the records by their ``bucket`` column."""
        return self.grouped(
            df.mapInArrow(
                partial(self._pack_all, to_records, self._strides()[0]), PAYLOAD_SCHEMA
            )
        )

    def deal_texts(self, texts: DataFrame) -> GroupedData:
        return self.deal(
            texts,
            lambda batches: (
                self.by_document(pa.table(batch).cast(TEXT_SCHEMA)) for batch in batches
            ),
        )

    def _strides(self) -> list[int]:
        n_shuffles = max(1, math.ceil(math.log(self.count, self.fan_out)))
        base = math.ceil(self.count ** (1 / n_shuffles))
        return [base**power for power in reversed(range(n_shuffles))]

    def _pack_all(
        self, to_records: Callable, stride: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in _buffer_tables(to_records(batches)):
            yield from self._pack(table, stride).to_batches()
            release_memory()

    def _pack(self, records: pa.Table, stride: int) -> pa.Table:
        # The target partition depends only on the bucket and source partition, so task retries are deterministic.
        range_starts = records["bucket"].to_numpy() // stride * stride
        target_partitions = range_starts + TaskContext.get().partitionId() % np.minimum(
            stride, self.count - range_starts
        )
        order = np.argsort(
            target_partitions.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        records, target_partitions = records.take(order), target_partitions[order]
        run_starts = np.flatnonzero(mark_run_starts(target_partitions))
        payloads = [
            _serialize_payload(records.slice(*run))
            for run in zip(
                run_starts, np.diff(run_starts, append=len(target_partitions))
            )
        ]
        return pa.table(
            [target_partitions[run_starts], payloads], _PAYLOAD_ARROW_SCHEMA
        )


def deserialize_bucket(payloads: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize one bucket's payloads inside a Spark task. Record order is not guaranteed."""
    if not len(payloads):
        return schema.empty_table()
    records = pa.concat_tables(
        _deserialize_payload(payload, schema.names) for payload in payloads["parcel"]
    )
    records = records.cast(schema).combine_chunks()
    release_memory()
    return records


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _serialize_payload(records: pa.Table) -> bytes:
    encodings = {
        field.name: "DELTA_BINARY_PACKED"
        for field in records.schema
        if pa.types.is_integer(field.type)
    }
    encodings |= {
        field.name: "DELTA_BYTE_ARRAY"
        for field in records.schema
        if field.type == pa.large_binary()
    }
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        records,
        sink,
        compression="zstd",
        compression_level=_ZSTD_LEVEL,
        column_encoding=encodings,
        **write_options
    )
    return sink.getvalue().to_pybytes()


def _deserialize_payload(
    payload: pa.BinaryScalar, columns: list[str] | None = None
) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
        columns, use_threads=False
    )


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        _deserialize_payload(payload)
        for batch in batches
        for payload in batch["parcel"]
    )
