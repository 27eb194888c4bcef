"""Intermediate tables, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage and outlives any executor. Unlike a checkpoint it also has a true
size, so Spark broadcasts it only while it is small, and later steps read only the columns they use.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import Location

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)
_local_folder: str | None = None


def set_local_scratch_folder(folder: str) -> None:
    """Set the scratch folder for local-mode sessions with no checkpoint folder. Never used on a cluster."""
    global _local_folder
    _local_folder = folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_get_scratch_root(spark)}/clickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back in ``spark`` (default: their own session)."""
    return _write(_active_scope.get(), spark or rows.sparkSession, rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write tables materialized in this context to a temporary folder that is deleted on exit.

    Yields a function that materializes a result in the parent scope, so it remains available after exit.
    """
    materialize_in_parent_scope = partial(_write, _active_scope.get(), spark)
    folder = new_scratch_folder(spark, "temporary")
    token = _active_scope.set(folder)
    try:
        yield materialize_in_parent_scope
    finally:
        _active_scope.reset(token)
        Location(spark, folder).remove()


def _write(scope: str | None, spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = f"{scope}/{uuid.uuid4().hex}" if scope else new_scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.split("[")[0] == "local":
        root = _local_folder
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root.rstrip("/")
