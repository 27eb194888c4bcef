"""Publish tables atomically, so readers never see a job's partial output.

Spark writes each result to a new folder. A small manifest, written last, then lists the folders
that make up each table::

    ad_events/write=v2-5f0c1e9a/event_date=2024-12-01/part-....parquet
    _manifests/0000000002.json

A job can therefore read a table while writing its next version, changes to several tables commit
together, and a failed job leaves only unreferenced folders. Files are never overwritten or deleted.
Only one job may write to a store at a time.

An *export* is for tools that cannot read manifests: ``<root>/<name>`` contains only its current rows.
Previous versions are kept under ``_work``, along with the working files of resumable jobs.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.operators.relational import first_per_key
from clickloom.session import TUNING_CONFIG, defaults
from clickloom.sources.files import Location
from clickloom.sources.scratch import new_scratch_folder

# JSON would otherwise truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {"json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}}
# Even a small date-partitioned table produces many files; keep enough tasks to write them in parallel.
_MANY_FILES_CONFIG = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
_WORK_DIR = "_work"


class Store:
    """A snapshot of the tables under ``root``, taken when opened, plus changes made through this instance.

    If ``root`` is omitted, the store uses a new folder under ``spark.checkpoint.dir``. ``progress`` is a
    dictionary in which jobs record completed work; it is committed together with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_folder(spark, "store")
        )
        self._manifests = Location(spark, f"{self.root}/_manifests")
        self._in_transaction = False
        self._state = {"version": 0, "tables": {}, "progress": {}, "work": []}
        if latest_manifest := self._manifests.last_match("*.json"):
            self._state |= json.loads(latest_manifest.read_text())

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def names(self) -> list[str]:
        return list(self._state["tables"])

    @property
    def progress(self) -> dict:
        return self._state["progress"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in this context on exit, or roll them back on failure.

        Within a transaction, multiple threads may write different tables or append to the same one.
        """
        if self._in_transaction:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            with defaults(self.spark, TUNING_CONFIG):
                yield
            if self._state != previous_state:
                self._publish()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False
        self._put_exports_in_place(
            [
                name
                for name, table in previous_state["tables"].items()
                if "draft" in table
            ]
        )

    def partition_column(self, name: str) -> str | None:
        return self._table(name)["partition_by"]

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return a table's data folders, oldest first, optionally filtered to ``partitions``."""
        table = self._table(name)
        if "draft" in table:
            return [self._waiting_export(name) or f"{self.root}/{name}"]
        partition_values = (
            None if partitions is None else {str(value) for value in partitions}
        )
        selected_folders = (
            folder
            for folder in table["folders"]
            if partition_values is None
            or parse_partition_value(folder) in partition_values
        )
        return [f"{self.root}/{name}/{folder}" for folder in selected_folders]

    def reserve_folder(self, prefix: str) -> str:
        """Reserve a new work folder until :meth:`release_folder` is called. Return its path relative to the root."""
        with self.transaction():
            self._state["work"].append(folder := _new_work_folder(prefix))
        return folder

    def release_folder(self, folder: str) -> None:
        with self.transaction():
            self._state["work"] = [
                reserved for reserved in self._state["work"] if reserved != folder
            ]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which a retention policy can delete once no job is running."""
        root = Location(self.spark, self.root)
        referenced_folders = {
            folder for name in self.names for folder in self.folders(name)
        }
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced_folders
        }
        work_folders = (f"{_WORK_DIR}/{name}" for name in (root / _WORK_DIR).names())
        candidates = [
            f"{self.root}/{folder}"
            for folder in work_folders
            if folder not in self._state["work"]
        ]
        for name in root.folder_names():
            for write_folder in (root / name).folder_names():
                path = f"{self.root}/{name}/{write_folder}"
                if path in referenced_parents:
                    candidates += (
                        f"{path}/{partition}"
                        for partition in (root / name / write_folder).folder_names()
                    )
                elif write_folder.startswith("write="):
                    candidates.append(path)
        return [folder for folder in candidates if folder not in referenced_folders]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partition values."""
        return self.read_folders(name, self.folders(name, partitions))

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return _cast_to_schema(
                self.spark.range(0).selectExpr(
                    *(f"NULL AS `{f.name}`" for f in schema)
                ),
                schema,
            ).limit(0)
        reader = self.spark.read.format(table["format"]).options(
            **_FORMAT_OPTIONS.get(table["format"], {})
        )
        base_path = folders[0] if "draft" in table else f"{self.root}/{name}"
        with defaults(self.spark, TUNING_CONFIG):
            rows = _cast_to_schema(
                reader.schema(schema).load(folders, basePath=base_path), schema
            )
        if "key" in table and len(folders) > 1:
            return first_per_key(
                rows, table["key"], F.desc_nulls_last(table["latest_by"])
            )
        return rows

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        table = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "format": "parquet",
            "folders": [],
        }
        with self.transaction():
            self._state["tables"].setdefault(name, table)

    def drop(self, name: str) -> None:
        with self.transaction():
            self._state["tables"].pop(name, None)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``rows`` without rewriting existing data, creating the table from their schema if needed.

        Rebalancing coalesces a small partition into one file and splits a large one across many tasks. It
        requires a shuffle, and can be skipped when each task has plenty of rows for every partition.
        """
        with self.transaction():
            self.create(name, rows.schema, partition_by)
            new_folders = self._write(name, rows, rebalance)
            self._table(name)["folders"].extend(new_folders)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], latest_by: str
    ) -> None:
        """Upsert ``rows``, which must be unique by ``key``. Reads keep the highest ``latest_by`` row per key."""
        with self.transaction():
            self.append(name, rows)
            self._table(name).update(key=list(key), latest_by=latest_by)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written table."""
        with self.transaction():
            self.drop(name)
            self.append(name, rows, partition_by)
        return self.read(name)

    def export(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Replace the contents of ``<root>/<name>`` with ``rows``. Read them only after the transaction commits."""
        staging_folder = _new_work_folder(name)
        with self.transaction():
            self._save(rows, f"{self.root}/{staging_folder}", partition_by, file_format)
            self.drop(name)
            self.create(name, rows.schema)
            self._table(name).update(format=file_format, draft=staging_folder)

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Iterable, rebalance: bool = True
    ) -> None:
        """Replace the given partitions with ``rows``. Partitions that receive no rows become empty."""
        self.replace_folders(name, rows, self.folders(name, partitions), rebalance)

    def replace_folders(
        self, name: str, rows: DataFrame, folders: Iterable[str], rebalance: bool = True
    ) -> None:
        with self.transaction():
            table = self._table(name)
            stale_folders = set(folders)
            table["folders"] = [
                folder
                for folder in table["folders"]
                if f"{self.root}/{name}/{folder}" not in stale_folders
            ]
            self.append(name, rows, rebalance=rebalance)

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(
                f"{self.root} has no table {name}; its tables are {self.names}"
            )
        return self._state["tables"][name]

    def _write(self, name: str, rows: DataFrame, rebalance: bool) -> list[str]:
        table = self._table(name)
        folder = f"write=v{self._state['version'] + 1}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{folder}"
        partition_by = table["partition_by"]
        self._save(
            _cast_to_schema(rows, StructType.fromJson(table["schema"])),
            path,
            partition_by,
            table["format"],
            rebalance,
        )
        return (
            [
                f"{folder}/{partition}"
                for partition in Location(self.spark, path).names()
            ]
            if partition_by
            else [folder]
        )

    def _save(
        self,
        rows: DataFrame,
        path: str,
        partition_by: str | None,
        file_format: str,
        rebalance: bool = True,
    ) -> None:
        if partition_by and rebalance:
            rows = rows.hint("rebalance", partition_by)
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        with defaults(self.spark, _MANY_FILES_CONFIG if partition_by else {}):
            writer.format(file_format).options(
                **_FORMAT_OPTIONS.get(file_format, {})
            ).save(path)

    def _waiting_export(self, name: str) -> str | None:
        """Return the staging path of an export that has not been moved to its final path yet, or None."""
        staging_folder = self._table(name).get("draft")
        return (
            f"{self.root}/{staging_folder}"
            if staging_folder
            and Location(self.spark, f"{self.root}/{staging_folder}").exists()
            else None
        )

    def _put_exports_in_place(self, previous_exports: list[str]) -> None:
        """Archive replaced and dropped exports, and move staged exports to their final paths."""
        staged_exports = {
            name: staging_path
            for name in self.names
            if (staging_path := self._waiting_export(name))
        }
        for name in [
            *staged_exports,
            *(name for name in previous_exports if name not in self),
        ]:
            target = Location(self.spark, f"{self.root}/{name}")
            if target.exists():
                target.move_to(
                    Location(
                        self.spark, f"{self.root}/{_new_work_folder('earlier-' + name)}"
                    )
                )
            if name in staged_exports:
                Location(self.spark, staged_exports[name]).move_to(target)

    def _publish(self) -> None:
        self._state["version"] += 1
        temp_manifest = self._manifests / f"_draft-{uuid.uuid4().hex}"
        temp_manifest.write_text(json.dumps(self._state))
        temp_manifest.move_to(self._manifests / f"{self._state['version']:010d}.json")


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _new_work_folder(prefix: str) -> str:
    return f"{_WORK_DIR}/{prefix}-{uuid.uuid4().hex[:12]}"


def parse_partition_value(folder: str) -> str:
    """Extract the partition value from a Hive-style folder path, as a string."""
    return unquote(folder.rpartition("=")[2])
