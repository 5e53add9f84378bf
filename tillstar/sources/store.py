"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode empties a folder before writing, and append mode exposes files one at a time, so a
failed job would leave a corrupt table. Here every write goes to a new folder, and a job commits by saving a
small JSON manifest that lists the folders of each table::

    <root>/_versions/00000007.json
    <root>/dim_sku/<write id>/...

Readers use the latest manifest. A store supports one writer at a time: a job fails if another one committed
first, but this conflict check is not a lock. Folders from earlier versions are retained for readers that still
use them; `Store.unused_folders` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.screening import ValidationResult
from tillstar.operators.skew import estimate_size_bytes
from tillstar.schemas import strip_varchar_lengths
from tillstar.session import (
    passing_folder,
    create_scratch_folder,
    create_small_dataframe,
)
from tillstar.sources.folders import Folder

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "store_part"
_DEFAULT_PARTITION = "all"
_REJECTED_PARTITION = "rejected"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table}_quarantine"


class ConflictError(RuntimeError):
    """Another job committed to the store while this one was writing."""


class Snapshot:
    """A view of a store's tables at a single version."""

    def __init__(
        self,
        root: Folder,
        version: int,
        tables: dict[str, dict],
        loads: dict[str, list[list[int]]],
    ):
        self.spark = root.spark
        self.root = root
        self.version = version
        self.tables = tables
        self.loads = loads

    def folders(self, table: str) -> dict[str, list[str]]:
        """Return the folders of each partition of ``table``, relative to the store root unless added by `adopt`."""
        return self.tables[table]["parts"] if table in self.tables else {}

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read ``table``, or only the partitions in ``parts``. A missing table is empty if ``schema`` is given."""
        if table in self.tables:
            schema = StructType.fromJson(self.tables[table]["schema"])
        elif schema is None:
            raise LookupError(f"the store has no table {table!r}")
        selected = [
            folders
            for partition, folders in self.folders(table).items()
            if parts is None or partition in parts
        ]
        return self._scan(chain.from_iterable(selected), strip_varchar_lengths(schema))

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self.root.resolve(folder) for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes, which other readers cannot see until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.root, base.version + 1, deepcopy(base.tables), deepcopy(base.loads)
        )
        self._base = base
        self._written: list[str] = []

    def claim_load(self, job: str, load_id: int) -> bool:
        """Record a job's load as applied. Return False if it already was, in which case the caller should skip it."""
        applied_ranges = self.loads.setdefault(job, [])
        if any(first <= load_id <= last for first, last in applied_ranges):
            return False
        if applied_ranges and applied_ranges[-1][1] == load_id - 1:
            applied_ranges[-1][1] = load_id
        else:
            applied_ranges.append([load_id, load_id])
        return True

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet files as a new ``table``. The files are never copied or modified."""
        if table in self.tables:
            raise ValueError(f"the store already has a table {table!r}")
        self._register(
            table,
            self.spark.read.parquet(path).schema,
            {_DEFAULT_PARTITION: Folder(self.spark, path).path},
        )

    def clear(self, table: str, parts: Collection[str] | None = None) -> None:
        """Drop ``table``, or only the partitions in ``parts``, from the next version."""
        if parts is None:
            self.tables.pop(table, None)
        for partition in parts or ():
            self.folders(table).pop(partition, None)

    def replace(self, table: str, rows: DataFrame | ValidationResult) -> None:
        """Overwrite ``table``, and also its quarantine table if ``rows`` is a `ValidationResult`."""
        self.clear(table)
        if isinstance(rows, ValidationResult):
            self.clear(quarantine_table_name(table))
        self.append(table, rows)

    def append(self, table: str, rows: DataFrame | ValidationResult) -> DataFrame:
        """Append rows to ``table``, creating it if needed, and return them as read from the written files.

        Rejected rows are written to the quarantine table in the same pass.
        """
        if isinstance(rows, ValidationResult):
            combined_df = _combine_valid_and_rejected(rows)
            partitions = self._write_parts(table, combined_df)
            quarantine_partitions = (
                {_DEFAULT_PARTITION: partitions.pop(_REJECTED_PARTITION)}
                if _REJECTED_PARTITION in partitions
                else {}
            )
            *data_fields, reason_field, row_field, _ = combined_df.schema
            self._register(
                quarantine_table_name(table),
                StructType([reason_field, row_field]),
                quarantine_partitions,
            )
            return self._register(table, StructType(data_fields), partitions)
        folder = self._new_folder(table)
        rows.write.parquet(self.root.resolve(folder))
        return self._register(table, rows.schema, {_DEFAULT_PARTITION: folder})

    def append_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column,
        clustered: bool = False,
    ) -> DataFrame:
        """Like `append`, but partition the rows by a non-null ``partition_expr``, such as the month.

        Each partition can be replaced independently. Rebalancing writes a small partition as one file and spreads
        a large one across many tasks. Set ``clustered`` to skip that shuffle when each task already holds only a
        few partitions.
        """
        partitioned_df = rows.withColumn(
            _PARTITION_COLUMN, partition_expr.cast("string")
        )
        partitioned_df = (
            partitioned_df
            if clustered
            else partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        )
        return self._register(
            table, rows.schema, self._write_parts(table, partitioned_df)
        )

    def compact(
        self,
        table: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        beyond: int | None = None,
    ) -> None:
        """Compact each partition of ``table`` that spans multiple folders, applying ``merge`` to the rewritten rows.

        If ``beyond`` is set, only partitions with more than that many folders are compacted, and an older folder
        is included only once at least as much data has been appended after it. This limits write amplification:
        each row is rewritten at most a few times, however often compaction runs.
        """
        schema = self.read(table).schema
        for folders in self.folders(table).values():
            if len(folders) > (beyond or 1):
                sizes = (
                    [
                        estimate_size_bytes(self._scan([folder], schema))
                        for folder in folders
                    ]
                    if beyond
                    else [0]
                )
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                )
                output_folder = self._new_folder(table)
                merge(self._scan(folders[start:], schema)).hint(
                    "rebalance"
                ).write.parquet(self.root.resolve(output_folder))
                folders[start:] = [output_folder]

    def has_edits(self) -> bool:
        return (self.tables, self.loads) != (self._base.tables, self._base.loads)

    def discard(self) -> None:
        """Delete the folders written by this transaction."""
        for folder in self._written:
            (self.root / folder).remove()

    def _new_folder(self, table: str) -> str:
        self._written.append(folder := f"{table}/{uuid.uuid4().hex}")
        return folder

    def _write_parts(self, table: str, rows: DataFrame) -> dict[str, str]:
        folder = self._new_folder(table)
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(self.root.resolve(folder))
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in _list_visible_names(self.root / folder)
        }

    def _register(
        self, table: str, schema: StructType, parts: dict[str, str]
    ) -> DataFrame:
        entry = self.tables.setdefault(
            table, {"schema": schema.jsonValue(), "parts": {}}
        )
        stored_schema = StructType.fromJson(entry["schema"])
        if stored_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{table} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        for partition, folder in parts.items():
            entry["parts"].setdefault(partition, []).append(folder)
        return self._scan(parts.values(), schema)


class Store:
    """A set of versioned tables under one root folder. See the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the shared scratch folder, kept for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, label))

    @classmethod
    @contextmanager
    def passing(cls, spark: SparkSession, label: str) -> Iterator[Store]:
        """Yield an empty, temporary staging store that is deleted when the block exits."""
        with passing_folder(spark, label) as folder:
            yield cls(spark, folder)

    def snapshot(self) -> Snapshot:
        """Return the latest version. Use a single snapshot for consistent reads across tables."""
        versions_dir = self.root / _VERSIONS_DIR
        manifests = _list_visible_names(versions_dir)
        if not manifests:
            return Snapshot(self.root, 0, {}, {})
        return Snapshot(
            self.root,
            int(manifests[-1].removesuffix(".json")),
            **json.loads(versions_dir.read_text(manifests[-1])),
        )

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return self.snapshot().read(table, schema)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. If the block raises, roll back and delete its files."""
        txn = Transaction(self.snapshot())
        try:
            yield txn
        except BaseException:
            txn.discard()
            raise
        # Roll back only on a conflict. Other commit errors may occur after the manifest is saved, so keep the files.
        if txn.has_edits():
            try:
                manifest = json.dumps({"tables": txn.tables, "loads": txn.loads})
                (self.root / _VERSIONS_DIR).create_text(
                    f"{txn.version:08d}.json", manifest
                )
            except FileExistsError:
                txn.discard()
                raise ConflictError(
                    f"another job wrote to the store of {', '.join(txn.tables)}"
                ) from None

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, including uncommitted writes of running jobs."""
        snapshot = self.snapshot()
        referenced = {
            folder
            for table in snapshot.tables
            for folders in snapshot.folders(table).values()
            for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def list_children(folders: Iterable[str]) -> set[str]:
            return {
                f"{folder}/{name}"
                for folder in folders
                for name in _list_visible_names(self.root / folder)
            }

        data_folders = list_children(_list_visible_names(self.root))
        candidates = (data_folders - referenced_parents) | list_children(
            data_folders & referenced_parents
        )
        return [self.root.resolve(folder) for folder in sorted(candidates - referenced)]


def _list_visible_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _combine_valid_and_rejected(validation: ValidationResult) -> DataFrame:
    """Combine the target and quarantine columns in one DataFrame. Each row populates only one of the two sets."""
    df = validation.rows.withColumn("_reason", validation.reason)
    is_valid = F.col("_reason").isNull()
    return df.select(
        *[
            F.when(is_valid, column).alias(name)
            for name, column in validation.columns.items()
        ],
        F.col("_reason").alias("reason"),
        F.when(~is_valid, F.struct(*validation.evidence)).alias("row"),
        F.when(is_valid, _DEFAULT_PARTITION)
        .otherwise(_REJECTED_PARTITION)
        .alias(_PARTITION_COLUMN),
    )
