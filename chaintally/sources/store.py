"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, yet a partial load must not advance a checkpoint and readers
must not see a mix of old and new views. Jobs therefore only add folders, and a versioned manifest
lists the committed ones::

    <root>/_versions/0000000007.json
    <root>/<table>/batch=<id>[/<partition>=<value>]

A job commits by writing the next manifest. Folders left by an uncommitted job are never read.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from chaintally import filesystem
from chaintally.operators.keyed import last_per_key
from chaintally.operators.small import literal_table

# An upserted table is compacted into a single layer when it reaches this many layers.
MAX_LAYERS = 16
_BATCH_PREFIX = "batch="


@dataclass
class _Table:
    schema: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    layers: int = 0


class Store:
    """The tables under one root path, on any Hadoop file system. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self, self._latest_version())

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction and commit its changes atomically unless the block raises."""
        transaction = Transaction(self, self._latest_version())
        initial_manifest = transaction.manifest()
        yield transaction
        if transaction.manifest() != initial_manifest:
            self.commit(transaction.version + 1, transaction.manifest())

    def write_files(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        """Write uncommitted data files and return their folders, relative to the table path."""
        batch_dir = f"{_BATCH_PREFIX}b{uuid4().hex}"
        observation = Observation()
        path = f"{self.root}/{table}/{batch_dir}"
        writer = df.observe(observation, expr("count(1) AS rows")).write
        writer.options(**filesystem.NO_SUCCESS_MARKER).partitionBy(
            *partition_by
        ).parquet(path)
        if not observation.get["rows"]:
            return []
        folders = filesystem.list_subfolders(self.spark, path, len(partition_by))
        return sorted(folder[folder.rindex(batch_dir) :] for folder in folders)

    def commit(self, version: int, manifest: str) -> None:
        """Write the manifest. Raises ``FileExistsError`` if another job committed this version."""
        filesystem.create_text_file_atomically(
            self.spark, self.manifest_path(version), manifest
        )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders used only by versions before the last ``keep_versions``. Deletes nothing."""
        latest = self._latest_version()
        expired = set()
        retained = set()
        for version in range(1, latest + 1):
            snapshot = Snapshot(self, version)
            paths = (
                f"{self.root}/{t}/{folder}"
                for t in snapshot
                for folder in snapshot.folders(t)
            )
            (retained if version > latest - keep_versions else expired).update(paths)
        return sorted(expired - retained)

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest of the consecutive versions by exponential search, avoiding a listing."""
        version, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self.manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """One version of a store. ``marks`` holds metadata committed along with the tables."""

    def __init__(self, store: Store, version: int):
        self.store = store
        self.version = version
        manifest = {"tables": {}, "marks": {}}
        if version:
            manifest = json.loads(
                filesystem.read_text(store.spark, store.manifest_path(version))
            )
        self.marks: dict = manifest["marks"]
        self._tables = {
            name: _Table(**entry) for name, entry in manifest["tables"].items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def folders(
        self, table: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """List a table's folders, optionally pruned to the given partition values."""
        suffixes = (
            "" if partitions is None else tuple(f"={value}" for value in partitions)
        )
        all_folders = self._tables[table].folders if table in self else []
        return [folder for folder in all_folders if folder.endswith(suffixes)]

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table. For an upserted table, ``only`` filters the rows by their key columns."""
        entry = self._tables[table]
        df = self.read_folders(table, entry.folders)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if entry.layers > 1:
            df = last_per_key(df, entry.key, ["_layer"])
        return df.filter("_present").drop("_layer", "_present") if entry.key else df

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        spark = self.store.spark
        entry = self._tables[table]
        schema = (
            f"{entry.schema}, _layer int, _present boolean"
            if entry.key
            else entry.schema
        )
        if not folders:
            return literal_table(spark, [], schema)
        base_path = f"{self.store.root}/{table}"
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).drop(
            _BATCH_PREFIX.rstrip("=")
        )

    def manifest(self) -> str:
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        return json.dumps(
            {"tables": tables, "marks": self.marks}, indent=1, sort_keys=True
        )


class Transaction(Snapshot):
    """A writable snapshot whose reads include its own uncommitted changes."""

    def so_far(self) -> Snapshot:
        """Return a snapshot of the transaction's current state, isolated from later changes."""
        snapshot = copy(self)
        snapshot.marks, snapshot._tables = deepcopy((self.marks, self._tables))
        return snapshot

    def create_if_absent(self, table: str, schema: StructType) -> None:
        if table not in self:
            self._tables[table] = _Table(schema.toNullable().toDDL(), [])

    def replace(self, table: str, df: DataFrame) -> None:
        self._tables.pop(table, None)
        self.append(table, df)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        instead_of: Collection[str] = (),
    ) -> None:
        """Append rows and remove the folders listed in ``instead_of`` from the table."""
        self.create_if_absent(table, df.schema)
        new_folders = self.store.write_files(table, df, partition_by)
        entry = self._tables[table]
        entry.folders = [
            folder for folder in entry.folders if folder not in instead_of
        ] + new_folders

    def upsert(
        self, table: str, df: DataFrame, key: Sequence[str], where: str = "true"
    ) -> None:
        """Upsert rows by their unique ``key``. Rows that fail ``where`` become tombstones.

        Account keys are random, so copy-on-write would rewrite every file for every small batch.
        This uses merge-on-read instead: rows are appended as a layer, and reads take each key from
        its latest layer.
        """
        self.create_if_absent(table, df.schema)
        entry = self._tables[table]
        self.append(
            table, df.selectExpr("*", f"{entry.layers} _layer", f"{where} AS _present")
        )
        entry.key, entry.layers = list(key), entry.layers + 1
        if entry.layers >= MAX_LAYERS:
            compacted = self.read(table).selectExpr(
                "*", "0 AS _layer", "true AS _present"
            )
            self.append(table, compacted, instead_of=set(entry.folders))
            entry.layers = 1
