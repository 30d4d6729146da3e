"""Versioned storage with atomic, crash-safe writes.

Overwriting a folder deletes the old files before the new ones exist. Instead, every write goes to a new numbered
folder and is committed with a marker file, and readers use the latest committed version. A writer deletes its own
outdated versions; those from earlier runs are left to the operator's retention policy. Concurrent writers to the
same location are not supported.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fadeaway.operators.joins import matching
from fadeaway.operators.sieves import possible_matches, split_by_key_uniqueness
from fadeaway.workspace import Folder, OwnedFolder, materialize

_COMMIT_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d{8})")
_MAX_PARTITIONS = 256
# A merge-on-read partition is compacted once it has this many layers.
_MAX_LAYERS = 32
# Deletion vectors are broadcast up to this size on disk (about two million bitmap words). Appends keep them below it.
_MAX_VECTOR_BYTES = 8 * 2**20
_DELETION_VECTOR_SCHEMA = "_of_file bigint, _word bigint, _bits bigint"
# A task writes to this many partitions concurrently before it falls back to sorting its rows by partition.
_MAX_OPEN_FILES = 40


class VersionedFolder:
    """A folder whose contents are replaced atomically by committing a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._written: list[OwnedFolder] = []
        self._last_visible = math.inf

    def _names(self) -> list[str]:
        return [name for name in self.root.names() if _VERSION_PATTERN.fullmatch(name)]

    def history(self) -> Iterator[Folder]:
        """Return the committed versions, newest first."""
        versions = (
            self.root.child(name)
            for name in reversed(self._names())
            if int(name[1:]) <= self._last_visible
        )
        return (
            version for version in versions if version.child(_COMMIT_MARKER).exists()
        )

    def current(self) -> Folder | None:
        return next(self.history(), None)

    def pinned(self) -> tuple[int, Self]:
        """Return the current version number and a reader pinned to that version, which ignores later writes."""
        if (version := self.current()) is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.root.path}.")
        reader = copy(self)
        reader._last_visible = int(version.path.rpartition("/v")[2])
        return reader._last_visible, reader

    def next_number(self) -> int:
        return max((int(name[1:]) for name in self._names()), default=0) + 1

    def _in_use(self) -> set[str]:
        """Return the paths of the versions that readers currently need."""
        current = self.current()
        return {current.path} if current else set()

    def outdated(self) -> list[str]:
        """Return the paths of unused versions, which a retention job may delete while no writer is active."""
        return sorted(
            {self.root.child(name).path for name in self._names()} - self._in_use()
        )

    @contextmanager
    def replace(self) -> Iterator[Folder]:
        """Yield a new folder to write into. It is committed as the current version only if the block succeeds."""
        active_paths = self._in_use()
        version = OwnedFolder(
            self.root.spark, f"{self.root.path}/v{self.next_number():08d}"
        )
        yield version
        version.touch(_COMMIT_MARKER)
        self.drop_superseded(active_paths)
        self._written.append(version)

    def drop_superseded(self, active_paths: Collection[str] = ()) -> None:
        """Delete outdated versions written by this instance, except ``active_paths``, which may still have readers."""
        retained_paths = {*self._in_use(), *active_paths} if self._written else ()
        for superseded in [
            version for version in self._written if version.path not in retained_paths
        ]:
            superseded.discard()
            self._written.remove(superseded)


class AppendOnlyFolder(VersionedFolder):
    """A folder in which each version appends to the previous ones, so committed versions never become outdated."""

    def _in_use(self) -> set[str]:
        return {version.path for version in self.history()}

    def paths_of(self, name: str) -> list[str]:
        """Return the path of ``name`` in every committed version that contains it."""
        return [
            entry.path
            for version in self.history()
            if (entry := version.child(name)).exists()
        ]


class SnapshotTable(VersionedFolder):
    """A Parquet table that stores a full snapshot on every write."""

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the table and return a DataFrame that reads the new snapshot."""
        with self.replace() as version:
            rows.write.parquet(f"{version.path}/rows")
        return self.read(rows.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been stored at {self.root.path}.")
        reader = self.root.spark.read
        return (reader if schema is None else reader.schema(schema)).parquet(
            f"{version.path}/rows"
        )


class _PartitionedTable(VersionedFolder):
    """A Parquet table with up to 256 hash partitions, of which each version stores only a subset.

    ``locality`` is the partitioning expression. It must depend only on a row's key, and should colocate rows that
    tend to change together, such as those from the same season.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, locality: Column
    ):
        super().__init__(spark, path)
        self._schema = schema.toNullable()
        self._part = F.pmod(F.xxhash64(locality), F.lit(_MAX_PARTITIONS))

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [
            partition for (partition,) in rows.select(self._part).distinct().collect()
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.root.spark.createDataFrame([], self._schema).limit(0)
        return self.root.spark.read.schema(self._schema).parquet(*paths)


class CopyOnWriteTable(_PartitionedTable):
    """A table that applies changes by rewriting the affected partitions. Reads are plain scans."""

    def _homes(self) -> dict[str, str]:
        """Map each partition to the path of the latest version that wrote it."""
        version_paths = {}
        for version in self.history():
            version_paths = {
                partition: version.path
                for partition in version.child("rows").names()
                if partition.startswith("part=")
            } | version_paths
        return version_paths

    def _in_use(self) -> set[str]:
        return set(self._homes().values())

    def _read(self, version_paths: dict[str, str]) -> DataFrame:
        return self._scan(
            [
                f"{version_paths[partition]}/rows/{partition}"
                for partition in version_paths
            ]
        )

    def read(self) -> DataFrame:
        return self._read(self._homes())

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to."""
        version_paths = self._homes()
        affected_partitions = (
            [f"part={partition}" for partition in self._parts_of(rows)]
            if version_paths
            else []
        )
        return self._read(
            {
                partition: version_paths[partition]
                for partition in affected_partitions
                if partition in version_paths
            }
        )

    def replace_parts(self, rows: DataFrame) -> None:
        """Write ``rows``, overwriting the partitions they belong to."""
        partitioned = rows.withColumn("part", self._part).hint("rebalance", "part")
        with self.replace() as version:
            partitioned.write.parquet(f"{version.path}/rows", partitionBy="part")

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_rows, changes)``."""
        self.replace_parts(merge_fn(self.read_around(changes), changes))


def _is_deletion_vector_file(path: str) -> bool:
    return path.split("/")[-2] == "layer=deleted"


class MergeOnReadTable(_PartitionedTable):
    """A large table, unique on ``keys``, that applies upserts by writing only the changed rows.

    New rows are written as a new layer on the affected partitions, along with deletion vectors that set one bit for
    each superseded row in an older file. A read is therefore a single scan that skips deleted rows, with no shuffle.

    ``resolve`` deduplicates existing rows and changes to one row per key, regardless of their order or repetition.
    Without it, changes must be unique by key and replace the existing rows. Either way, appends are idempotent:
    replaying the same changes writes no rows.

    Changes are read once unless ``reread`` is set, which is safe for a file scan. In that case, rows that belong to a
    new partition and have a unique key are written directly, bypassing both the shuffle and ``resolve``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        locality: Column,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        reread: bool = False,
    ):
        super().__init__(spark, path, schema, locality)
        self._keys = list(keys)
        self._resolve = resolve
        self._reread = reread

    def _layers(self) -> dict[int, list[str]]:
        """Return each partition's layer paths, newest first. The last is the base layer, a full partition snapshot."""
        layers = defaultdict(list)
        partitions_with_base = set()
        for version in self.history():
            for layer in ("layer=deleted", "layer=added", "layer=whole"):
                for name in (
                    set(version.child(f"rows/{layer}").names()) - partitions_with_base
                ):
                    layers[int(name.removeprefix("part="))].append(
                        f"{version.path}/rows/{layer}/{name}"
                    )
                    partitions_with_base |= {name} if layer == "layer=whole" else set()
        return dict(layers)

    def _in_use(self) -> set[str]:
        return {
            path.rpartition("/rows/")[0]
            for paths in self._layers().values()
            for path in paths
        }

    def _vector_bytes(self, paths: Iterable[str]) -> int:
        return sum(
            Folder(self.root.spark, path).size()
            for path in filter(_is_deletion_vector_file, paths)
        )

    def _placed_scan(self, paths: Sequence[str]) -> DataFrame:
        """Scan ``paths``, adding a file ID (``_file``) and row index (``_position``). IDs survive moving the table."""
        file_id = "xxhash64(substring_index(_metadata.file_path, '/', -2))"
        position = "_metadata.row_index"
        file_id, position = (file_id, position) if paths else ("0L", "0L")
        return self._scan(paths).selectExpr(
            "*", f"{file_id} AS _file", f"{position} AS _position"
        )

    def _placed_rows(
        self, layers: dict[int, list[str]], parts: Iterable[int]
    ) -> DataFrame:
        """Read the given partitions with deletion vectors applied, including each row's file ID and position."""
        partition_layers = [
            layers[partition] for partition in parts if partition in layers
        ]
        rows_without_deletes = self._placed_scan(
            [
                path
                for paths in partition_layers
                if not any(map(_is_deletion_vector_file, paths))
                for path in paths
            ]
        )
        if not (
            paths_with_deletes := [
                path
                for paths in partition_layers
                if any(map(_is_deletion_vector_file, paths))
                for path in paths
            ]
        ):
            return rows_without_deletes
        deletion_vectors = self.root.spark.read.schema(_DELETION_VECTOR_SCHEMA).parquet(
            *filter(_is_deletion_vector_file, paths_with_deletes)
        )
        if self._vector_bytes(paths_with_deletes) <= _MAX_VECTOR_BYTES:
            deletion_vectors = F.broadcast(deletion_vectors)
        is_deleted = F.expr(
            "_file = _of_file AND _position DIV 64 = _word AND getbit(_bits, int(_position % 64)) = 1"
        )
        rows = self._placed_scan(
            [path for path in paths_with_deletes if not _is_deletion_vector_file(path)]
        )
        return rows_without_deletes.union(
            rows.join(deletion_vectors, is_deleted, "left_anti")
        )

    def read(self) -> DataFrame:
        layers = self._layers()
        return self._placed_rows(layers, layers).select(*self._schema.names)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that ``rows`` belong to."""
        return self._placed_rows(self._layers(), self._parts_of(rows)).select(
            *self._schema.names
        )

    def read_matching(
        self, rows: DataFrame, columns: Sequence[str], exact: bool = True
    ) -> DataFrame:
        """Read the current rows that match any of ``rows`` on both partition and the key ``columns``.

        If ``exact`` is false, stored rows are not shuffled, but the result may include a few false-positive key
        groups, each returned in full.
        """
        existing, rows = (
            df.withColumn("part", self._part) for df in (self.read_around(rows), rows)
        )
        return (matching if exact else possible_matches)(
            existing, rows, [*columns, "part"]
        ).drop("part")

    def _crowded(self, layers: dict[int, list[str]]) -> set[int]:
        """Return the partitions that need compaction.

        These are the partitions with too many layers, plus those with the largest deletion vectors until the
        remaining vectors fit in half the broadcast limit.
        """
        to_compact = {
            partition
            for partition, paths in layers.items()
            if len(paths) - sum(map(_is_deletion_vector_file, paths)) >= _MAX_LAYERS
        }
        vector_sizes = sorted(
            (self._vector_bytes(layers[partition]), partition)
            for partition in layers.keys() - to_compact
        )
        while sum(size for size, _ in vector_sizes) > _MAX_VECTOR_BYTES / 2:
            to_compact.add(vector_sizes.pop()[1])
        return to_compact

    def _combine(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        existing = existing.select(*self._schema.names)
        if self._resolve is None:
            return (
                existing.join(changes, self._keys, "left_anti")
                .unionByName(changes)
                .select(*self._schema.names)
            )
        return self._resolve(existing.unionByName(changes)).select(*self._schema.names)

    def _differences(
        self, layers: dict[int, list[str]], changes: DataFrame
    ) -> DataFrame:
        """Compute the delta for ``changes``: the rows to add and the deletion vectors for the rows they supersede."""
        matched = materialize(
            matching(
                self._placed_rows(layers, self._parts_of(changes)), changes, self._keys
            )
        )
        row_struct = F.struct(*self._schema.names).alias("_row")
        partition = self._part.alias("part")
        merged = self._combine(matched, changes).select(
            row_struct, partition, F.lit(True).alias("_stays")
        )
        joined = matched.select(row_struct, partition, "_file", "_position").join(
            merged, ["_row", "part"], "full"
        )
        added = joined.filter("_file IS NULL").selectExpr(
            "_row.*", "part", "'added' AS layer"
        )
        deleted_positions = joined.filter("_stays IS NULL").selectExpr(
            "part",
            "'deleted' AS layer",
            "_file AS _of_file",
            "_position DIV 64 AS _word",
            "int(_position % 64) AS bit",
        )
        deletion_vectors = deleted_positions.groupBy(
            "part", "layer", "_of_file", "_word"
        ).agg(F.expr("bit_or(shiftleft(1L, bit)) AS _bits"))
        return added.unionByName(deletion_vectors, allowMissingColumns=True)

    def append(self, changes: DataFrame) -> None:
        """Upsert ``changes``, compacting partitions as needed in the same write."""
        layers, unique_rows = self._layers(), None
        if self._reread:
            unique_rows, possible_duplicates = split_by_key_uniqueness(
                changes.filter(~self._part.isin(set(layers))), self._keys
            )
            changes = possible_duplicates.union(
                changes.filter(self._part.isin(set(layers)))
            )
        to_compact = self._crowded(layers)
        changes = materialize(changes) if layers else changes
        is_incremental = self._part.isin(layers.keys() - to_compact)
        base_rows = self._combine(
            self._placed_rows(layers, to_compact), changes.filter(~is_incremental)
        )
        base_layer_columns = {"part": self._part, "layer": F.lit("whole")}
        output = base_rows.withColumns(base_layer_columns)
        if layers:
            output = output.unionByName(
                self._differences(layers, changes.filter(is_incremental)),
                allowMissingColumns=True,
            )
        partitioned = output.hint("rebalance", "layer", "part")
        if unique_rows is not None:
            unique_rows = unique_rows.select(*self._schema.names).withColumns(
                base_layer_columns
            )
            partitioned = _with_concurrent_writers(
                partitioned.unionByName(unique_rows, allowMissingColumns=True)
            )
        with self.replace() as version:
            partitioned.write.parquet(
                f"{version.path}/rows", partitionBy=["layer", "part"]
            )


def _with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to a session copy with concurrent output file writers enabled. Other writes are unaffected."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        if writer_session.conf.isModifiable(name) or not name.startswith("spark."):
            writer_session.conf.set(name, value)
    writer_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
