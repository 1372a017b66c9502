"""Parquet table types that jobs write to.

All write new files where readers can't see them and publish them with a rename, so an interrupted job leaves no partial
batch or version. None deletes pre-existing data at its path. A table supports one writer at a time, but any number of
concurrent loads.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import day_partition_value
from hazeline.limits import BROADCAST_ROWS, REWRITTEN_ROWS
from hazeline.operators.numbering import get_max_id, with_increasing_ids
from hazeline.operators.selection import last_per_key
from hazeline.operators.skew import null_safe_join
from hazeline.schemas import Schema, to_ddl
from hazeline.sources.files import Location

PARTITION_COLUMN = "part"

# Retain a replaced version for this many later commits, since readers may still be using it.
KEPT_VERSIONS = 10

BATCH_BYTES_PER_CORE = 256 * 2**20

# Keyed table limits: the number of deltas that triggers compaction, and the maximum number of keys in an IN filter.
MAX_UPDATES = 16
_MAX_FILTER_KEYS = 100

_LOAD_PREFIX = "load-"
_VERSION_PATTERN = r"v(\d+)-[0-9a-f]{8}"


def empty_table(spark: SparkSession, columns: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows during the write to avoid a second pass. The count is available as ``observation.get["rows"]``."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def stream_parquet(
    spark: SparkSession, path: str, columns: Schema, **options: int
) -> DataFrame:
    """Stream a Parquet file, or all Parquet files under a folder, recursively."""
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(recursiveFileLookup="true", **options)
        .parquet(str(path))
    )


def batch_size_option(spark: SparkSession) -> dict[str, int]:
    """Return the option that caps micro-batches to fit the cluster, for file streams where order doesn't matter."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def write_parquet(
    rows: DataFrame,
    folder: Location,
    partition: Column | None = None,
    rebalance: bool = True,
) -> None:
    """Write rows to a new folder, with a ``part=<label>`` subfolder for each value of ``partition``, if given.

    Rebalancing splits large partitions and keeps every task from writing a small file into every subfolder. It costs
    a shuffle, which isn't worth it for only a few partitions.
    """
    if partition is None:
        rows.write.parquet(folder.path)
        return
    output_df = rows.withColumn(PARTITION_COLUMN, partition)
    (
        output_df.hint("rebalance", PARTITION_COLUMN) if rebalance else output_df
    ).write.partitionBy(PARTITION_COLUMN).parquet(folder.path)


def _list_partitions(folder: Location) -> dict[str, str]:
    """Map each partition label to its subfolder name in a folder written by ``write_parquet``."""
    prefix = f"{PARTITION_COLUMN}="
    return {
        unquote(name.removeprefix(prefix)): name
        for name in folder.names()
        if name.startswith(prefix)
    }


def _new_staging_path(root: Location) -> Location:
    return root / f"_drafts/{uuid.uuid4().hex}"


def _read_folders(
    spark: SparkSession, columns: Schema, folders: Sequence[Location]
) -> DataFrame:
    if not folders:
        return empty_table(spark, columns)
    reader = spark.read.schema(to_ddl(columns)).option("recursiveFileLookup", "true")
    return reader.parquet(*(folder.path for folder in folders))


class AppendTable:
    """An append-only table with one ``batch=<name>`` folder per batch. Any Parquet reader can read it."""

    def __init__(self, spark: SparkSession, path: str, columns: Schema):
        self.spark = spark
        self.root = Location(spark, path)
        self.columns = columns

    def read(self) -> DataFrame:
        """Read all rows, excluding those of a snapshot table in the same folder."""
        if not (self.root / SnapshotTable.POINTER).exists():
            return self._all_files()
        return _read_folders(
            self.spark,
            self.columns,
            [self.root / f"batch={name}" for name in self.batches()],
        )

    def _all_files(self) -> DataFrame:
        return _read_folders(
            self.spark, self.columns, [self.root] if self.root.exists() else []
        )

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        names = self.root.names() if self.root.is_folder() else []
        return [
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        ]

    def loads(self) -> list[str]:
        """Return the names of the batches added by ``load``, oldest first."""
        return [name for name in self.batches() if name.startswith(_LOAD_PREFIX)]

    def read_batch(self, name: str) -> DataFrame:
        """Read one committed batch."""
        return _read_folders(self.spark, self.columns, [self.root / f"batch={name}"])

    def has_batch(self, name: str) -> bool:
        """Return whether a batch has been committed."""
        return (self.root / f"batch={name}").exists()

    def draft(self) -> Location:
        """Return a new staging path on the table's storage, hidden from readers."""
        return _new_staging_path(self.root)

    def commit(self, staging_path: Location, name: str) -> None:
        """Commit a staged folder as a batch of the table."""
        staging_path.move_to(self.root / f"batch={name}")

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append rows as one batch, unless a batch with that name is already committed."""
        name = name or uuid.uuid4().hex
        if not self.has_batch(name):
            staging_path = self.draft()
            write_parquet(rows.select(*self.columns), staging_path)
            self.commit(staging_path, name)

    def append_any(self, rows: DataFrame, name: str) -> None:
        """Like ``append``, but always evaluate the rows, and commit no batch if they are empty."""
        write_parquet(
            rows.selectExpr(*self.columns),
            staging_path := self.draft(),
            F.lit("all"),
            rebalance=False,
        )
        if (
            partition_path := staging_path / f"{PARTITION_COLUMN}=all"
        ).exists() and not self.has_batch(name):
            self.commit(partition_path, name)
        staging_path.remove()

    def load(self, rows: DataFrame, name: str | None = None, ids_after: int = 0) -> int:
        """Append rows with an ``id`` above all stored ids and return the number added. Named loads are idempotent.

        Loads use optimistic concurrency: one whose sequence number is taken reassigns its ids and retries with the
        next. Writers therefore need no lock, never share an id, and ids increase in commit order.
        """
        marker_file = (
            f"_load-{hashlib.sha256((name or uuid.uuid4().hex).encode()).hexdigest()}"
        )
        staging_paths = []
        try:
            while True:
                load_numbers = [
                    int(batch.removeprefix(_LOAD_PREFIX)) for batch in self.loads()
                ]
                if name and self.root.has_match(f"batch={_LOAD_PREFIX}*/{marker_file}"):
                    return 0
                max_id = self._greatest_id(ids_after)
                staging_paths.append(staging_path := self.draft())
                write_parquet(
                    with_increasing_ids(rows, "id", max_id).select(*self.columns),
                    staging_path,
                )
                rows = _read_folders(self.spark, self.columns, [staging_path])
                count = rows.count()
                (staging_path / marker_file).write_text(name or "")
                if not count or staging_path.claim(
                    self.root
                    / f"batch={_LOAD_PREFIX}{max(load_numbers, default=0) + 1:010d}"
                ):
                    return count
        finally:
            for staging_path in staging_paths:
                staging_path.remove()

    def _greatest_id(self, lower_bound: int) -> int:
        """Return the max id. It is nearly always in the last load, so filtering on greater ids enables data skipping."""
        known_max = max(
            [
                lower_bound,
                *(
                    get_max_id(self.read_batch(name), "id")
                    for name in self.loads()[-1:]
                ),
            ]
        )
        return max(
            known_max,
            get_max_id(self._all_files().filter(F.col("id") > known_max), "id"),
        )

    def identity(self, name: str) -> str:
        """Return an identifier for a committed batch that is unique across tables, using Spark's random file names."""
        return next(
            (
                file
                for file in (self.root / f"batch={name}").names()
                if file.startswith("part-")
            ),
            name,
        )


class DailyTable:
    """A table partitioned into ``day=<date>`` folders by the UTC date of ``ts``. Any Parquet reader can read it."""

    def __init__(self, spark: SparkSession, path: str, columns: Schema):
        self.spark = spark
        self.root = Location(spark, path)
        self.columns = columns

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only the given days without listing the other partitions."""
        folders = (
            [self.root] if days is None else [self.root / f"day={day}" for day in days]
        )
        return _read_folders(
            self.spark, self.columns, [folder for folder in folders if folder.exists()]
        )

    def append(self, rows: DataFrame, name: str) -> None:
        """Append rows as a named batch, one day at a time. A retry commits the days that an interrupted run missed."""
        staging_path = _new_staging_path(self.root)
        write_parquet(
            rows.select(*self.columns), staging_path, day_partition_value("ts")
        )
        for day, subfolder in _list_partitions(staging_path).items():
            target_path = self.root / f"day={day}/batch={name}"
            if not target_path.exists():
                (staging_path / subfolder).move_to(target_path)
        staging_path.remove()


class SnapshotTable:
    """A versioned table that is overwritten in full or by partition. ``_current.json`` lists its current folders.

    Metadata (``notes``), such as input progress, is stored in that manifest and so is committed together with the
    rows. Batches appended to the same folder are part of the table until the next full overwrite.
    """

    POINTER = "_current.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Schema | None = None,
        partition: Column | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.partition = partition
        self.rebalance = rebalance
        self._pointer = self.root / self.POINTER
        is_committed = self.root.is_folder() and self._pointer.exists()
        self._current = json.loads(self._pointer.read_text()) if is_committed else {}
        self.columns = columns or self._current.get("columns")
        self._written: set[str] = set()
        self._replaced: list[set[str]] = []

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._current)

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed with the current version."""
        return self._current.get("notes", {})

    @property
    def folders(self) -> dict[str, str]:
        """The current folder of each partition label, relative to the table root."""
        return self._current.get("folders", {})

    @cached_property
    def appended(self) -> list[str]:
        """The batches appended since the last full overwrite, cached on first access."""
        batches = AppendTable(self.spark, self.root.path, self.columns).batches()
        return sorted(set(batches) - set(self._current.get("superseded", [])))

    def retired(self) -> list[str]:
        """Return the paths of unreferenced versions. They can be deleted once no reader is using them."""
        referenced = {folder.partition("/")[0] for folder in self.folders.values()}
        versions = (
            name for name in self.root.names() if re.fullmatch(_VERSION_PATTERN, name)
        )
        candidates = (
            name
            for name in versions
            if int(re.match(_VERSION_PATTERN, name)[1])
            <= self._current.get("version", 0)
        )
        return [
            (self.root / name).path for name in candidates if name not in referenced
        ]

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all current rows, or only the partitions in ``labels``."""
        if self.columns is None:
            raise FileNotFoundError(f"no table at {self.root.path}")
        selected_labels = (
            self.folders.keys() if labels is None else self.folders.keys() & set(labels)
        )
        batches = [f"batch={name}" for name in self.appended] if labels is None else []
        folders = [
            *(self.folders[label] for label in sorted(selected_labels)),
            *batches,
        ]
        return _read_folders(
            self.spark, self.columns, [self.root / folder for folder in folders]
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table. If ``rows`` derives from this table, keep the appended batches it didn't read."""
        superseded = self.appended
        if superseded and (
            table_files := [file for file in rows.inputFiles() if self.root.holds(file)]
        ):
            superseded = [
                name
                for name in superseded
                if any(f"/batch={name}/" in file for file in table_files)
            ]
        self._point_to(self._write(rows), notes, superseded)
        self.appended = [name for name in self.appended if name not in superseded]

    def replace_partitions(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the partitions present in ``rows``, leaving the files of all others untouched."""
        self._point_to({**self.folders, **self._write(rows)}, notes)

    def commit(
        self, staging_path: Location, retained_labels: Iterable[str] = (), **notes: Any
    ) -> None:
        """Commit a folder staged on the same storage as a new version, keeping the ``retained_labels`` partitions."""
        version = self._next_version()
        retained = {label: self.folders[label] for label in retained_labels}
        staging_path.move_to(self.root / version)
        self._point_to({**retained, version if retained else "": version}, notes)

    def _next_version(self) -> str:
        return f"v{self._current.get('version', 0) + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _write(self, rows: DataFrame) -> dict[str, str]:
        self.columns = self.columns or dict(rows.dtypes)
        version = self._next_version()
        folder = self.root / version
        write_parquet(
            rows.select(*self.columns), folder, self.partition, self.rebalance
        )
        if self.partition is None:
            return {"": version}
        return {
            label: f"{version}/{name}"
            for label, name in _list_partitions(folder).items()
        }

    def _point_to(
        self,
        folders: dict[str, str],
        notes: dict[str, Any],
        superseded: Sequence[str] = (),
    ) -> None:
        old_folders = set(self.folders.values())
        new_folders = set(folders.values())
        version = self._current.get("version", 0) + 1
        manifest = {
            "version": version,
            "columns": dict(self.columns),
            "folders": folders,
            "notes": notes,
        }
        manifest["superseded"] = [*self._current.get("superseded", []), *superseded]
        self._pointer.write_text(json.dumps(manifest, indent=1))
        self._current = manifest
        self._written |= new_folders - old_folders
        self._discard_replaced((old_folders - new_folders) & self._written)

    def _discard_replaced(self, replaced_folders: set[str]) -> None:
        """Expire old versions so a long-running stream doesn't accumulate them. Folders of earlier runs are kept."""
        self._written -= replaced_folders
        self._replaced.append(replaced_folders)
        if len(self._replaced) > KEPT_VERSIONS:
            for folder in self._replaced.pop(0):
                (self.root / folder).remove()


class KeyedTable(SnapshotTable):
    """A merge-on-read snapshot table with one row per key, where an upsert's cost is roughly proportional to its size.

    A small upsert is written as a delta folder with only its own keys, and readers take each key's latest row. The
    table is rewritten only once the deltas add up to its own size. Without ``keys``, every update is a full rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Schema | None = None,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys or self.notes.get("keys", []))

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the latest row per key, from the whole table or only the folders in ``labels``."""
        return self._latest(labels, lambda rows: rows)

    def rows_to_update(self, updates: DataFrame, size: int) -> DataFrame:
        """Return the stored rows that an update of ``size`` rows must rewrite, including all that match its keys."""

        def filter_to_updated_keys(rows: DataFrame) -> DataFrame:
            if size <= _MAX_FILTER_KEYS:
                first_key = F.col(self.keys[0])
                return rows.filter(
                    first_key.isin(updates.agg(F.collect_set(first_key)).first()[0])
                    | first_key.isNull()
                )
            keys_df = updates.select(*self.keys).distinct()
            return null_safe_join(
                rows,
                F.broadcast(keys_df) if size <= BROADCAST_ROWS.of(rows) else keys_df,
                self.keys,
                "semi",
            )

        return (
            self.read()
            if self._is_due(size)
            else self._latest(None, filter_to_updated_keys)
        )

    def update(self, rows: DataFrame, size: int, **notes: Any) -> None:
        """Write the result of merging an update of ``size`` rows into its ``rows_to_update``."""
        staging_path = _new_staging_path(self.root)
        write_parquet(rows.select(*self.columns), staging_path)
        self.commit_update(staging_path, size, **notes)

    def commit_update(self, staging_path: Location, size: int, **notes: Any) -> None:
        """Like ``update``, but commit a folder that the caller has already staged."""
        stored_count = self.notes.get("stored", 0)
        changed_count = self.notes.get("changed", 0) + size
        if self._is_due(size):
            stored_count += changed_count
            if self.keys and stored_count > REWRITTEN_ROWS.in_session(self.spark):
                stored_count = _read_folders(
                    self.spark, self.columns, [staging_path]
                ).count()
            self.commit(staging_path, keys=self.keys, stored=stored_count, **notes)
            return
        self.commit(
            staging_path,
            self.folders,
            keys=self.keys,
            stored=stored_count,
            changed=changed_count,
            **notes,
        )
        if len(self.folders) > MAX_UPDATES:
            write_parquet(
                self.read(filter(None, self.folders)),
                compacted_path := _new_staging_path(self.root),
            )
            self.commit(compacted_path, [""], **self.notes)

    def _is_due(self, size: int) -> bool:
        rewrite_threshold = max(
            self.notes.get("changed", 0) + size, REWRITTEN_ROWS.in_session(self.spark)
        )
        return not self.keys or self.notes.get("stored", 0) <= rewrite_threshold

    def _latest(
        self, labels: Iterable[str] | None, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        rows = super().read(labels)
        if not self.keys or len(self.folders) < 2:
            return row_filter(rows)
        version = F.regexp_extract(
            "_metadata.file_path", f"/{_VERSION_PATTERN}/[^/]*$", 1
        ).try_cast("bigint")
        return last_per_key(
            row_filter(rows.withColumn("_version", version)), self.keys, ["_version"]
        ).drop("_version")
