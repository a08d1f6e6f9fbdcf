"""A versioned Parquet table with atomic writes.

Spark's overwrite deletes before it writes, and its append exposes files one at a time. Each write
therefore goes to its own directory, which is committed once it contains ``_SUCCESS``::

    player_samples/version=00000001-append-<label>/sample_date=2024-10-19/part-....parquet
    player_samples/version=00000002-dates-<label>@<span>/sample_date=2024-10-19/part-....parquet

Files are never modified or deleted. A DataFrame from ``read`` is therefore a stable snapshot
during later writes, and an aborted write leaves the table unchanged. An overwrite supersedes
only the versions it has read, so it cannot lose rows from a concurrent writer.
"""

import copy
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import folders
from playtally.runtime import empty_dataframe

# Write modes: append rows, overwrite the whole table, or overwrite only some date partitions.
APPEND = "append"
REPLACE = "replace"
REPLACE_DATES = "dates"

SUCCESS_MARKER = "_SUCCESS"


class ConcurrentWriteError(RuntimeError):
    """A conflicting write committed first. This write had no effect, and the job can be retried."""


class Version(NamedTuple):
    """A single write. Its ``label`` is an idempotency key that lets a retry recognise it."""

    number: int
    mode: str
    label: str
    # The date range that the write may affect, if known. Reads of other dates skip this version.
    span: str = ""

    @classmethod
    def of(cls, path: str) -> "Version":
        """Parse the version from a file or directory path."""
        name, _, span = path.rpartition("/version=")[2].split("/")[0].partition("@")
        number, mode, label = name.split("-", 2)
        return cls(int(number), mode, label, span)

    @property
    def folder(self) -> str:
        return f"version={self.number:08d}-{self.mode}-{self.label}@{self.span}".rstrip(
            "@"
        )

    @property
    def unread_marker(self) -> str:
        """The marker that an overwrite adds to its directory if it has not read this version."""
        return f"_unread-{self.number}-{self.label}"


# Maps committed versions, oldest first, to the names of their markers and partition directories.
VersionListing = dict[Version, set[str]]


def new_label() -> str:
    """Generate a random label for a write that does not need idempotent retries."""
    return uuid.uuid4().hex[:12]


def distinct_dates(df: DataFrame, column: Column | str) -> list[date]:
    """Collect the distinct dates in ``df``. The size depends on the date range, not row count."""
    return [row[0] for row in df.select(column).distinct().collect()]


class Table:
    """A table with a fixed ``schema``, unique by ``key`` and optionally partitioned ``by_date``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        by_date: str | None = None,
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.by_date = by_date
        self.rows_per_file = rows_per_file
        self._pinned: VersionListing | None = None

    def create(self) -> None:
        """Create the table if it does not exist. Otherwise, only validate its schema."""
        schema_path = f"{self.path}/schema"
        if not folders.exists(self.spark, f"{schema_path}/{SUCCESS_MARKER}"):
            self._save(empty_dataframe(self.spark, self.schema), schema_path)
            folders.write_text(self.spark, f"{schema_path}/{SUCCESS_MARKER}")
            return
        stored_schema = self.spark.read.parquet(schema_path).schema.simpleString()
        if stored_schema != self.schema.simpleString():
            raise ValueError(
                f"{self.path} holds a table with another schema: {stored_schema}"
            )

    def snapshot(self, dates: Collection[date] | None = None) -> "Table":
        """Return a snapshot of the table, or of some dates, for a read-modify-write."""
        snapshot = copy.copy(self)
        snapshot._pinned = self._finished(self._bearing_on(dates))
        return snapshot

    def begun(self) -> list[Version]:
        """List all versions, oldest first, including aborted and in-progress writes."""
        if self._pinned is not None:
            return list(self._pinned)
        return [
            Version.of(path)
            for path in folders.matching(self.spark, f"{self.path}/version=*")
        ]

    def versions(self, candidates: Iterable[Version] | None = None) -> list[Version]:
        """List the committed versions, oldest first."""
        return list(self._finished(self.begun() if candidates is None else candidates))

    def next_number(self) -> int:
        """Return the next version number. Numbers of aborted writes are not reused."""
        return 1 + max((version.number for version in self.begun()), default=0)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(
            self.versions(version for version in self.begun() if version.label == label)
        )

    def read(
        self, dates: Collection[date] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only for ``dates`` or ``without`` a label's writes."""
        return self._load(self._live_folders(self._bearing_on(dates, without), dates))

    def written_by(self, label: str) -> DataFrame:
        """Read the rows written under ``label``."""
        return self.written_in(
            [version for version in self.begun() if version.label == label]
        )

    def written_in(self, versions: list[Version]) -> DataFrame:
        """Read the rows written by ``versions``, ignoring uncommitted versions."""
        return self._load(self._live_folders(versions))

    def files(self) -> DataFrame:
        """Return the ``path``, ``length`` and partition date, if any, of each active data file."""
        partition_cols = [self.by_date] if self.by_date else []
        active_dirs = self._live_folders(self._bearing_on())
        if not active_dirs:
            columns = [
                "path string",
                "length bigint",
                *(f"{name} date" for name in partition_cols),
            ]
            return empty_dataframe(self.spark, ", ".join(columns))
        files_df = self.spark.read.load(active_dirs, "binaryFile", basePath=self.path)
        return files_df.select(
            "path", "length", *(F.col(name).cast("date") for name in partition_cols)
        )

    def dates(self, versions: list[Version] | None = None) -> set[date]:
        """Return the table's partition dates, or those that ``versions`` wrote or emptied."""
        active_dirs = self._live_folders(
            self._bearing_on() if versions is None else versions
        )
        return {
            date.fromisoformat(directory.rpartition("=")[2])
            for directory in active_dirs
        }

    def superseded_folders(self) -> list[str]:
        """List directories with no current rows. They can be expired once no job is reading them.

        Returns whole version directories where possible, otherwise individual partitions. The
        latest version is always retained because a retry may still look up its label. Uncommitted
        versions are retained because they may still be in progress.
        """
        listing = self._finished(self.begun())
        active_dirs = set(self._live_folders(self._bearing_on()))
        retained = {*map(Version.of, active_dirs), *list(listing)[-1:]}
        superseded = []
        for version, entries in listing.items():
            data_dirs = (
                self._data_folders(version, entries) if version in retained else None
            )
            version_dirs = [f"{self.path}/{version.folder}"]
            superseded += (
                version_dirs
                if data_dirs is None
                else [d for d in data_dirs if d not in active_dirs]
            )
        return superseded

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        arranged: bool = False,
        dates: Collection[date] | None = None,
    ) -> None:
        """Append rows without deduplicating. Pass ``arranged`` to keep their partitioning as is.

        If given, ``dates`` must cover every row. Reads of other dates can then skip this version.
        """
        self._write(df, APPEND, label, dates, arranged)

    def append_new(
        self, df: DataFrame, label: str, dates: Collection[date] | None = None
    ) -> None:
        """Append the rows whose key is not in the table yet. ``df`` must be unique by key.

        If given, ``dates`` must cover every row, and only those partitions are read. Raises
        ``ConcurrentWriteError`` if a concurrent writer commits one of the same keys.
        """
        if dates is None or dates:
            snapshot = self.snapshot(dates)
            # Force a sort-merge join: date-partitioned rows compress so well that Spark would
            # otherwise broadcast millions of keys.
            existing_df = (
                snapshot.read(dates).hint("merge")
                if self.by_date
                else snapshot.read(dates)
            )
            new_df = df.join(existing_df, self.key, "left_anti")
            snapshot._write(new_df, APPEND, label, dates, new_keys=True)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        keep_appends: bool = False,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``.

        Raises ``ConcurrentWriteError`` if another write has committed since the ``snapshot`` was
        taken or, without a snapshot, since this write began. With ``keep_appends``, concurrent
        appends are preserved instead of causing a conflict.
        """
        self._write(df, REPLACE, label, arranged=arranged, keep_appends=keep_appends)

    def replace_dates(
        self,
        df: DataFrame,
        label: str | None = None,
        dates: Collection[date] | None = None,
        arranged: bool = False,
        keep_appends: bool = False,
    ) -> None:
        """Like ``replace``, but overwrite only ``dates`` (by default, the partitions in ``df``)."""
        self._write(df, REPLACE_DATES, label, dates, arranged, keep_appends)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
        dates: Collection[date] | None = None,
    ) -> None:
        """Overwrite the table with ``merge_fn`` applied to the union of its rows and ``df``.

        Idempotent per label. With ``dates``, only those partitions are read and rewritten.
        """
        if self.has(label):
            return
        snapshot = self.snapshot(dates)
        merged_df = merge_fn(
            snapshot.read(dates).unionByName(df, allowMissingColumns=True)
        )
        snapshot._write(
            merged_df, REPLACE if dates is None else REPLACE_DATES, label, dates
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        dates: Collection[date] | None = None,
        arranged: bool = False,
        keep_appends: bool = False,
        new_keys: bool = False,
    ) -> None:
        label = label or new_label()
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits and '_.-': {label!r}"
            )
        current_table = Table(self.spark, self.path, self.schema, by_date=self.by_date)
        span = f"{min(dates)}_{max(dates)}" if dates else ""
        version = Version(current_table.next_number(), mode, label, span)
        version_dir = f"{self.path}/{version.folder}"
        folders.make_dirs(self.spark, version_dir)

        check_conflicts = new_keys or mode != APPEND
        known_versions = (
            {version, *self.snapshot(dates).begun()} if check_conflicts else set()
        )

        def list_unread_versions() -> list[Version]:
            return [
                v for v in current_table._bearing_on(dates) if v not in known_versions
            ]

        if mode != APPEND:
            # An empty partition still needs a directory in order to supersede earlier versions.
            partition_names = [f"{self.by_date}={day}" for day in dates or ()]
            for name in partition_names + [
                v.unread_marker for v in list_unread_versions()
            ]:
                folders.make_dirs(self.spark, f"{version_dir}/{name}")

        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.by_date and not arranged:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", F.col(self.by_date))
            df = df.sortWithinPartitions(self.by_date, *self.key)
        self._save(df, version_dir, self.by_date)

        written_dirs = (
            folders.matching(self.spark, f"{version_dir}/{self.by_date}=*")
            if span
            else []
        )
        if not all(
            _overlaps(span, *[path.rpartition("=")[2]] * 2) for path in written_dirs
        ):
            raise ValueError(
                f"{version_dir} got rows beyond the dates that were promised."
            )
        concurrent_versions = (
            current_table.versions(list_unread_versions()) if check_conflicts else []
        )
        if concurrent_versions and new_keys:
            duplicates_df = self._load([version_dir]).join(
                current_table.written_in(concurrent_versions), self.key, "left_semi"
            )
            has_conflict = not duplicates_df.isEmpty()
        else:
            has_conflict = any(
                v.mode != APPEND or not keep_appends for v in concurrent_versions
            )
        if has_conflict:
            raise ConcurrentWriteError(
                f"{self.path} was changed meanwhile by {concurrent_versions}"
            )
        folders.write_text(self.spark, f"{version_dir}/{SUCCESS_MARKER}")

    def _save(
        self, df: DataFrame, directory: str, partition_col: str | None = None
    ) -> None:
        """Write Parquet files without deleting anything or creating the success marker."""
        writer = df.write.mode("append").option(
            "maxRecordsPerFile", self.rows_per_file or 0
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(directory, partitionBy=partition_col)

    def _finished(self, versions: Iterable[Version]) -> VersionListing:
        """List only the directories of ``versions``, in one call, and return the committed ones."""
        if self._pinned is not None:
            return {v: self._pinned[v] for v in versions if v in self._pinned}
        listing: VersionListing = {version: set() for version in sorted(versions)}
        patterns = ",".join(
            f"{v.folder}/{'*' if self.by_date else '_*'}" for v in listing
        )
        for path in (
            folders.matching(self.spark, f"{self.path}/{{{patterns}}}")
            if listing
            else []
        ):
            listing[Version.of(path)].add(path.rpartition("/")[2])
        return {
            version: entries
            for version, entries in listing.items()
            if SUCCESS_MARKER in entries
        }

    def _bearing_on(
        self, dates: Collection[date] | None = None, without: str | None = None
    ) -> list[Version]:
        """Return the versions that may hold current rows for ``dates``, pruning mostly by name."""
        candidates = [version for version in self.begun() if version.label != without]
        for overwrite in (
            version for version in reversed(candidates) if version.mode == REPLACE
        ):
            if markers := self._finished([overwrite]).get(overwrite):
                candidates = [
                    version
                    for version in candidates
                    if not _supersedes(overwrite, markers, version)
                ]
                break
        if dates is None:
            return candidates
        date_range = (str(min(dates)), str(max(dates))) if dates else None
        return [
            version
            for version in candidates
            if date_range and _overlaps(version.span, *date_range)
        ]

    def _data_folders(self, version: Version, entries: set[str]) -> list[str]:
        """Return the version's partition directories, or its root directory if unpartitioned."""
        version_dir = f"{self.path}/{version.folder}"
        partitions = sorted(
            name for name in entries if name.startswith(f"{self.by_date}=")
        )
        return (
            [f"{version_dir}/{partition}" for partition in partitions]
            if self.by_date
            else [version_dir]
        )

    def _live_folders(
        self, versions: list[Version], dates: Collection[date] | None = None
    ) -> list[str]:
        active_dirs: dict[str, list[tuple[Version, str]]] = {}
        for version, entries in self._finished(versions).items():
            data_dirs = {
                d.rpartition("=")[2]: d for d in self._data_folders(version, entries)
            }
            for partition in {
                APPEND: [],
                REPLACE_DATES: data_dirs,
                REPLACE: active_dirs,
            }[version.mode]:
                previous = active_dirs.get(partition, [])
                active_dirs[partition] = [
                    pair
                    for pair in previous
                    if not _supersedes(version, entries, pair[0])
                ]
            for partition, directory in data_dirs.items():
                active_dirs.setdefault(partition, []).append((version, directory))
        selected = active_dirs if dates is None else {str(day) for day in dates}
        return [
            directory
            for partition in sorted(selected)
            for _, directory in active_dirs.get(partition, [])
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


def _supersedes(overwrite: Version, markers: set[str], other: Version) -> bool:
    return other.number < overwrite.number and other.unread_marker not in markers


def _overlaps(span: str, min_date: str, max_date: str) -> bool:
    start, _, end = span.partition("_")
    return not span or (start <= max_date and min_date <= end)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read the result back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
