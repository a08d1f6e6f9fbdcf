"""A Spark data source that reads and writes WARC archives.

    load(spark, folder).where("record_type = 'response'")

    register(spark)
    records.write.format("warc").mode("append").save(folder)

Filters on header columns are pushed down and evaluated before a record's block is read. Blocks are
skipped for non-matching records, and for all records if the schema has neither ``http_headers`` nor
``payload``. Paths are opened with ``pyarrow.fs``, so they may be local, on HDFS or in an object
store.

Read options: ``partitionBytes``, and ``ignoreDamage`` to keep a corrupt file's records up to the
point of corruption instead of failing. Write options: ``fileBytes`` and ``compression``
(gzip, none).
"""

import heapq
import io
import math
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.warc_records import BLANK_LINE, CorruptArchiveError, RecordReader
from playtally.llm.warc_records import encode_record, gzip_member

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

# ``headers`` holds all remaining headers, keyed by lowercase name.
HEADERS_SCHEMA = (
    f"{', '.join(f'{name} string' for name in HEADER_COLUMNS)}, "
    "content_length long, headers map<string, string>, file string"
)
SCHEMA = f"{HEADERS_SCHEMA}, http_headers string, payload binary"

# A batch is emitted once it reaches ``BATCH_BYTES``; each row counts as at least ``ROW_BYTES``.
BATCH_BYTES, ROW_BYTES = 2**22, 2**10

FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, values: value in values or (None if None in values else False),
}


def register(spark: SparkSession) -> None:
    """Register the "warc" format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def load(spark: SparkSession, path: str, schema: str = SCHEMA, **options) -> DataFrame:
    """Load the records of one archive, or of all archives under a folder.

    Call this separately for each differently filtered scan in a query: Spark 4.1 keeps a single set
    of pushed filters per load of a Python source and would reuse it on both sides of a join or
    union.
    """
    register(spark)
    records = spark.read.load(path, "warc", schema, **options)
    # Always true. An unfiltered scan would inherit the previous query's pushed filters.
    return records.where(records["file"].isNotNull())


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError('Archives are never overwritten; use the mode "append".')
        return WarcWriter(self.options)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path)
    )


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 2**27))
        self.ignore_damage = options.get("ignoreDamage", "false").lower() == "true"
        self.schema = schema
        self.filters = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [f for f in filters if _filter_to_predicate(f)]
        return [f for f in filters if not _filter_to_predicate(f)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack the archives, largest first, into partitions of about ``partitionBytes``."""
        filesystem, root = _resolve_filesystem(self.path)
        archives = [filesystem.get_file_info(root)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                info for info in entries if info.path.endswith((".warc", ".warc.gz"))
            ]
            archives = [info for info in archives if info.is_file]
        target_partitions = math.ceil(
            sum(info.size for info in archives) / self.partition_bytes
        )
        bins = [
            (0, index, [])
            for index in range(max(1, min(target_partitions, len(archives))))
        ]
        for archive in sorted(archives, key=lambda info: (-info.size, info.path)):
            size, index, paths = bins[0]
            paths.append(archive.path)
            heapq.heapreplace(bins, (size + archive.size, index, paths))
        return [ds.InputPartition(paths) for _, _, paths in bins]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self.path)
        schema = to_arrow_schema(self.schema)
        rows = []
        buffered_bytes = 0
        for path in partition.value:
            for row in self._rows(filesystem, path):
                rows.append(row)
                buffered_bytes += ROW_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        predicates = [_filter_to_predicate(f) for f in self.filters]
        needs_block = not {"http_headers", "payload"}.isdisjoint(self.schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), 2**18) as file:
            reader = RecordReader(file)
            try:
                while (headers := reader.next_headers()) is not None:
                    row = {**_headers_to_columns(headers), "file": path}
                    is_match = all(predicate(row) for predicate in predicates)
                    if is_match and needs_block:
                        row.update(
                            _split_http_block(reader.read_block(), row["content_type"])
                        )
                    else:
                        reader.skip_block()
                    if is_match:
                        yield row
            except CorruptArchiveError as error:
                if not self.ignore_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error


def _headers_to_columns(headers: dict[str, str]) -> dict:
    row = {
        column: headers.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    return {
        **row,
        "content_length": int(headers.pop("content-length")),
        "headers": headers,
    }


def _split_http_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, _, payload = block.partition(BLANK_LINE)
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _filter_to_predicate(condition: ds.Filter) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a predicate on header columns, or return None if it is unsupported.

    The predicate follows SQL three-valued logic and returns None for unknown.
    """
    if isinstance(condition, ds.Not):
        inner = _filter_to_predicate(condition.child)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    column, *nested = condition.attribute
    if nested or column not in (*HEADER_COLUMNS, "content_length", "file"):
        return None
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return lambda row: row[column] == condition.value
    if compare := FILTER_OPERATORS.get(type(condition)):
        return lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    return None


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes temporary files and renames them on commit, so readers never see failed attempts."""

    PENDING = ".pending"

    def __init__(self, options: dict):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", 2**27))
        self.suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        records, paths = self._records(batches), []
        for first_record in records:
            paths.append(f"{folder}/{uuid.uuid4().hex}{self.suffix}")
            with filesystem.open_output_stream(
                paths[-1] + self.PENDING, None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        for message in messages:
            for path in message.paths:
                filesystem.move(path + self.PENDING, path)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    record = _encode_row(row)
                    yield gzip_member(record) if self.suffix.endswith(".gz") else record


def _encode_row(row: dict) -> bytes:
    headers = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
    headers += row.get("headers") or []
    block = row.get("payload") or b""
    if row.get("http_headers") is not None:
        block = row["http_headers"].encode("latin-1", "replace") + BLANK_LINE + block
    return encode_record(
        [(name, value) for name, value in headers if value is not None], block
    )
