"""Landing table for raw responses, with commit marker files ("tickets") for streaming readers.

Spark's file source would pick up files from uncommitted writes, so streams instead watch a folder
with one marker file per committed append. Each marker is padded in proportion to the size of its
append, which lets Spark's ``maxBytesPerTrigger`` option limit the micro-batch size.
"""

import logging
import time
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally import folders, schemas
from playtally.functions.clock import to_utc_date
from playtally.store.table import APPEND, Table, Version

logger = logging.getLogger(__name__)

# Bytes of appended data per byte of marker padding. Every marker also has a one-byte base size.
TICKET_SCALE = 2**16

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingZone(Table):
    """Raw responses from both services, including duplicates, partitioned by landing date."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int | None = None
    ):
        sort_cols = ("origin", "seq")
        super().__init__(
            spark,
            path,
            schemas.LANDED_RESPONSE_SCHEMA,
            sort_cols,
            "landing_date",
            rows_per_file,
        )
        self.tickets = f"{self.path}/tickets"

    def land(
        self,
        responses_df: DataFrame,
        label: str | None = None,
        dates: Collection[date] | None = None,
    ) -> None:
        """Append ``responses_df`` as a single commit that becomes visible to streams atomically."""
        dated_df = responses_df.withColumn("landing_date", to_utc_date("landed_at"))
        self.append(dated_df, label, arranged=True, dates=dates)
        self.issue_tickets()

    def issue_tickets(self) -> None:
        """Write a marker for each committed append that lacks one, e.g. after a writer crash."""
        folders.make_dirs(self.spark, self.tickets)
        marked_versions = set(
            map(Version.of, folders.matching(self.spark, f"{self.tickets}/version=*"))
        )
        pending_versions = [
            v for v in self.begun() if v.mode == APPEND and v not in marked_versions
        ]
        for version in self.versions(pending_versions):
            marker_size = (
                1
                + folders.size(self.spark, f"{self.path}/{version.folder}")
                // TICKET_SCALE
            )
            folders.write_text(
                self.spark, f"{self.tickets}/{version.folder}", "." * marker_size
            )
            # Streams order files by modification time in milliseconds, so avoid ties.
            time.sleep(0.01)

    def ticket_stream(self, batch_bytes: int) -> DataFrame:
        """Stream markers in commit order; a batch has one append or all that fit ``batch_bytes``."""
        self.issue_tickets()
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        max_marker_bytes = max(1, batch_bytes // TICKET_SCALE)
        return reader.load(self.tickets, maxBytesPerTrigger=max_marker_bytes).select(
            "path"
        )

    def redeem(self, markers_df: DataFrame) -> DataFrame:
        """Read the responses referenced by a micro-batch of commit markers."""
        batch_versions = [Version.of(marker.path) for marker in markers_df.collect()]
        if expired_versions := {*batch_versions} - {*self.versions(batch_versions)}:
            logger.warning(
                "These landings were expired before a stream read them: %s",
                expired_versions,
            )
        return self.written_in(batch_versions).drop("entry_id", "landing_date")
