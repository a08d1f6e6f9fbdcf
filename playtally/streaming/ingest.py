"""Streaming ingestion."""

from pyspark.sql import DataFrame

from playtally.ingest.batch import ARRIVAL_ORDERING, ingest
from playtally.ingest.responses import filter_by_origin
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.store import Store
from playtally.streaming.job import StreamJob


class StreamIngest(StreamJob):
    """Ingests games, genres and samples into the store as their responses land.

    Both services share one query, so a count is never processed ahead of game details that landed
    before it. Responses are applied in ``landed_at`` order. As long as they also arrive in that
    order, the result does not depend on batch boundaries.
    """

    name = "ingest"
    rereads_batch = False

    def __init__(self, store: Store, zone: str | None = None):
        super().__init__(store)
        self.zone = zone

    def apply(self, batch_df: DataFrame, label: str) -> None:
        details_df = filter_by_origin(batch_df, DETAILS_ORIGIN)
        counts_df = filter_by_origin(batch_df, COUNTS_ORIGIN)
        ingest(self.store, details_df, counts_df, ARRIVAL_ORDERING, self.zone, label)
