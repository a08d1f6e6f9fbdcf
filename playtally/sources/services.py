"""Call a web service from the executors for many app ids and write to the landing table.

Requests are side effects that Spark would repeat whenever it recomputes a plan. Responses are
therefore persisted first, and all downstream steps read them from the landing table.
"""

import math
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import MIN_ERROR_STATUS
from playtally.operators.joins import skew_join
from playtally.runtime import checkpoint_to_shared_folder, split_into_parts
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN, RESPONSE_SCHEMA
from playtally.sources.tracked_list import distinct_ids
from playtally.sources.transport import (
    Request,
    Transport,
    from_recording,
    over_http,
    send_all,
)
from playtally.store.landing import LandingZone

# Each write to the landing table assigns ``seq`` values from its own block of this size.
SEQ_BLOCK_SIZE = 2**40

# A long-running poll commits in batches of about this many seconds, so an interruption loses only
# the current batch. The second value is the request latency assumed when there is no rate limit.
SECONDS_PER_LANDING = 300
QUICK_REQUEST_SECONDS = 0.01


class MissingApiKeyError(ValueError):
    """Raised when the player-count service is configured without an API key."""


@dataclass(frozen=True)
class Service:
    """Endpoint, transport, and concurrency and rate limits for a web service."""

    origin: str
    url: str
    id_parameter: str
    key: str | None = field(default=None, repr=False)
    transport: Transport = over_http
    timeout: float = 10.0
    concurrent_requests: int = 4
    requests_per_second: float | None = None
    requests_per_landing: int | None = None
    recording: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.origin == COUNTS_ORIGIN and not self.key:
            raise MissingApiKeyError("The player-count service needs a key.")

    @property
    def part_size(self) -> float:
        """The target number of requests per write to the landing table."""
        rate = (
            self.requests_per_second or self.concurrent_requests / QUICK_REQUEST_SECONDS
        )
        return self.requests_per_landing or max(1.0, rate * SECONDS_PER_LANDING)

    def replaying(self, responses_df: DataFrame) -> "Service":
        """Return a copy with the same limits that replays ``responses_df`` (max one per app)."""
        recorded_col = F.struct("status", "body", "fetched_at").alias("recorded")
        recording_df = responses_df.select("appid", recorded_col)
        return replace(self, transport=from_recording, recording=recording_df)


def details_service(url: str, **options) -> Service:
    """Configure the game-details service, which takes the app id in the ``appids`` parameter."""
    return Service(DETAILS_ORIGIN, url, "appids", **options)


def count_service(url: str, key: str | None, **options) -> Service:
    """Configure the player-count service, which takes ``key`` and ``appid`` parameters."""
    return Service(COUNTS_ORIGIN, url, "appid", key, **options)


def fetch(
    service: Service, requests_df: DataFrame, landing: LandingZone, run_id: str
) -> DataFrame:
    """Send one request per row, persist the responses, and return all responses for ``run_id``.

    ``requests_df`` must have an ``appid`` column and may have an ``entry_id``. Rows already written
    by an earlier attempt of the same run are skipped. Requests with no response get a null status.
    """
    label = f"{run_id}-{service.origin}"
    key_cols = [name for name in ("entry_id", "appid") if name in requests_df.columns]
    valid_df = requests_df.where(F.col("appid").isNotNull()).select(*key_cols)
    pending_df = valid_df.join(landing.written_by(label), key_cols, "left_anti")
    if service.recording is not None:
        pending_df = skew_join(
            pending_df, service.recording, "appid", None if len(key_cols) > 1 else []
        )
    pending_df = checkpoint_to_shared_folder(pending_df)
    num_batches = math.ceil(pending_df.count() / service.part_size)
    for batch_df in split_into_parts(
        pending_df, F.pmod(F.xxhash64(*key_cols), F.lit(num_batches)), num_batches
    ):
        responses_df = _send_requests(
            service, batch_df, key_cols, landing.next_number()
        )
        today = datetime.now(timezone.utc).date()
        candidate_dates = [today + timedelta(days=offset) for offset in (-1, 0, 1, 2)]
        landing.land(
            responses_df.withColumn("origin", F.lit(service.origin)),
            label,
            candidate_dates,
        )
    return landing.written_by(label).drop("origin", "landing_date")


def _send_requests(
    service: Service, requests_df: DataFrame, key_cols: list[str], seq_block: int
) -> DataFrame:
    """Return a lazy DataFrame of responses. Each evaluation sends the requests."""
    # Each task sends requests sequentially, so the partition count caps the concurrency.
    num_partitions = service.concurrent_requests
    params = {"key": service.key} if service.key else {}
    send_partition = partial(
        send_all,
        transport=service.transport,
        template=Request(service.url, params, service.timeout, {}),
        id_parameter=service.id_parameter,
        pause=(
            num_partitions / service.requests_per_second
            if service.requests_per_second
            else 0.0
        ),
        first_seq=seq_block * SEQ_BLOCK_SIZE,
        senders=num_partitions,
    )
    return requests_df.repartition(num_partitions, *key_cols).mapInArrow(
        send_partition, f"entry_id bigint, {RESPONSE_SCHEMA}"
    )


def fetch_missing_details(
    service: Service,
    entries_df: DataFrame,
    games_df: DataFrame,
    landing: LandingZone,
    run_id: str,
) -> DataFrame:
    """Fetch details for each distinct app id in ``entries_df`` that is not in ``games_df``."""
    missing_df = distinct_ids(entries_df).join(
        games_df, F.col("appid") == F.col("game_id"), "left_anti"
    )
    return fetch(service, missing_df, landing, run_id)


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``ok``, ``http_error`` or ``transport_error``."""
    outcome = (
        F.when(F.col("status").isNull(), "transport_error")
        .when(F.col("status") >= MIN_ERROR_STATUS, "http_error")
        .otherwise("ok")
    )
    return responses_df.withColumn("outcome", outcome)
