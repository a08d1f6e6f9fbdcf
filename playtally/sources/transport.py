"""HTTP and replay transports for service requests. All of this code runs inside Spark tasks."""

import json
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = pa.schema(
    [
        ("entry_id", pa.int64()),
        ("seq", pa.int64()),
        ("appid", pa.int64()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("landed_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)

# Maximum rows per output batch, which limits the number of response bodies held in memory.
REPLIES_PER_BATCH = 500

# Matches a JSON string, plus the trailing colon if the string is a field name.
JSON_STRING_PATTERN = r'"((?:[^"\\]|\\.)*)"(\s*:)?'


class Request(NamedTuple):
    """A GET request and the input ``row`` it was built from."""

    url: str
    params: dict[str, str]
    timeout: float
    row: dict

    def __repr__(self) -> str:
        return f"Request({self.url!r}, parameters={sorted(self.params)})"


class Reply(NamedTuple):
    """A service response. Transports set ``fetched_at`` only to supply their own timestamp."""

    status: int | None
    body: str | None
    fetched_at: datetime | None = None


# A transport returns the response to a request, or raises if none is received.
Transport = Callable[[Request], Reply]


def over_http(request: Request) -> Reply:
    """Send the request over HTTP. Error statuses are returned as responses rather than raised."""
    separator = "&" if "?" in request.url else "?"
    url = f"{request.url}{separator}{urllib.parse.urlencode(request.params)}"
    deadline = time.monotonic() + request.timeout
    try:
        response = urllib.request.urlopen(url, timeout=request.timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    content = bytearray()
    with response:
        # The socket timeout applies per read, so slow responses also need an overall deadline.
        while chunk := response.read1():
            if time.monotonic() > deadline:
                raise TimeoutError
            content += chunk
    return Reply(response.status, content.decode("utf-8-sig", errors="replace"))


def from_recording(request: Request) -> Reply:
    """Replay the response stored in the ``recorded`` column of the request's row."""
    recorded = request.row["recorded"]
    if recorded is None:
        raise ConnectionError("Nothing was recorded for this id.")
    return Reply(**recorded)


def send_all(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    template: Request,
    id_parameter: str,
    pause: float,
    first_seq: int,
    senders: int,
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests sequentially, starting at most one every ``pause`` seconds.

    Each task starts ``seq`` at ``first_seq`` plus its partition id and increments it by
    ``senders``, the number of tasks, so values are unique across tasks.
    """
    seq = first_seq + TaskContext.get().partitionId()
    next_request_at = time.monotonic()
    for batch in batches:
        for offset in range(0, len(batch), REPLIES_PER_BATCH):
            output_rows = []
            for row in batch.slice(offset, REPLIES_PER_BATCH).to_pylist():
                if pause:
                    time.sleep(max(0.0, next_request_at - time.monotonic()))
                    next_request_at = time.monotonic() + pause
                params = {**template.params, id_parameter: str(row["appid"])}
                reply = send_request(
                    transport, template._replace(params=params, row=row)
                )
                output_rows.append(
                    {**row, **reply._asdict(), "seq": seq, "landed_at": _now()}
                )
                seq += senders
            yield pa.RecordBatch.from_pylist(output_rows, REPLY_SCHEMA)


def send_request(transport: Transport, request: Request) -> Reply:
    """Send one request and redact the API key. Transport errors yield a null status and body."""
    requested_at = _now()
    try:
        reply = transport(request)
    except Exception:
        # Discard the error message deliberately: it may contain the URL, including the API key.
        return Reply(None, None, requested_at)
    body = _redact_api_key(reply, request.params.get("key"))
    return Reply(reply.status, body, reply.fetched_at or requested_at)


def _redact_api_key(reply: Reply, api_key: str | None) -> str | None:
    """Return the body with the API key redacted, since error pages often echo the key or URL.

    A short key can also match by coincidence. In a valid player-count response, it is therefore
    redacted only inside JSON strings, leaving the count and the expected field names intact.
    """
    if not (api_key and reply.body):
        return reply.body
    url_encoded = (
        urllib.parse.quote_plus(api_key),
        urllib.parse.quote(api_key),
        urllib.parse.quote(api_key, safe=""),
    )
    key_variants = {
        api_key,
        *url_encoded,
        json.dumps(api_key)[1:-1],
        api_key.replace("/", "\\/"),
    }
    pattern = "|".join(map(re.escape, sorted(key_variants, key=len, reverse=True)))
    if not re.search(pattern, reply.body):
        return reply.body
    placeholder = "***" if api_key in "[hidden]" else "[hidden]"

    def redact_json_string(match: re.Match) -> str:
        if match[2] and match[1] in ("response", "player_count", "result"):
            return match[0]
        return f'"{re.sub(pattern, placeholder, match[1])}"{match[2] or ""}'

    if _has_player_count(reply):
        return re.sub(JSON_STRING_PATTERN, redact_json_string, reply.body)
    return re.sub(pattern, placeholder, reply.body)


def _has_player_count(reply: Reply) -> bool:
    try:
        player_count = json.loads(reply.body)["response"]["player_count"]
        return reply.status < 400 and type(player_count) is int
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def _now() -> datetime:
    return datetime.now(timezone.utc)
