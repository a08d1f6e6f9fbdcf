"""Tests for the details and count services, using fake transports that need no network."""

import http.client
import io
import json
import time
import urllib.error
from pathlib import Path
from types import SimpleNamespace

import pytest

from playtally.sources import services
from playtally.sources.transport import Reply, Request, send_request, over_http
from tests.tables import count_body, make_df, game, collect_rows, sorted_rows

# Dummy API key and endpoint.
API_KEY = "not/a real key"
URL = "https://service.invalid/v1"


def entries(spark, *appids):
    return make_df(
        spark, "tracked_apps", [(n, appid, None) for n, appid in enumerate(appids)]
    )


@pytest.mark.parametrize("key", [None, ""])
def test_count_service_requires_api_key(key):
    with pytest.raises(services.MissingApiKeyError):
        services.count_service(URL, key)


def test_fetch_polls_every_entry_and_records_failures_as_rows(spark, store):
    api_key = API_KEY

    def transport(request):
        assert (
            request.params.keys() == {"key", "appid"}
            and request.params["key"] == api_key
        )
        if request.params["appid"] == "2":
            raise TimeoutError(f"no answer for {request.params}")
        return Reply(
            429 if request.params["appid"] == "3" else 200, f"after {request.timeout}"
        )

    service = services.count_service(URL, API_KEY, transport=transport, timeout=2.5)
    responses_df = services.fetch(
        service, entries(spark, 1, 2, 3, None, 1), store.landing, "run"
    )
    assert sorted_rows(
        services.with_outcome(responses_df), "entry_id", "appid", "body", "outcome"
    ) == [
        (0, 1, "after 2.5", "ok"),
        (1, 2, None, "transport_error"),
        (2, 3, "after 2.5", "http_error"),
        (4, 1, "after 2.5", "ok"),
    ]
    assert responses_df.where("fetched_at <= landed_at").count() == 4
    request = Request(URL, {"key": API_KEY}, 1, {})
    assert API_KEY not in repr([collect_rows(store.landing.read()), service, request])


def test_resumed_run_fetches_only_missing_details(spark, store, tmp_path):
    log_path = str(tmp_path / "requests.log")

    def transport(request):
        with open(log_path, "a") as file:
            file.write(json.dumps(request.params) + "\n")
        return Reply(200, "{}")

    service = services.details_service(URL, transport=transport)
    games_df = make_df(spark, "game_information", [game(9)])
    for appids in [(1, 1, 2, 9), (1, 2, 3, 9)]:
        entries_df = entries(spark, *appids)
        responses_df = services.fetch_missing_details(
            service, entries_df, games_df, store.landing, "run"
        )
    assert (
        sorted_rows(responses_df, "appid")
        == sorted_rows(responses_df, "appid")
        == [(1,), (2,), (3,)]
    )
    assert responses_df.select("seq").distinct().count() == 3
    assert sorted(Path(log_path).read_text().splitlines()) == [
        f'{{"appids": "{n}"}}' for n in (1, 2, 3)
    ]


def test_failed_fetch_keeps_already_landed_batches(spark, store, tmp_path):
    log_path = str(tmp_path / "requests.log")

    def transport(request):
        with open(log_path, "a") as file:
            file.write("x")
            if file.tell() == 30:
                raise SystemExit("the executor is gone")
        return Reply(200, "{}")

    limits = {"concurrent_requests": 1, "requests_per_landing": 10}
    service = services.details_service(URL, transport=transport, **limits)
    with pytest.raises(Exception, match="the executor is gone"):
        services.fetch(service, entries(spark, *range(30)), store.landing, "run")
    num_landed = store.landing.read().count()
    responses_df = services.fetch(
        service, entries(spark, *range(30)), store.landing, "run"
    )
    assert sorted_rows(responses_df, "appid") == [(appid,) for appid in range(30)]
    assert 0 < num_landed < 30 and len(Path(log_path).read_text()) == 60 - num_landed


def test_fetch_respects_concurrency_and_rate_limits(spark, store):
    def transport(request):
        start_time = time.time()
        time.sleep(0.03)
        return Reply(200, json.dumps([start_time, time.time()]))

    limits = {"concurrent_requests": 2, "requests_per_second": 20}
    service = services.details_service(URL, transport=transport, **limits)
    responses_df = services.fetch(
        service, entries(spark, *range(30)), store.landing, "run"
    )
    intervals = sorted(
        json.loads(body) for (body,) in collect_rows(responses_df, "body")
    )
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )
    assert intervals[-1][0] - intervals[0][0] >= (30 - 2) / 20 - 0.01


def make_http_response(status: int, body: bytes) -> http.client.HTTPResponse:
    stream = io.BufferedReader(io.BytesIO(b"HTTP/1.1 %d X\r\n\r\n%s" % (status, body)))
    response = http.client.HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
    response.begin()
    return response


def test_http_transport_encodes_params_and_reads_full_body(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return make_http_response(200, ("é" * 100_000).encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    response = over_http(
        Request(f"{URL}?format=json", {"key": API_KEY, "appid": "7"}, 3, {})
    )
    assert response == Reply(200, "é" * 100_000)
    assert calls == [(f"{URL}?format=json&key=not%2Fa+real+key&appid=7", 3)]


def test_http_error_returns_response_with_api_key_redacted(monkeypatch):
    def fake_urlopen(url, timeout):
        error_response = make_http_response(
            403, f"{API_KEY} may not see {url}".encode()
        )
        raise urllib.error.HTTPError(
            url, 403, "Forbidden", error_response.headers, error_response
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    response = send_request(over_http, Request(URL, {"key": API_KEY}, 3, {}))
    assert response[:2] == (403, f"[hidden] may not see {URL}?key=[hidden]")


@pytest.mark.parametrize("key", ["1", "d", "twelve-chars", "0123456789abcdef" * 2])
def test_fetch_redacts_api_key_of_any_length_without_corrupting_counts(
    spark, store, key
):
    plain_body = count_body(1101)
    key_echo_template = '{"query":"key=%s","response":{"player_count":11}}'
    responses_by_appid = {
        "1": (403, f"no {key}!"),
        "2": (200, plain_body),
        "3": (200, key_echo_template % key),
    }
    service = services.count_service(
        URL,
        key,
        transport=lambda request: Reply(*responses_by_appid[request.params["appid"]]),
    )
    services.fetch(service, entries(spark, 1, 2, 3), store.landing, "run")
    mask = "***" if key == "d" else "[hidden]"
    landed_rows = sorted_rows(store.landing.read(), "appid", "body")
    assert landed_rows == [
        (1, f"no {mask}!"),
        (2, plain_body),
        (3, key_echo_template % mask),
    ]


def test_http_transport_raises_when_response_exceeds_timeout(monkeypatch):
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: make_http_response(200, b"{}")
    )
    with pytest.raises(TimeoutError):
        over_http(Request(URL, {}, 0, {}))
