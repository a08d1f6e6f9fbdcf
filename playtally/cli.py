"""Command-line interface."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from zoneinfo import available_timezones

from pyspark.sql import DataFrame

from playtally.ingest.batch import ingest
from playtally.ingest.responses import filter_by_origin, union_with_origin
from playtally.ingest.retry import retry_counts
from playtally.maintenance import (
    archive,
    backup,
    catalogue,
    compaction,
    removal,
    samples,
)
from playtally.maintenance.rollup import Rollup
from playtally.maintenance.zones import migrate_to_timezone
from playtally.plans.catch_up import catch_up
from playtally.plans.dashboard import publish_reports
from playtally.plans.list_cleaning import clean_list
from playtally.plans.polling import Poller
from playtally.plans.recheck import recheck_details
from playtally.plans.tracked_run import load_tracked_ids, run_tracked_list
from playtally.registry import all_queries
from playtally.reports import charts
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.session import build_session
from playtally.sources import services
from playtally.sources.dataset import Dataset
from playtally.store import Store
from playtally.store.layout import TimeZoneMismatchError
from playtally.store.table import ConcurrentWriteError
from playtally.streaming.boards import GameDailyShare, LiveGameBoard
from playtally.streaming.feeds import PriceChanges, RecordAlerts
from playtally.streaming.ingest import StreamIngest
from playtally.streaming.outages import OutageSessions
from playtally.streaming.replay import replay
from playtally.streaming.windows import (
    FirstSamplePerHour,
    GenreHourlyTotals,
    SlidingDayAverage,
)

# Read the API key from the environment to keep it out of process listings and shell history.
SERVICE_KEY_ENV_VAR = "PLAYTALLY_SERVICE_KEY"

LIVE_VIEWS = {
    FirstSamplePerHour.name: FirstSamplePerHour,
    GameDailyShare.name: lambda store: GameDailyShare(store, store.samples.read()),
    GenreHourlyTotals.name: GenreHourlyTotals,
    LiveGameBoard.name: LiveGameBoard,
    OutageSessions.name: OutageSessions,
    PriceChanges.name: lambda store: PriceChanges(store, store.games.read()),
    RecordAlerts.name: lambda store: RecordAlerts(store, store.samples.read()),
    SlidingDayAverage.name: SlidingDayAverage,
}

Arguments = argparse.Namespace


def _validate_timezone(name: str) -> str:
    if name != "UTC" and name not in available_timezones():
        raise argparse.ArgumentTypeError(
            f"{name} is not a time zone like Europe/Stockholm"
        )
    return name


def _open_store(arguments: Arguments) -> Store:
    store = Store(build_session(), arguments.store)
    store.create()
    return store


def _responses(arguments: Arguments) -> Dataset:
    return Dataset(build_session(), arguments.responses or arguments.store)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _show_group_counts(result: DataFrame, *columns: str) -> None:
    result.groupBy(*columns).count().orderBy(*columns).show(truncate=False)


def _get_limit_options(arguments: Arguments) -> dict:
    names = ("timeout", "concurrent_requests", "requests_per_second")
    return {name: getattr(arguments, name) for name in names}


def _run_track(arguments: Arguments) -> None:
    """Poll the details and player-count services for each id in a CSV list and store new rows."""
    limits = _get_limit_options(arguments)
    options = {
        "zone": arguments.zone,
        "skip_stored_details": arguments.skip_stored_details,
    }
    clients = (
        services.details_service(arguments.details_url, **limits),
        services.count_service(
            arguments.count_url, os.environ.get(SERVICE_KEY_ENV_VAR), **limits
        ),
    )
    if arguments.hourly:
        Poller(
            _open_store(arguments), arguments.list, *clients, **options
        ).start().awaitTermination()
        return
    report = run_tracked_list(
        build_session(),
        arguments.list,
        arguments.store,
        *clients,
        run=arguments.run,
        **options,
    )
    _show_group_counts(report, "game_outcome", "sample_outcome")


def _load(arguments: Arguments) -> None:
    """Initialize a store from an existing tracker's Parquet tables."""
    store = _open_store(arguments)
    dataset = Dataset(build_session(), arguments.data)
    store.clock(arguments.zone)
    store.load(games=dataset.games, genres=dataset.genres, samples=dataset.samples)


def _run_ingest(arguments: Arguments) -> None:
    """Ingest landed responses into a store as a single batch."""
    store = _open_store(arguments)
    dataset = _responses(arguments)
    landed = (
        filter_by_origin(store.landing.read(), origin)
        for origin in (DETAILS_ORIGIN, COUNTS_ORIGIN)
    )
    responses = (dataset.details, dataset.counts) if arguments.responses else landed
    batch_label = ingest(store, *responses, zone=arguments.zone)
    for name in ("games", "genres", "samples", "rejects"):
        print(f"{name} added: {getattr(store, name).written_by(batch_label).count()}")


def _run_catch_up(arguments: Arguments) -> None:
    """Ingest landed responses for all pending hourly runs and show the latest runs."""
    store = _open_store(arguments)
    dataset = _responses(arguments)
    extra_responses = (dataset.details, dataset.counts) if arguments.responses else ()
    run_log = catch_up(
        store, *extra_responses, until=datetime.now(timezone.utc), zone=arguments.zone
    )
    _write_or_show(run_log.orderBy("run_at", ascending=False), arguments)


def _run_stream(arguments: Arguments) -> None:
    """Run the streaming ingest or a live view on a store's landing table."""
    store = _open_store(arguments)
    is_ingest = arguments.job == StreamIngest.name
    job = (
        StreamIngest(store, arguments.zone)
        if is_ingest
        else LIVE_VIEWS[arguments.job](store)
    )
    if arguments.backfill:
        backfill = Dataset(store.spark, arguments.backfill)
        replay(
            job, union_with_origin(backfill.details, backfill.counts), by="landed_at"
        )
    job.start(arguments.every).awaitTermination()


def _run_publish(arguments: Arguments) -> None:
    """Publish the four charts and the daily summary as tables in the store."""
    store = _open_store(arguments)
    publish_reports(store)
    samples.DailySummary(store).refresh()


def _run_update_catalogue(arguments: Arguments) -> None:
    """Upsert games and sync genres from the latest details responses."""
    store = _open_store(arguments)
    dataset = _responses(arguments)
    _show_group_counts(catalogue.upsert_games(store, dataset.details), "outcome")
    _show_group_counts(catalogue.sync_genres(store, dataset.details), "outcome")


def _run_reload(arguments: Arguments) -> None:
    """Rebuild the samples table for the dates covered by the responses."""
    store = _open_store(arguments)
    dataset = _responses(arguments)
    dates = samples.reload_dates(store, dataset.counts, arguments.zone)
    _write_or_show(dates.where("replaced").orderBy("sample_date"), arguments)


def _run_compact(arguments: Arguments) -> None:
    """Compact a store's small files and list the superseded folders that can be expired."""
    store = _open_store(arguments)
    for table in (
        store.games,
        store.genres,
        store.samples,
        store.rejects,
        store.landing,
    ):
        compaction.compact(table, arguments.file_mb * 2**20)
        for folder in table.superseded_folders():
            print(folder)


def _run_retry(arguments: Arguments) -> None:
    """Reprocess quarantined counts whose game is now in the catalogue."""
    _show_group_counts(retry_counts(_open_store(arguments)), "outcome")


def _run_recheck(arguments: Arguments) -> None:
    """Refetch details for every tracked id and report stale catalogue entries."""
    store = _open_store(arguments)
    service = services.details_service(
        arguments.details_url, **_get_limit_options(arguments)
    )
    _show_group_counts(
        recheck_details(store, service, load_tracked_ids(store, arguments.list)),
        "outcome",
    )


def _run_clean_list(arguments: Arguments) -> None:
    """Write a copy of the tracked list without entries that cannot be polled or waste requests."""
    dataset = Dataset(build_session(), arguments.data)
    findings = clean_list(
        arguments.list, dataset.details, dataset.counts, dataset.games, arguments.to
    )
    _show_group_counts(findings, "finding")


def _run_remove_untracked(arguments: Arguments) -> None:
    """Move games that are not in the CSV list to the store's archive."""
    store = _open_store(arguments)
    removal.remove_untracked(store, load_tracked_ids(store, arguments.list))
    _show_group_counts(removal.summarize_removal_status(store), "outcome")


def _run_archive(arguments: Arguments) -> None:
    """Move old responses from the landing table to the archive."""
    archive.archive_responses(_open_store(arguments), arguments.keep_days)


def _run_roll_up(arguments: Arguments) -> None:
    """Roll up old samples into summaries that produce the same four charts."""
    Rollup(_open_store(arguments)).run(arguments.keep_days)


def _run_move_zone(arguments: Arguments) -> None:
    """Permanently migrate a store from UTC to a local time zone."""
    migrate_to_timezone(_open_store(arguments), arguments.to)


def _run_export(arguments: Arguments) -> None:
    """Export games, genres, samples and rolled-up summaries as CSV files."""
    backup.export_store(_open_store(arguments), arguments.to)


def _run_restore(arguments: Arguments) -> None:
    """Restore rows from exported CSV files into a store."""
    rejects = backup.restore_store(
        _open_store(arguments), arguments.files, arguments.zone
    )
    _show_group_counts(rejects, "table_name", "reason")


def _run_chart(arguments: Arguments) -> None:
    """Compute one chart, optionally filtered by game name or genre."""
    dataset = Dataset(build_session(), arguments.data)
    history = Rollup(Store(dataset.spark, dataset.folder)).history(dataset.samples)
    genres = dataset.genres if arguments.chart == "genre" else None
    builders = charts.make_chart_builders(
        dataset.games, genres, *history, arguments.only
    )
    _write_or_show(builders[arguments.chart](), arguments)


def _run_query(arguments: Arguments) -> None:
    """Run a built-in query. The input folder is never modified."""
    _write_or_show(
        all_queries()[arguments.name](build_session(), arguments.data), arguments
    )


def _run_list_queries(arguments: Arguments) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    (
        store_opts,
        data_opts,
        response_opts,
        zone_opts,
        output_opts,
        list_opts,
        request_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    store_opts.add_argument("--store", required=True, help="folder of the store")
    data_opts.add_argument(
        "--data", required=True, help="a store, or a folder of <table>.parquet"
    )
    response_opts.add_argument(
        "--responses",
        help="folder with raw_details and raw_counts; default: the store's landing",
    )
    zone_opts.add_argument(
        "--zone",
        type=_validate_timezone,
        help="clock of a new store; an old one keeps its own",
    )
    output_opts.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=40, help="rows to show without --output"
    )
    list_opts.add_argument(
        "--list", required=True, help="CSV file with a column named appid"
    )
    request_opts.add_argument("--details-url", required=True)
    request_opts.add_argument(
        "--timeout", type=float, default=10, help="seconds per request"
    )
    request_opts.add_argument("--concurrent-requests", type=int, default=4)
    request_opts.add_argument(
        "--requests-per-second", type=float, default=10, help="0 for no limit"
    )

    parser = argparse.ArgumentParser(
        prog="playtally", description="Track game player counts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    track = add_command(
        "track", _run_track, store_opts, zone_opts, list_opts, request_opts
    )
    track.add_argument(
        "--count-url", required=True, help=f"needs a key in ${SERVICE_KEY_ENV_VAR}"
    )
    track.add_argument(
        "--skip-stored-details",
        action="store_true",
        help="ask for details of new games only",
    )
    run_mode = track.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--hourly", action="store_true", help="repeat at every full UTC hour"
    )
    run_mode.add_argument(
        "--run", help="name of this run; repeat it to resume a stopped run"
    )

    add_command("load", _load, store_opts, data_opts, zone_opts)
    add_command("ingest", _run_ingest, store_opts, response_opts, zone_opts)
    add_command(
        "catch-up", _run_catch_up, store_opts, response_opts, zone_opts, output_opts
    )
    stream = add_command("stream", _run_stream, store_opts, zone_opts)
    stream.add_argument("job", choices=[StreamIngest.name, *LIVE_VIEWS])
    stream.add_argument(
        "--every", help="an interval like '1 hour'; default: stop when caught up"
    )
    stream.add_argument(
        "--backfill", help="first land and replay the responses in this folder"
    )
    add_command("publish", _run_publish, store_opts)
    add_command("update-catalogue", _run_update_catalogue, store_opts, response_opts)
    add_command(
        "reload", _run_reload, store_opts, response_opts, zone_opts, output_opts
    )
    add_command("compact", _run_compact, store_opts).add_argument(
        "--file-mb", type=int, default=128
    )
    add_command("retry", _run_retry, store_opts)
    add_command("recheck", _run_recheck, store_opts, list_opts, request_opts)
    output_dir_kwargs = {"required": True, "help": "a new folder"}
    add_command("clean-list", _run_clean_list, data_opts, list_opts).add_argument(
        "--to", **output_dir_kwargs
    )
    add_command("remove-untracked", _run_remove_untracked, store_opts, list_opts)
    add_command("archive", _run_archive, store_opts).add_argument(
        "--keep-days", type=int, default=7
    )
    add_command("roll-up", _run_roll_up, store_opts).add_argument(
        "--keep-days", type=int, default=14
    )
    add_command("move-zone", _run_move_zone, store_opts).add_argument(
        "--to", type=_validate_timezone, required=True
    )
    add_command("export", _run_export, store_opts).add_argument(
        "--to", **output_dir_kwargs
    )
    add_command("restore", _run_restore, store_opts, zone_opts).add_argument(
        "--files", required=True
    )

    chart = add_command("chart", _run_chart, data_opts, output_opts)
    chart.add_argument("chart", choices=["hour", "game", "weekday", "genre"])
    chart.add_argument(
        "--only", nargs="*", metavar="VALUE", help="genres for genre, else names"
    )
    query = add_command("query", _run_query, data_opts, output_opts)
    query.add_argument("name", choices=list(all_queries()), metavar="name")
    add_command("queries", _run_list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except services.MissingApiKeyError as error:
        parser.exit(1, f"{error} Set {SERVICE_KEY_ENV_VAR}.\n")
    except (TimeZoneMismatchError, ConcurrentWriteError) as error:
        parser.exit(1, f"{error}\n")
