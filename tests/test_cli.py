"""Test the CLI using the shared test Spark session."""

import shlex
import shutil
from collections import Counter

import pytest

from playtally import cli
from tests.tables import (
    timestamp_at,
    count,
    details,
    game,
    sample,
    sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line: str) -> str:
        cli.main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def test_missing_service_key_fails_fast(run, monkeypatch, capsys, tmp_path):
    monkeypatch.delenv(cli.SERVICE_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        run(
            f"track --store {tmp_path}/store --list none.csv --details-url a --count-url b"
        )
    assert (
        exc_info.value.code == 1 and cli.SERVICE_KEY_ENV_VAR in capsys.readouterr().err
    )
    assert list(tmp_path.iterdir()) == []


def test_lists_queries_with_descriptions(run):
    lines = run("queries").splitlines()
    assert len(lines) == len(cli.all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_load_ingest_compact_and_chart_end_to_end(run, spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path,
        game_information=[game(1, "Old one")],
        player_samples=[sample(1, 0, 10)],
        raw_details=[details(1, 2, name="New")],
        raw_counts=[count(1, 1, 30, timestamp_at(1)), count(2, 2, 5), count(3, 3, 5)],
    )
    run(f"load --store {store.folder} --data {input_dir}")
    assert run(
        f"ingest --store {store.folder} --responses {input_dir}"
    ).splitlines() == [
        "games added: 1",
        "genres added: 0",
        "samples added: 2",
        "rejects added: 1",
    ]
    obsolete_folders = run(f"compact --store {store.folder}").splitlines()
    folders_per_table = Counter(folder.split("/")[-2] for folder in obsolete_folders)
    assert folders_per_table == {
        "game_information": 2,
        "game_genres": 2,
        "player_samples": 2,
    }
    for folder in obsolete_folders:
        shutil.rmtree(folder.removeprefix("file:"))

    run(f"chart game --data {store.folder} --output {tmp_path}/chart --only 'Old one'")
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/chart")) == [
        ("Old one", 40, 1, 40, 40, 1)
    ]
    assert "New" in run(f"query game_leaderboard --data {store.folder}")


def test_maintenance_commands_end_to_end(run, spark, store, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path,
        game_information=[game(1, "Kept"), game(2, "Dropped")],
        player_samples=[sample(1, 0, 10), sample(1, 48, 30), sample(2, 0, 99)],
    )
    (tmp_path / "list.csv").write_text("appid\n1\ntbd\n")
    store_arg = f"--store {store.folder}"
    list_arg = f"--list {tmp_path}/list.csv"
    run(f"load --store {tmp_path}/old --data {input_dir}")
    run(f"export --store {tmp_path}/old --to {tmp_path}/files")
    run(f"restore {store_arg} --files {tmp_path}/files")
    run(f"move-zone {store_arg} --to Asia/Tokyo")
    with pytest.raises(SystemExit):
        run(f"catch-up {store_arg} --zone UTC")
    assert "Asia/Tokyo" in capsys.readouterr().err

    assert "failed" in run(f"recheck {store_arg} {list_arg} --details-url nowhere")
    assert "bad_id" in run(
        f"clean-list --data {store.folder} {list_arg} --to {tmp_path}/cleaning"
    )
    assert "removed" in run(f"remove-untracked {store_arg} {list_arg}")
    for command in ("catch-up", "ingest", "retry", "archive", "roll-up --keep-days 1"):
        run(f"{command} {store_arg}")
    run(f"chart hour --data {store.folder} --output {tmp_path}/chart")
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/chart")) == [(9, 2, 20)]
    assert sorted_rows(store.samples.read()) == [sample(1, 57, 30)]
