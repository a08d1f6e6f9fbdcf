"""Tests for parsing CSV app ID lists from files and text. The malformed lists are synthetic."""

import csv
import io
import random
import re

import pytest

from playtally.plans.list_import import import_lists
from playtally.plans.queries import import_list_files
from playtally.sources.dataset import Dataset
from playtally.sources.list_files import parse_list_records
from playtally.sources.tracked_list import read_tracked_list, write_tracked_list
from tests.tables import make_df, collect_rows, sorted_rows


def parse_with_python(files: list[tuple]) -> list[tuple]:
    csv.field_size_limit(2**30)
    parsed_rows = []
    for file_id, text in files:
        lines = io.StringIO(
            (text or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        for record_number, record in enumerate(records if "appid" in header else [], 1):
            fields = dict(zip(header, record))
            raw_id = fields.get("appid", "").strip(" ")
            is_valid_id = re.fullmatch("[0-9]+", raw_id) and int(raw_id) < 2**63
            appid = int(raw_id) if is_valid_id else None
            parsed_rows.append(
                (file_id, record_number, appid, fields.get("description") or None)
            )
    return sorted(parsed_rows)


def test_parser_matches_csv_module_on_random_input(spark):
    rng = random.Random(0)
    headers = ["appid,description", '"description",x,"appid"', "appid", "\n\r\nappid,"]
    headers += [" appid", "", "\N{BYTE ORDER MARK}appid,description"]
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "7",
        "42",
        "9" * 19,
        "é",
        " ",
        "#",
    ]
    files = [(-1, None), (-2, ""), (-3, "appid")]
    for file_id in range(2000):
        header = rng.choice(headers) + rng.choice(["\n", "\r\n"])
        files.append((file_id, header + "".join(rng.choices(tokens, k=file_id % 30))))
    assert sorted_rows(
        parse_list_records(make_df(spark, "list_files", files))
    ) == parse_with_python(files)


def test_long_records_and_files_are_not_truncated(spark):
    long_field = '"' + 'say ""hi"",\n' * 30_000 + '"'
    files = [
        (1, f"appid,description\n1,{long_field}{',x' * 30_000}\n" + "2,y\n" * 30_000)
    ]
    assert sorted_rows(
        parse_list_records(make_df(spark, "list_files", files))
    ) == parse_with_python(files)


def test_import_classifies_records_in_generated_files(spark, data_dir):
    dataset = Dataset(spark, str(data_dir / "sf0.01"))
    tracked_ids = {appid for (appid,) in collect_rows(dataset.tracked_apps, "appid")}
    assert sorted_rows(import_list_files(spark, dataset.folder)) == [
        (
            *record,
            (
                "invalid"
                if record[2] is None
                else "tracked" if record[2] in tracked_ids else "new"
            ),
        )
        for record in parse_with_python(collect_rows(dataset.list_files))
    ]


def test_import_writes_new_ids_and_quarantines_invalid_input(spark, tmp_path):
    files = [(1, 'appid,description\n5,"a, b"\n6,old\nx,bad'), (2, "appid\n5\n7")]
    files += [(3, "id\n8"), (4, "")]
    tracked_df = make_df(
        spark, "tracked_apps", [(1, 6, None), (2, 6, None), (3, None, None)]
    )
    import_lists(make_df(spark, "list_files", files), tracked_df, str(tmp_path))
    assert sorted_rows(read_tracked_list(spark, f"{tmp_path}/new_ids")) == [
        (5, "a, b"),
        (7, None),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/invalid_records")) == [
        (1, 3, "bad")
    ]
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files")
    assert sorted_rows(unreadable_df, "file_id", "problem") == [
        (3, "no_appid_column"),
        (4, "empty"),
    ]


def test_tracked_list_round_trip(spark, tmp_path):
    entries = [
        (1, 10, ' say "hi",\n20,no id '),
        (2, None, "none"),
        (3, 10, None),
        (4, 2**62, "\\"),
    ]
    tracked_df = make_df(spark, "tracked_apps", entries)
    write_tracked_list(tracked_df, f"{tmp_path}/list")
    assert sorted_rows(read_tracked_list(spark, f"{tmp_path}/list")) == sorted_rows(
        tracked_df, "appid", "description"
    )


def test_read_tracked_list_resolves_columns_by_header(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        b"\xef\xbb\xbfdescription,shelf,appid\r\nA,1, 730 \r\n\r\nB,2,tbd\r\nC\r\n"
    )
    assert collect_rows(read_tracked_list(spark, str(path))) == [
        (730, "A"),
        (None, "B"),
        (None, "C"),
    ]


def test_read_tracked_list_raises_without_appid_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("number\n1\n")
    with pytest.raises(ValueError, match="no column named appid"):
        read_tracked_list(spark, f"{tmp_path}/list.csv")
