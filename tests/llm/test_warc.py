"""Test that WARC archives round-trip exactly and that skipped blocks are not decompressed."""

import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from playtally.llm import warc_source
from playtally.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    gzip_member,
)
from playtally.llm.web_archive import archive_pages, read_pages
from tests.llm.texts import with_conflicting_columns, make_df
from tests.tables import sorted_rows

RANDOM_BYTES = random.Random(0).randbytes(200_000)
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 5\r\n\r\n",
    RANDOM_BYTES,
    b"x" * 300_000,
    b"\r\n\r\nend",
]
RECORDS = [
    encode_record(
        [("WARC-Type", "resource"), ("WARC-Target-URI", f"urn:{index}")], block
    )
    for index, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(map(gzip_member, RECORDS)),
    "bare members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks(archive: bytes, indices) -> dict[int, bytes]:
    reader = RecordReader(io.BytesIO(archive))
    blocks = {}
    while (headers := reader.next_headers()) is not None:
        if (index := int(headers["warc-target-uri"].removeprefix("urn:"))) in indices:
            blocks[index] = reader.read_block()
        else:
            reader.skip_block()
    return blocks


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [range(5), (), (1, 3), (0, 2, 4)])
def test_reads_selected_blocks_exactly(layout, wanted):
    assert read_blocks(LAYOUTS[layout], wanted) == {
        index: BLOCKS[index] for index in wanted
    }


def test_members_are_standard_gzip():
    assert gzip.decompress(LAYOUTS["sized members"]) == LAYOUTS["plain"]


def test_skipped_block_is_not_decompressed():
    # Deliberately corrupt the middle of the third block.
    corrupted = bytearray(LAYOUTS["sized members"])
    corrupted[100_000:100_100] = bytes(100)
    assert read_blocks(corrupted, (4,)) == {4: BLOCKS[4]}
    with pytest.raises(CorruptArchiveError):
        read_blocks(corrupted, (2,))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_archive_raises(layout):
    with pytest.raises(CorruptArchiveError):
        read_blocks(LAYOUTS[layout][:100_000], range(5))


def test_pages_round_trip_and_payloads_are_deduplicated(at_scale, tmp_path):
    duplicate_html = "é" * 50
    short_html = "e" * 99
    long_html = "WARC/1.1\r\n\r\n<p>😀</p>" * 50_000
    rows = [
        (page_id, f"https://example.org/{page_id}", duplicate_html)
        for page_id in range(10, 40)
    ]
    rows += [
        (1, None, None),
        (2, "u", ""),
        (3, "u", short_html),
        (4, "u", short_html),
        (5, "u", long_html),
    ]
    rows += [
        (10, "https://example.org/10", duplicate_html),
        (None, "u", duplicate_html),
        (6, "a\r\nPage-ID: 9", "x"),
    ]
    archive_pages(
        with_conflicting_columns(make_df(at_scale, "pages", rows)), str(tmp_path)
    )

    pages_df = read_pages(
        at_scale, str(tmp_path), lambda payload: payload.cast("string")
    )
    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A"), *record_fields, html or "")
        for page_id, url, html in rows
        for record_fields in [
            ("revisit", 10) if page_id in range(11, 40) else ("response", None)
        ]
    ]
    assert sorted_rows(pages_df) == sorted(
        expected, key=lambda row: (row[0] is None, row[0])
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(duplicate_html.encode()) == 3


def test_only_header_filters_are_pushed_down(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    (tmp_path / "b.warc.gz.pending").write_bytes(LAYOUTS["sized members"])
    records_df = warc_source.load(spark, str(tmp_path))
    filtered_df = records_df.where(
        "target_uri <> 'urn:1' AND content_length > 0 AND length(payload) < 99"
    )
    assert sorted_rows(filtered_df, "target_uri", "payload") == [("urn:4", BLOCKS[4])]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    post_scan_filter = plan.partition("Filter ")[2].splitlines()[0]
    assert "payload" in post_scan_filter and "content_length" not in post_scan_filter
    assert records_df.where("record_type = 'revisit'").count() == 0
    assert records_df.count() == len(BLOCKS)


def make_reader(folder: Path, **options: str) -> warc_source.WarcReader:
    schema = StructType().add("target_uri", "string").add("payload", "binary")
    return warc_source.WarcReader({"path": str(folder), **options}, schema)


def count_rows(reader: warc_source.WarcReader) -> int:
    return sum(
        len(batch)
        for partition in reader.partitions()
        for batch in reader.read(partition)
    )


@pytest.mark.parametrize(
    "condition, rows",
    [
        (ds.In(("target_uri",), ("urn:1", "urn:2", None)), 2),
        (ds.Not(ds.In(("target_uri",), ("urn:1", None))), 0),
        (ds.Not(ds.EqualTo(("refers_to",), "x")), 0),
        (ds.Not(ds.EqualNullSafe(("refers_to",), "x")), 5),
        (ds.IsNull(("date",)), 5),
        (ds.StringEndsWith(("target_uri",), ":3"), 1),
    ],
)
def test_filters_apply_sql_null_semantics_to_missing_headers(tmp_path, condition, rows):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    reader = make_reader(tmp_path)
    assert not reader.pushFilters([condition]) and count_rows(reader) == rows


def test_files_are_partitioned_evenly_and_corruption_can_be_ignored(tmp_path):
    for index in range(6):
        (tmp_path / f"{index}.warc").write_bytes(LAYOUTS["plain"][:100_000])
    reader = make_reader(tmp_path, partitionBytes="200000", ignoreDamage="true")
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]
    assert count_rows(reader) == 12
    with pytest.raises(CorruptArchiveError, match="0.warc"):
        count_rows(make_reader(tmp_path))
