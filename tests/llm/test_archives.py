import gzip
import json
import zipfile
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import table
from tillhouse.llm.archive_reader import find_archives, read_archives, resolve_revisits
from tillhouse.llm.archive_writer import write_archives
from tillhouse.llm.zip_directory import list_members

SCHEMA = "page_id long, url string, html string"

# Synthetic pages, some of which contain text that looks like WARC or ZIP syntax.
PAGES = [
    (5, "http://www.example.org/a?b=1", "<p>copied</p>"),
    (2, "http://example.org/ä b\r\nWARC-Type: revisit", "<p>copied</p>"),
    (9, None, None),
    (10, "", ""),
    (
        11,
        "http://example.org/syntax",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\5\6",
    ),
    (12, "http://example.org/long", "<p>lông</p>" * 500_000),
]


def build_raw_warc_record(record_id: int) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\nbody %d" % record_id
    return (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:test:%d>\r\n"
        % record_id
        + b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def write_external_archive(
    path: Path, records: list[bytes], warc_name: str, index_name: str | None
) -> None:
    """Write a WACZ archive that simulates third-party output. Its index omits the first record."""
    offsets = [sum(map(len, records[:count])) for count in range(1, len(records))]
    entries = (
        json.dumps({"filename": warc_name, "offset": str(offset)}) for offset in offsets
    )
    lines = "".join(f"org,example)/ 2020 {entry}\n" for entry in entries).encode()
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = (
            b"a comment with PK\5\6 in it, and more than a record's length after that"
        )
        archive.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        archive.writestr(f"archive/{warc_name}", b"".join(records))
        if index_name:
            content = gzip.compress(lines) if index_name.endswith(".gz") else lines
            archive.writestr(f"indexes/{index_name}", content, zipfile.ZIP_DEFLATED)


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    output_dir = tmp_path / "crawl 100% é"
    pages = table(spark, [*PAGES, PAGES[0], (None, "x", "no id")], SCHEMA)
    archives = write_archives(pages, str(output_dir), records_per_archive=2)
    assert archives.agg(F.sum("records"), F.max("records")).first() == (6, 2)
    records = resolve_revisits(read_archives(archives), "page_id", "payload").collect()
    records_by_id = {int(row.page_id): row for row in records}
    assert len(records) == 6 and not any(row.error for row in records)
    revisits = {
        n: row.original.page_id for n, row in records_by_id.items() if row.original
    }
    assert revisits == {5: "2", 10: "9"}
    for page_id, _, html in PAGES:
        row, payload = records_by_id[page_id], (html or "").encode()
        assert row.record_type == ("revisit" if row.original else "response")
        assert (row.original or row).payload == payload
        assert row.payload_digest == b32encode(sha1(payload).digest()).decode()
    assert (
        records_by_id[2].url
        == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    )
    assert records_by_id[9].url == "urn:page:9"
    assert read_archives(find_archives(spark, f"{output_dir}/*.wacz")).count() == 6


def test_archives_are_readable_by_standard_tools_and_respect_min_revisit_bytes(
    spark, tmp_path
):
    write_archives(table(spark, PAGES, SCHEMA), str(tmp_path), min_revisit_bytes=1)
    record_types = []
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(archive.read(resource['path'])).hexdigest()}"
                )
            data = archive.read("archive/data.warc.gz")
            for line in archive.read("indexes/index.cdxj").splitlines():
                entry = json.loads(line.split(b" ", 2)[2])
                record = gzip.decompress(data[entry["offset"] :][: entry["length"]])
                record_types.append(record.split(b"\r\n")[1])
    assert sorted(record_types) == [b"WARC-Type: response"] * 5 + [
        b"WARC-Type: revisit"
    ]


@pytest.mark.parametrize("limit", [10, zipfile.ZIP64_LIMIT])
def test_lists_members_with_and_without_zip64_records(tmp_path, limit):
    contents = {f"földer/{n}.txt": b"x" * 7 * n for n in range(5)}
    with patch("zipfile.ZIP64_LIMIT", limit), zipfile.ZipFile(
        tmp_path / "a.zip", "w"
    ) as archive:
        for name, content in contents.items():
            archive.writestr(name, content)
    data = (tmp_path / "a.zip").read_bytes()
    if b"PK\6\6" in data:
        data = data[:-10] + b"\xff" * 8 + data[-2:]
    assert (b"PK\6\6" in data) == (limit == 10)
    file = pa.BufferReader(data)
    members = list_members(file)
    assert {
        member.name: file.read_at(member.size, member.data_offset(file))
        for member in members
    } == contents


@pytest.mark.parametrize(
    "name, index",
    [("a.warc", "index.cdxj"), ("a.warc.gz", "index.cdx.gz"), ("a.warc.gz", None)],
)
def test_warc_is_split_across_tasks_only_when_indexed(spark, tmp_path, name, index):
    encode_record = gzip.compress if name.endswith(".gz") else bytes
    write_external_archive(
        tmp_path / "a.wacz",
        [encode_record(build_raw_warc_record(n)) for n in range(40)],
        name,
        index,
    )
    records = read_archives(find_archives(spark, str(tmp_path)), range_bytes=400)
    rows = records.withColumn("task", spark_partition_id()).collect()
    expected = [(f"<urn:test:{n}>", b"body %d" % n, None) for n in range(40)]
    assert sorted((row.record_id, row.payload, row.error) for row in rows) == sorted(
        expected
    )
    assert (len({row.task for row in rows}) > 1) == bool(index)


def test_reports_corruption_without_losing_valid_records(spark, tmp_path):
    # These records and archives are intentionally corrupted.
    records = [gzip.compress(build_raw_warc_record(n)) for n in range(5)]
    wrong_digest = b"WARC/1.0\r\nWARC-Payload-Digest: sha1:" + b"A" * 32
    records[1] = gzip.compress(
        build_raw_warc_record(1).replace(b"WARC/1.0", wrong_digest)
    )
    records[2] = records[2][:20] + bytes(len(records[2]) - 20)
    records[3] = gzip.compress(build_raw_warc_record(3)[:-8])
    write_external_archive(tmp_path / "a.wacz", records, "a.warc.gz", "index.cdxj")
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "a.wacz").read_bytes()[:300])
    with zipfile.ZipFile(
        tmp_path / "deflated.wacz", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.writestr("archive/b.warc", build_raw_warc_record(7))
        archive.writestr("indexes/index.cdxj", "key 2020 {not json")
    rows = read_archives(find_archives(spark, str(tmp_path)), range_bytes=1).collect()
    assert sorted(row.payload for row in rows if not row.error) == [
        b"body 0",
        b"body 4",
    ]
    corrupt_files = sorted(Path(row.path).name for row in rows if row.error)
    assert corrupt_files == ["a.wacz"] * 3 + ["cut.wacz"] + ["deflated.wacz"] * 2


def test_handles_empty_input_and_null_or_duplicate_paths(spark, tmp_path):
    assert (
        read_archives(write_archives(table(spark, [], SCHEMA), str(tmp_path))).collect()
        == []
    )
    write_external_archive(
        tmp_path / "a.wacz", [build_raw_warc_record(1)], "a.warc", None
    )
    paths = [(None,), *[(str(tmp_path / "a.wacz"),)] * 2]
    assert read_archives(table(spark, paths, "path string")).count() == 1
