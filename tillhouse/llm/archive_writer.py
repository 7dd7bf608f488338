"""Write pages to ZIP-packaged web archives, each with a stored WARC member and its index.

Archives follow the WACZ layout. Records are compressed individually to allow byte-range reads.
"""

import gzip
import json
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct

from tillhouse.llm.batches import Columns, map_batches, text_slices
from tillhouse.llm.file_systems import resolve_file_system
from tillhouse.llm.rows import deduplicate_by_id
from tillhouse.llm.warc import REVISIT_PROFILE, Record, payload_digest
from tillhouse.operators.joins import join_salted
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import materialize, temporary_tables

WARC_MEMBER_NAME = "data.warc.gz"
COMPRESSION_LEVEL = 1
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Non-alphanumeric characters allowed in a URI, which are not percent-encoded.
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 50_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive (page_id, url, html) rows in `output_dir` and return (path, records) per archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest page_id gets a
    response record and the rest get revisit records that refer to it. Each task attempt writes its
    own files and only those from committed attempts are returned, so read the returned paths
    instead of listing the directory.

    Null html becomes an empty payload, and long pages are not truncated. A null or empty url becomes
    `urn:page:<id>`, and invalid URI characters are percent-encoded. Rows are deduplicated by
    page_id, and those with a null page_id are dropped. Other columns are ignored, and empty input
    produces no archives.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    output_dir = HadoopPath(pages_df.sparkSession, output_dir).uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, root = resolve_file_system(output_dir)
        rows = (
            row
            for batch in text_slices(batches, column="payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            file_system.create_dir(root)
            filename = f"{uuid4().hex}.wacz"
            archive_rows = zip(range(records_per_archive), chain([first_row], rows))
            with file_system.open_output_stream(f"{root}/{filename}") as file:
                count = _write_archive(
                    file,
                    (_build_record(page, capture_time) for _, page in archive_rows),
                    capture_time,
                )
            yield {"path": [f"{output_dir}/{filename}"], "records": [count]}

    pages_df = deduplicate_by_id(pages_df, "page_id", "html", "url").selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    with temporary_tables(pages_df.sparkSession) as save_temp_table:
        candidates_df = pages_df.where(length("payload") >= min_revisit_bytes)
        digests_df = save_temp_table(
            candidates_df.selectExpr(
                "page_id", "url", "unhex(sha2(payload, 256)) AS digest"
            )
        )
        originals_df = digests_df.groupBy("digest").agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        duplicates_df = join_salted(
            digests_df, originals_df.where("copies > 1"), ["digest"], "page_id"
        )
        revisits_df = save_temp_table(
            duplicates_df.where("page_id > original.page_id").select(
                "page_id", "original"
            )
        )
        annotated_df = pages_df.join(revisits_df, "page_id", "left")
        return materialize(
            map_batches(annotated_df, write_partition, "path string, records long")
        )


def _build_record_id(page: dict, capture_time: datetime) -> str:
    name = f"{capture_time.isoformat()}/{page['page_id']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", URI_SAFE_CHARS)


def _build_record(page: dict, capture_time: datetime) -> Record:
    payload = page["payload"]
    original = page["original"]
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, capture_time),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return Record(fields, HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, capture_time),
        "WARC-Refers-To-Target-URI": _build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, HTTP_HEADER_TEMPLATE % len(payload))


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT form used as the index sort key, e.g. `org,example)/path`."""
    _, has_host, rest = url.lower().partition("://")
    host, _, path = rest.partition("#")[0].removeprefix("www.").partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}" if has_host else url


def _write_archive(
    file: BinaryIO, records: Iterable[Record], capture_time: datetime
) -> int:
    """Stream records into an archive and return their count. Only the index is kept in memory."""
    index_lines = []
    resources = []
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"

    def compress_and_index_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            data = gzip.compress(record.to_bytes(), COMPRESSION_LEVEL, mtime=0)
            url = record.fields["WARC-Target-URI"]
            entry = {
                "url": url,
                "filename": WARC_MEMBER_NAME,
                "offset": offset,
                "length": len(data),
            }
            index_lines.append(
                f"{_to_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(data)
            yield data

    def write_member(archive: ZipFile, path: str, chunks: Iterable[bytes]) -> None:
        digest = sha256()
        with archive.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        metadata = {
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": archive.getinfo(path).file_size,
        }
        resources.append({"name": path.rpartition("/")[2], "path": path, **metadata})

    with ZipFile(file, "w") as archive:
        write_member(
            archive, f"archive/{WARC_MEMBER_NAME}", compress_and_index_records()
        )
        write_member(archive, "indexes/index.cdxj", [b"".join(sorted(index_lines))])
        manifest = {"profile": "data-package", "resources": resources}
        archive.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)
