"""Read WARC records directly from ZIP archives such as WACZ, without extracting them.

A planning stage reads each archive's directory and CDXJ indexes, then splits its stored WARC members
into byte ranges at indexed record offsets. The ranges are repartitioned so large archives are read
in parallel. They cover each member in full, so records missing from the index are still read.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from gzip import BadGzipFile, GzipFile
from io import BufferedReader, BytesIO
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillhouse.llm.batches import SLICE_BYTES, Columns, rows_to_columns, map_batches
from tillhouse.llm.file_systems import resolve_file_system
from tillhouse.llm.warc import Record, payload_digest, read_records
from tillhouse.llm.zip_directory import DEFLATED, STORED, Member, list_members
from tillhouse.operators.joins import join_salted
from tillhouse.sources.layouts import to_ddl

RANGE_COLUMNS = {
    "path": "string",
    "member": "string",
    "offset": "long",
    "length": "long",
    "error": "string",
}
RECORD_COLUMNS = {
    "path": "string",
    "member": "string",
    "record_id": "string",
    "record_type": "string",
    "page_id": "string",
    "url": "string",
    "date": "string",
    "refers_to": "string",
    "payload": "binary",
    "payload_digest": "string",
    "error": "string",
}
WARC_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
GZIP_SIGNATURE = b"\x1f\x8b"


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of every file matching the glob pattern, without opening any files."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(col("_metadata.file_path").alias("path"))


def read_archives(archives_df: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Read the archives in the `path` column, returning one `RECORD_COLUMNS` row per record.

    `payload_digest` is the Base32 SHA-1 of the bytes read. Revisit records have no payload and use
    their declared digest. Corrupt data produces a row with an `error` and loses at most the rest of
    one byte range. A file that cannot be fetched fails the task so that Spark retries it.

    Null and duplicate paths are skipped, other columns are ignored, and empty input returns no rows.
    """

    def plan_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                ranges = _capture_read_errors(
                    _plan_byte_ranges(path, range_bytes), path=path
                )
                yield from _batch_rows(ranges, RANGE_COLUMNS)

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                records = _capture_read_errors(
                    _read_range_records(byte_range),
                    path=byte_range["path"],
                    member=byte_range["member"],
                )
                yield from _batch_rows(
                    [byte_range] if byte_range["error"] else records, RECORD_COLUMNS
                )

    # Rows are tiny but expensive to process. An explicit partition count prevents AQE from
    # coalescing partitions by size.
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paths_df = (
        archives_df.select("path")
        .dropna()
        .repartition(num_partitions, "path")
        .distinct()
    )
    ranges_df = map_batches(paths_df, plan_ranges, to_ddl(RANGE_COLUMNS)).repartition(
        num_partitions, "path", "offset"
    )
    return map_batches(ranges_df, read_ranges, to_ddl(RECORD_COLUMNS))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record each revisit refers to.

    The input is scanned several times, so it should be a materialized table.
    """
    records_df = records_df.drop("original")
    by_record_id = records_df.groupBy(col("record_id").alias("refers_to"))
    originals_df = by_record_id.agg(F.min(struct(*columns)).alias("original"))
    revisits_df = records_df.where("refers_to IS NOT NULL")
    revisits_df = join_salted(
        revisits_df, originals_df, ["refers_to"], "record_id", "left"
    )
    return revisits_df.unionByName(
        records_df.where("refers_to IS NULL"), allowMissingColumns=True
    )


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_file_system(path)
    return file_system.open_input_file(fs_path)


def _open_range(
    archive: pa.NativeFile, offset: int, length: int, method: int = STORED
) -> BinaryIO:
    """Open a byte range as a stream, decompressing deflated or gzipped data."""
    raw = archive.get_stream(offset, length)
    if method == DEFLATED:
        raw = BytesIO(zlib.decompress(raw.read(length), -zlib.MAX_WBITS))
    stream = BufferedReader(raw, SLICE_BYTES)
    return (
        GzipFile(fileobj=stream) if stream.peek().startswith(GZIP_SIGNATURE) else stream
    )


def _plan_byte_ranges(path: str, range_bytes: int) -> Iterator[dict]:
    with _open(path) as archive:
        members = list(list_members(archive))
        # Keep only the first indexed record offset in each `range_bytes` bucket of a member.
        split_points: dict[str, dict[int, int]] = {}
        for index in (m for m in members if m.name.endswith(INDEX_SUFFIXES)):
            for entry in _capture_read_errors(
                _read_index_entries(archive, index), member=index.name
            ):
                if "error" in entry:
                    yield entry
                    continue
                min_offsets, offset = (
                    split_points.setdefault(entry["filename"], {}),
                    entry["offset"],
                )
                bucket = offset // range_bytes
                min_offsets[bucket] = min(offset, min_offsets.get(bucket, offset))

        for member in (m for m in members if m.name.endswith(WARC_SUFFIXES)):
            if member.method != STORED:
                yield {
                    "member": member.name,
                    "error": "the member is compressed, not stored",
                }
                continue
            offsets = split_points.get(
                member.name.removeprefix("archive/"), {}
            ).values()
            bounds = sorted(
                {0, member.size, *(pos for pos in offsets if 0 < pos < member.size)}
            )
            base_offset = member.data_offset(archive)
            for start, stop in pairwise(bounds):
                yield {
                    "member": member.name,
                    "offset": base_offset + start,
                    "length": stop - start,
                }


def _read_index_entries(archive: pa.NativeFile, index: Member) -> Iterator[dict]:
    for line in _open_range(
        archive, index.data_offset(archive), index.size, index.method
    ):
        if (start := line.find(b" {")) >= 0:
            entry = json.loads(line[start:])
            yield {
                "filename": entry.get("filename"),
                "offset": int(entry.get("offset") or 0),
            }


def _read_range_records(byte_range: dict) -> Iterator[dict]:
    with _open(byte_range["path"]) as archive:
        yield from map(
            _record_to_row,
            read_records(
                _open_range(archive, byte_range["offset"], byte_range["length"])
            ),
        )


def _record_to_row(record: Record) -> dict:
    get_field = record.fields.get
    declared_digest = record.declared_digest()
    payload = None if get_field("warc-type") == "revisit" else record.payload()
    digest = declared_digest if payload is None else payload_digest(payload)
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "page_id": get_field("warc-page-id"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "refers_to": get_field("warc-refers-to"),
        "payload": payload,
        "payload_digest": digest,
        "error": (
            None
            if declared_digest in (None, digest)
            else "the payload does not match its digest"
        ),
    }


def _capture_read_errors(rows: Iterable[dict], **context: str) -> Iterator[dict]:
    """Yield each row merged with `context`. On corrupt data, yield an error row and stop."""
    try:
        for row in rows:
            yield context | row
    except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
        yield context | {"error": str(error)}


def _batch_rows(rows: Iterable[dict], column_names: Iterable[str]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 256 + len(row.get("payload") or b"")
        if batch_bytes >= 8 * SLICE_BYTES:
            yield rows_to_columns(column_names, batch)
            batch, batch_bytes = [], 0
    yield rows_to_columns(column_names, batch)
