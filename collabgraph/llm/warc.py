"""Write web pages to indexed WARC 1.1 archives and read them back through the index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and payload digest. Readers
filter the index and fetch only the matching records, coalescing nearby byte ranges. The index also acts as the commit
manifest: files orphaned by failed or retried tasks are not indexed, so they are never read.
"""

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
)
from pyspark.sql.pandas.types import from_arrow_schema

from collabgraph.llm.documents import min_or_max_per_salt, with_salt
from collabgraph.sources.files import qualify_uri, read_table

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Standard WARC profile for a revisit record whose payload digest matches an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_PER_FILE = 100_000
_BYTES_PER_READ = 8 << 20
_BYTES_PER_TASK = 32 << 20


def write_archives(
    pages: DataFrame,
    base_path: str,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `base_path` and return the index.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated: the
    largest page id is written as a response and the rest as revisits of it. Duplicate rows each get a record, and ties
    for the largest id are all responses. Null ids sort lowest, null URLs are written as `about:blank`, and other
    columns are ignored. `base_path` may be on any shared file system that PyArrow supports.
    """
    spark = pages.sparkSession
    base_uri = qualify_uri(spark, base_path)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("payload_digest"),
    )
    salted = with_salt(hashed, "page_id")
    dedup_candidates = salted.where(F.length("payload") >= min_revisit_bytes)
    originals = min_or_max_per_salt(
        dedup_candidates, "payload_digest", F.max, "page_id", "original"
    )
    records = salted.join(originals, ["payload_digest", "salt"], "left")
    records = records.select(
        *hashed.columns, nullif("original", "page_id").alias("refers_to")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            yield _write_file(
                chain([first_row], rows), base_uri, warc_date, max_file_bytes
            )

    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{base_path}/index"
    )
    return read_index(spark, base_path)


def read_index(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the archive index under `base_path` using `INDEX_SCHEMA`."""
    return read_table(spark, f"{base_path}/index", from_arrow_schema(INDEX_SCHEMA))


def read_records(
    index_df: DataFrame, base_path: str, max_gap: int = 64 << 10
) -> DataFrame:
    """Read one record per row of `index_df` into a DataFrame with `RECORD_SCHEMA`.

    Records at most `max_gap` bytes apart are fetched in one read. A revisit has no `payload`, but its headers provide
    the size and digest of the original. The job fails if a record is corrupt or does not match its index entry.
    """
    base_uri = qualify_uri(index_df.sparkSession, base_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(base_uri)
        for entries in coalesce_ranges(_rows(batches), max_gap):
            start = entries[0]["offset"]
            with fs.open_input_file(f"{root}/{entries[0]['file']}") as archive:
                buffer = memoryview(
                    archive.read_at(_end_offset(entries[-1]) - start, start)
                )
            records = [
                _parse_record(
                    buffer[entry["offset"] - start : _end_offset(entry) - start], entry
                )
                for entry in entries
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    # Set the partition count explicitly: small index rows trigger large reads, so they must not be coalesced.
    n_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = index_df.select(*INDEX_SCHEMA.names).repartition(
        n_partitions, "file", floor(col("offset") / _BYTES_PER_TASK)
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def coalesce_ranges(entries: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group index `entries`, sorted by file and offset, so that each group can be fetched in one range read."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > _BYTES_PER_READ
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _write_file(
    pages: Iterator[dict], base_uri: str, warc_date: str, max_bytes: int
) -> pa.RecordBatch:
    """Write `pages` to a new file until it reaches the size or record limit, and return their index entries."""
    fs, root = _resolve_file_system(base_uri)
    fs.create_dir(f"{root}/archives")
    relative_path = f"archives/{uuid.uuid4().hex}.warc.gz"
    entries, offset = [], 0
    with fs.open_output_stream(
        f"{root}/{relative_path}", compression=None, buffer_size=1 << 20
    ) as archive:
        for page in pages:
            page["record_type"] = "response" if page["refers_to"] is None else "revisit"
            compressor = zlib.compressobj(4, wbits=_GZIP_WBITS)
            length = archive.write(
                compressor.compress(
                    _serialize_record(page, page.pop("payload"), warc_date)
                )
                + compressor.flush()
            )
            entries.append(
                page | {"file": relative_path, "offset": offset, "length": length}
            )
            offset += length
            if offset >= max_bytes or len(entries) == _RECORDS_PER_FILE:
                break
    return pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _serialize_record(page: dict, payload: bytes, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id) + ':' + page['payload_digest']).urn}>"

    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["payload_digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if page["refers_to"] is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
    return (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _parse_record(gzip_member: memoryview, entry: dict) -> dict:
    raw_warc_headers, raw_http_headers, body = zlib.decompress(
        gzip_member, _GZIP_WBITS
    ).split(_BLANK_LINE, 2)
    headers = _parse_headers(raw_warc_headers)
    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['file']} is not the one in the index."
        )
    page_ids = {
        name: int(value) for name, value in headers.items() if name.endswith("Page-ID")
    }
    return {
        "page_id": page_ids.get("Page-ID"),
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "payload_bytes": int(_parse_headers(raw_http_headers)["Content-Length"]),
        "payload_digest": digest,
        "payload": (
            body.removesuffix(_BLANK_LINE)
            if headers["WARC-Type"] == "response"
            else None
        ),
    }


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from batch.slice(offset, 256).to_pylist()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=punctuation)
    )
