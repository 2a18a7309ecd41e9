"""Read and write WARC 1.1 web archives with payload deduplication.

An archive directory contains ``archives/part-*.warc.gz``, where each record is a separate gzip member that can be read
by offset. ``runs.parquet`` holds the sorted captures of each file, and ``index.parquet`` holds the merged index.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    octet_length,
    sha1,
    struct,
    timestamp_add,
    unix_seconds,
)

from cohortkit.llm.capture_index import build_sorted_runs, merge_runs, url_key
from cohortkit.llm.task_files import CorruptRecordError, TaskFile, read_byte_ranges
from cohortkit.llm.tasks import (
    Batches,
    blocks,
    map_batches,
    store_step,
    sanitize_text,
    write_new_table,
)
from cohortkit.operators.joins import join_entities
from cohortkit.sources import files

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# The standard WARC profile for a revisit whose payload has the same digest as an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CAPTURE = "page_id bigint, url_key string, timestamp string, offset bigint, size bigint, file string"
_RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: str | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record per row to a new directory and return the merged capture index.

    Among rows that share a payload of at least ``min_revisit_bytes``, the one with the largest integer ``key`` is a
    response, and the others are revisits that refer to it. Smaller payloads are always stored.

    Null HTML is written as an empty payload, a null URL as ``about:blank``, and a missing timestamp as the Unix epoch.
    Null keys sort lowest. Rows that tie for the largest key are all responses, so duplicate rows are treated the same
    way. Empty input produces an empty index. Other columns are ignored regardless of their names.
    """
    fetch_time = coalesce(
        col(fetched_at).cast("timestamp") if fetched_at else lit(None),
        lit(UNKNOWN_TIME),
    )
    fetch_time_utc = timestamp_add(
        "SECOND", unix_seconds(fetch_time), lit("1970-01-01").cast("timestamp_ntz")
    )
    captures_df = pages.select(
        col(key).cast("long").alias("page_id"),
        sanitize_text(url).alias("url"),
        date_format(fetch_time_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        coalesce(col(html).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals_df = _find_original_captures(captures_df, min_revisit_bytes)
    joined_df = join_entities(captures_df, originals_df, "digest", "left").withColumn(
        "url_key", url_key("url")
    )

    archive_dir = files.qualify_path(
        pages.sparkSession, files.join(output_dir, "archives")
    )
    entries_df = map_batches(
        joined_df, lambda batches: _write_file(batches, archive_dir), _CAPTURE
    )
    runs_df = write_new_table(build_sorted_runs(entries_df), output_dir, "runs")
    return write_new_table(merge_runs(runs_df), output_dir, "index")


def read_warc(index_df: DataFrame) -> DataFrame:
    """Read the record referenced by each capture index row and add it as a ``record`` struct column.

    The struct has ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``refers_to`` and ``payload``. A revisit has a null payload, the size and digest of the original payload, and the
    response's page ID in ``refers_to``. A corrupt record fails the job with a ``CorruptRecordError`` that reports its
    location.
    """

    def read_records(batches: Batches) -> Batches:
        for locations, members in read_byte_ranges(batches):
            records = [
                _parse_record(member, location)
                for member, location in zip(members, locations.to_pylist())
            ]
            yield locations.append_column(
                "record", pa.array(records, pa.struct(_RECORD))
            )

    ddl = ", ".join(
        f"{field.name} {'bigint' if field.type == pa.int64() else field.type}"
        for field in _RECORD
    )
    index_df = index_df.drop("record")
    return map_batches(
        index_df,
        read_records,
        index_df.withColumn("record", lit(None).cast(f"struct<{ddl}>")).schema,
    )


def _find_original_captures(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``digest`` and ``original`` capture of each duplicated payload of at least ``min_bytes``."""
    eligible_df = captures_df.where(octet_length("payload") >= min_bytes)
    original = F.max(struct("page_id", "url", "timestamp")).alias("original")
    return store_step(
        eligible_df.groupBy("digest")
        .agg(original, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )


def _write_file(batches: Batches, archive_dir: str) -> Batches:
    index_batches = []
    with TaskFile(archive_dir, ".warc.gz") as file:
        for batch in batches:
            for block in blocks(pc.binary_length(batch["payload"]).to_numpy()):
                # The current file name includes a hash of all earlier records, so it gives each record a unique ID.
                offsets = [
                    file.append(_record(capture, file.uri))
                    for capture in batch[block].to_pylist()
                ]
                # take() copies the rows, so the index entries do not keep the payloads in memory.
                entries = batch.select(["page_id", "url_key", "timestamp"]).take(
                    list(range(block.start, block.stop))
                )
                sizes = pc.subtract([*offsets[1:], file.size], offsets)
                index_batches.append(
                    entries.append_column("offset", pa.array(offsets)).append_column(
                        "size", sizes
                    )
                )
    for entries in index_batches:
        yield entries.append_column("file", pa.repeat(file.uri, len(entries)))


def _record(capture: Mapping, unique_name: str) -> bytes:
    """Serialize a capture as one gzip member. A revisit keeps the HTTP header, which has the omitted payload's size."""
    original = capture["original"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture["payload"]),
    }
    content_block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, unique_name).urn}>",
        "WARC-Date": capture["timestamp"],
        "WARC-Target-URI": _as_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To-Target-URI"] = _as_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["timestamp"]
        fields["Refers-To-Page-ID"] = original["page_id"]
    return zlib.compress(
        _format_header("WARC/1.1", fields) + content_block + _BLANK_LINE, wbits=_GZIP
    )


def _as_uri(url: str) -> str:
    """Percent-encode characters that are invalid in a URI, which also keeps line breaks out of the header."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(member: bytes, location: Mapping) -> dict:
    try:
        fields, body = _split_header(zlib.decompress(member, _GZIP))
        http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    except (zlib.error, ValueError, KeyError) as error:
        raise CorruptRecordError(location) from error
    is_revisit = fields["WARC-Type"] == REVISIT
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise CorruptRecordError(location)
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to,
        "payload": None if is_revisit else payload,
    }
