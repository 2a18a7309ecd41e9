"""Read and write token ids as length-delimited, checksummed records, with a separate index for random access.

Records use TFRecord framing. All numbers are little-endian::

    record  = length of payload (8 bytes), masked CRC-32C of those 8 bytes, payload, masked CRC-32C of payload
    payload = doc_id (8 bytes), doc_id presence flag (1 byte), bytes per token id (1 byte: 2 or 4), token ids

The output folder contains ``records/part-*.tfrecord``, and ``index.parquet`` with each record's ``doc_id``, ``file``,
``offset`` and ``size``.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cohortkit.functions.columns import ColumnOrName
from cohortkit.functions.draws import DEFAULT_SEED, SeededRandom
from cohortkit.llm.checksums import masked_crc32c
from cohortkit.llm.task_files import CorruptRecordError, TaskFile, read_byte_ranges
from cohortkit.llm.tasks import (
    Batches,
    map_batches,
    iter_text_blocks,
    sanitize_text,
    write_new_table,
)
from cohortkit.llm.tokens import ID_TYPE, TextEncoder
from cohortkit.operators.ranking import nulls_last
from cohortkit.sources import files

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
_FRAME_HEAD_BYTES = _LENGTH.size + _CHECKSUM.size


def write_token_records(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    key: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Write one record per row to a new folder, in ascending order of the integer ``key``, and return the index.

    Each task encodes one key range into one file. A null or empty text is encoded as just the end id, and a text is
    never split across records. Null keys sort last, ties are broken by a hash of the text, and duplicate rows are
    preserved. An empty table produces an empty index. Other columns are ignored, regardless of their names.
    """
    spark = documents.sparkSession
    records_path = files.qualify_path(spark, files.join(folder, "records"))
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Batches) -> Batches:
        index_batches = []
        with TaskFile(records_path, ".tfrecord") as file:
            for block in iter_text_blocks(batches):
                doc_ids, ids = block[
                    "doc_id"
                ].to_pylist(), broadcast_encoder.value.encode(block["text"])
                records = frame_records(
                    [_serialize(doc_id, ids[row]) for row, doc_id in enumerate(doc_ids)]
                )
                locations = {
                    "offset": list(map(file.append, records)),
                    "size": list(map(len, records)),
                }
                index_batches.append(
                    pa.record_batch(
                        {"doc_id": pa.array(doc_ids, pa.int64()), **locations}
                    )
                )
        for batch in index_batches:
            yield batch.add_column(1, "file", pa.repeat(file.uri, len(batch)))

    df = documents.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    # Using the source partition as the last sort key lets a heavily duplicated row span several files.
    df = df.withColumns({"tie": xxhash64("text"), "source": spark_partition_id()})
    sort_keys = nulls_last(["doc_id", "tie", "source"])
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    index_df = map_batches(
        sorted_df,
        write_partition,
        "doc_id bigint, file string, offset bigint, size bigint",
    )
    return write_new_table(index_df, folder, "index")


def read_token_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by the given index rows, preserving row order.

    Returns each record's ``file``, ``offset``, ``doc_id`` and ``token_ids``. Both checksums are verified, and a corrupt
    record fails the job with a ``CorruptRecordError`` that reports its location.
    """
    locations_df = index_df.select("file", "offset", "size")
    return map_batches(
        locations_df,
        _read_record_batches,
        "file string, offset bigint, doc_id bigint, token_ids binary",
    )


def read_shuffled(index_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Read all records in a seeded random order. Only the index is shuffled, so a new epoch rewrites no data."""
    return read_token_records(
        index_df.orderBy(SeededRandom(seed, ["file", "offset"]).bits("epoch"))
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    length_crcs, payload_crcs = (
        map(_CHECKSUM.pack, masked_crc32c(parts)) for parts in (lengths, payloads)
    )
    return list(map(b"".join, zip(lengths, length_crcs, payloads, payload_crcs)))


def _read_record_batches(batches: Batches) -> Batches:
    for locations, records in read_byte_ranges(batches):
        payloads = [record[_FRAME_HEAD_BYTES : -_CHECKSUM.size] for record in records]
        for row, (record, expected) in enumerate(zip(records, frame_records(payloads))):
            if record != expected:
                raise CorruptRecordError(locations.to_pylist()[row])
        doc_ids, token_ids = zip(*map(_deserialize, payloads))
        decoded = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "token_ids": pa.array(token_ids, pa.binary()),
        }
        yield pa.record_batch(
            {"file": locations["file"], "offset": locations["offset"], **decoded}
        )


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 2**16 else 4
    return (
        _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, width = _PAYLOAD_HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEAD.size)
    return doc_id if has_id else None, ids.astype(ID_TYPE).tobytes()
