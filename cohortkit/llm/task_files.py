"""Task-level file I/O for formats that Spark has no writer for, on storage shared by all executors."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from xxhash import xxh3_64

from cohortkit.errors import CohortKitError
from cohortkit.llm.ragged import sizes_to_offsets, is_run_start
from cohortkit.llm.tasks import Batches, blocks


class CorruptRecordError(CohortKitError):
    """Raised when a stored record fails length or checksum validation."""

    def __init__(self, location: Mapping):
        super().__init__(
            f"damaged record at byte {location['offset']} of {location['file']}"
        )


def read_byte_ranges(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield blocks of index rows, together with the bytes at each row's ``file``, ``offset`` and ``size``.

    Contiguous ranges in the same file are coalesced into a single read.
    """
    for batch in batches:
        for block in blocks(batch["size"].to_numpy()):
            locations, contents = batch[block], []
            starts = locations["offset"].to_numpy()
            sizes = locations["size"].to_numpy()
            is_read_start = is_run_start(
                locations["file"].dictionary_encode().indices.to_numpy()
            )
            is_read_start |= is_run_start(starts - sizes_to_offsets(sizes)[:-1])
            for start_row, stop_row in pairwise(
                [*np.flatnonzero(is_read_start), len(locations)]
            ):
                file_system, path = _resolve_filesystem(
                    locations["file"][start_row].as_py()
                )
                offsets = sizes_to_offsets(sizes[start_row:stop_row]).tolist()
                with file_system.open_input_file(path) as file:
                    buffer = file.read_at(offsets[-1], starts[start_row])
                contents += (buffer[start:end] for start, end in pairwise(offsets))
            yield locations, contents


class TaskFile:
    """A task's output file, written to a temporary path and renamed on success using its partition id and content hash.

    A retried or speculative attempt therefore either writes an identical file or leaves the other attempt's file
    untouched. The index that Spark commits for the task determines which file is authoritative.
    """

    def __init__(self, folder: str, suffix: str):
        self._folder, self._suffix = folder, suffix
        self._file_system, self._draft = _resolve_filesystem(
            posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
        )
        self._digest = xxh3_64()
        self.size = 0

    @property
    def uri(self) -> str:
        """The final URI, assuming nothing more is appended. Sorting by URI orders files by partition."""
        name = f"part-{TaskContext.get().partitionId():07d}-{self._digest.hexdigest()}{self._suffix}"
        return posixpath.join(self._folder, name)

    def append(self, content: bytes) -> int:
        """Append bytes and return their start offset."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content)

    def __enter__(self) -> "TaskFile":
        self._file_system.create_dir(posixpath.dirname(self._draft))
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._stream.close()
        if exc_value is None and self.size:
            self._file_system.move(self._draft, _resolve_filesystem(self.uri)[1])
        else:
            self._file_system.delete_file(self._draft)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded, ``s3a`` for S3) to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", uri).replace("%", "%25").replace(" ", "%20")
    )
