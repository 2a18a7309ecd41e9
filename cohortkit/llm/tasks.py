"""Helpers for running NumPy and Arrow code inside Spark tasks, one bounded block of rows at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import cohortkit
from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.ragged import sizes_to_offsets
from cohortkit.session import session_settings
from cohortkit.sources import files
from cohortkit.sources.parquet import get_table_path
from cohortkit.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)

Batches = Iterator[pa.RecordBatch]
Increments = Iterable[tuple[np.ndarray, np.ndarray | float]]

BLOCK_BYTES = 4 * 2**20
BLOCK_ROW_BITS = 12

_ARCHIVE = "cohortkit-library.zip"
_SLICE_CELLS = 2**16
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, unless it was imported from an archive."""
    package_dir = Path(cohortkit.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = files.join(
        files.create_unique_folder(
            spark, get_shared_folder(spark), "cohortkit-code", keep=False
        ),
        _ARCHIVE,
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def store_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared folder, with skew join handling and shuffle file cleanup."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def write_new_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Fails if the table already exists."""
    spark = df.sparkSession
    path = get_table_path(folder, name)
    with session_settings(spark, _STEP_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    folder = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_new_table(compute(), folder, "outcome")


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def blocks(sizes: np.ndarray, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` and 4,096 rows, given row sizes. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + 2**BLOCK_ROW_BITS)
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches into ``blocks`` by the byte length of their ``text`` column."""
    for batch in batches:
        for block in blocks(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch[block]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after making this package available on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of texts cleaned by ``sanitize_text``.

    ``func`` is broadcast, so it can be a bound method of a model of bounded size. Each worker keeps one copy.
    """
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(
            (pa.record_batch({"text": column}) for column in columns), max_bytes
        ):
            yield broadcast_func.value(block["text"])

    # The optimizer inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return arrow_udf(process_blocks, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def map_texts_buffered(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Like ``map_texts``, but buffer the results of each batch. Intended for small results.

    This lets all such columns in one ``select`` share a task's Python worker, instead of each needing its own.
    """
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batch(column: pa.Array) -> pa.Array:
        text_blocks = iter_text_blocks([pa.record_batch({"text": column})])
        return pa.concat_arrays(
            [broadcast_func.value(block["text"]) for block in text_blocks]
        )

    return arrow_udf(process_batch, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def tally(
    df: DataFrame, size: int, get_increments: Callable[[Batches], Increments]
) -> np.ndarray:
    """Sum the (indices, values) increments from every partition into a dense array of length ``size``.

    Tasks shuffle only their nonzero entries, each slice of the array is reduced separately, and only the totals are
    collected to the driver.
    """

    def serialize_slice(start: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "sums": [sums.tobytes()]})

    totals = np.zeros(size, np.float32)
    for start, sums in accumulate_slices(
        df, size, get_increments, serialize_slice, "start bigint, sums binary"
    ).collect():
        totals[start : start + _SLICE_CELLS] = np.frombuffer(sums, np.float32)
    return totals


def accumulate_slices(
    df: DataFrame,
    size: int,
    get_increments: Callable[[Batches], Increments],
    to_rows: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like ``tally``, but keep the array distributed across the executors in slices of 65,536 elements.

    Returns the rows that ``to_rows`` builds from the start index and sums of each updated slice.
    """

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(size)
        for indices, values in get_increments(batches):
            np.add.at(totals, indices, values)
        for start in range(0, size, _SLICE_CELLS):
            sums = totals[start : start + _SLICE_CELLS]
            if len(indices := np.flatnonzero(sums).astype(np.uint16)):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "cells": [indices.tobytes()],
                        "sums": [sums[indices].tobytes()],
                    }
                )

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start = key[0].as_py()
        totals = np.zeros(min(_SLICE_CELLS, size - start))
        for batch in batches:
            for indices, sums in zip(batch["cells"], batch["sums"]):
                totals[np.frombuffer(indices.as_buffer(), np.uint16)] += np.frombuffer(
                    sums.as_buffer()
                )
        yield to_rows(start, totals.astype(np.float32))

    partial_sums_df = map_batches(
        df, sum_partition, "start bigint, cells binary, sums binary"
    )
    return partial_sums_df.groupBy("start").applyInArrow(sum_slice, schema)
