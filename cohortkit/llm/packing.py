"""Bin-pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A sequence holds at most two chunks longer than a third of the capacity, so these are paired first: the longest
remaining chunk with the longest one that still fits. Smaller chunks are then placed by best-fit decreasing.

Chunks of equal length are interchangeable, so the algorithm runs on the *histogram* of lengths, which has at most
``capacity`` entries for any corpus. Each chunk is then placed by its rank among chunks of the same length. The result
is equivalent to packing the corpus globally, and avoids the space wasted by packing each partition separately.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    nullifzero,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortkit.errors import CohortKitError
from cohortkit.frames import collect_bounded, create_local_df
from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.tasks import store_step
from cohortkit.llm.tokens import ID_TYPE, count_ids
from cohortkit.operators.ranking import exclusive_prefix_sum
from cohortkit.session import get_shuffle_partitions


class Placement(NamedTuple):
    """Assigns equal-length chunks from ``first_rank`` to consecutive sequences, ``each`` per sequence at ``offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    each: int
    offset: int


def chunk_documents(
    documents: DataFrame, token_ids: Column, capacity: int, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Return a row per chunk: ``doc_id``, 0-based ``piece``, ``start`` in the document, ``length`` and ``token_ids``.

    Only documents over the capacity are split, into full chunks plus a remainder. Rows with a null or duplicate key are
    processed normally. Other columns are ignored, regardless of their names.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, got {capacity}")
    tokenized = documents.select(key, token_ids).toDF("doc_id", "ids")
    chunk_bytes = capacity * ID_TYPE.itemsize
    starts = sequence(lit(1), nullifzero(octet_length("ids")), lit(chunk_bytes))
    chunks = transform(starts, lambda start: col("ids").substr(start, lit(chunk_bytes)))
    return tokenized.select(
        "doc_id", posexplode(chunks).alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        count_ids("token_ids").alias("length"),
        "token_ids",
    )


def pack(
    chunks: DataFrame,
    capacity: int,
    length_col: str = "length",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add each chunk's 0-based ``sequence_id`` and its ``offset`` in that sequence, replacing any such columns.

    A sequence's chunks are contiguous from offset 0. Chunks of equal length are ordered by a hash of the ``identity``
    columns (all columns by default), so the result is independent of partitioning. Duplicate rows are each placed, and
    empty input returns no rows. Raises ``CohortKitError`` if a length is null or outside ``1..capacity``.
    """
    row_hash = xxhash64(*(identity or chunks.columns))
    chunk_length = col(length_col).cast("long")
    rows = store_step(
        chunks.select(
            struct("*").alias("row"),
            chunk_length.alias("length"),
            row_hash.alias("lot"),
        )
    )
    # Bucket by the hash's high bits. This preserves hash order and splits frequent lengths into separately ranked blocks.
    block_bits = get_shuffle_partitions(chunks.sparkSession).bit_length()
    rows = rows.withColumn("block", shiftright("lot", 64 - block_bits))
    counts = rows.groupBy("length", "block").count()
    block_offsets = store_step(
        counts.withColumn(
            "before",
            exclusive_prefix_sum(
                "count", Window.partitionBy("length").orderBy("block")
            ),
        )
    )

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(
        collect_bounded(
            block_offsets.groupBy(valid_length).sum("count"), capacity + 1, "lengths"
        )
    )
    if None in histogram:
        raise CohortKitError(
            f"{histogram[None]} piece(s) have no length in 1..{capacity}; cut the documents first"
        )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        chunks.sparkSession, plan_packing(histogram, capacity), schema
    )

    rank = (
        col("before")
        + row_number().over(Window.partitionBy("length", "block").orderBy("lot"))
        - 1
    )
    # The ranking needs this shuffle anyway, so a broadcast would save nothing.
    ranked = rows.join(
        block_offsets.hint("shuffle_hash"), ["length", "block"]
    ).withColumn("rank", rank)
    relative_rank = col("rank") - col("first_rank")
    assigned = ranked.join(broadcast(plan), "length").where(
        (relative_rank >= 0) & (relative_rank < col("n_pieces"))
    )
    return assigned.select(
        *(
            col("row")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        (col("first_sequence") + floor(relative_rank / col("each"))).alias(
            "sequence_id"
        ),
        (col("offset") + relative_rank % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``token_ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of chunk lengths.

    Each length opens at most three runs of equally filled sequences, and filling a run at least halves its free space.
    There are therefore O(capacity * log(capacity)) placements, regardless of the number of chunks.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._n_sequences = 0
        self.placements: list[Placement] = []

    def match_large(self, lengths: list[int]) -> None:
        """Place all chunks of the given lengths, in pairs where possible. ``lengths`` must be sorted ascending."""
        while lengths:
            longest = lengths[-1]
            n_fitting = bisect_right(lengths, self._capacity - lengths[-1])
            if n_fitting == len(lengths) and self._left[longest] == 1:
                n_fitting -= 1
            selected_lengths = (
                [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            )
            run = self._open(
                min(
                    self._left[length] // selected_lengths.count(length)
                    for length in selected_lengths
                )
            )
            for length in selected_lengths:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place the remaining chunks of one length. A sequence remains the best fit until no more of them fit in it."""
        while n_remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            needs_new_run = best_index == len(self._runs)
            n_per_sequence = min(
                n_remaining,
                (self._capacity if needs_new_run else self._runs[best_index].gap)
                // length,
            )
            run = (
                self._open(n_remaining // n_per_sequence)
                if needs_new_run
                else self._runs.pop(best_index)
            )
            n_used = min(run.count, n_remaining // n_per_sequence)
            insort(
                self._runs,
                self._fill(run._replace(count=n_used), length, n_per_sequence),
            )
            if n_used < run.count:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + n_used, run.count - n_used),
                )

    def _open(self, count: int) -> _SequenceRun:
        self._n_sequences += count
        return _SequenceRun(self._capacity, self._n_sequences - count, count)

    def _fill(
        self, run: _SequenceRun, length: int, n_per_sequence: int
    ) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                run.count * n_per_sequence,
                run.first,
                n_per_sequence,
                self._capacity - run.gap,
            )
        )
        self._left[length] -= run.count * n_per_sequence
        return run._replace(gap=run.gap - n_per_sequence * length)
