"""Web archive capture index: the location of every record, sorted by URL key and timestamp.

Each archive file produces one sorted *run* of captures. The runs are range-partitioned, and each task merges the run
slices in its key range using a loser tree, so no task has to hold an entire run, host or URL history.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from cohortkit.frames import collect_bounded, create_local_df
from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.ragged import is_run_start
from cohortkit.llm.tasks import Batches, map_batches
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.scratch import checkpoint

Item = TypeVar("Item")

CAPTURE_ORDER = ("url_key", "timestamp", "page_id", "file", "offset")

_URL_PARTS = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
_DEFAULT_PORTS = ("", "80", "443")


def url_key(url: ColumnOrName) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``com,example)/path?a=1&b=2``.

    The key is lowercased, with the host labels reversed and the query parameters sorted. The scheme, user info,
    ``www``, default port and fragment are dropped. A null URL is treated as an empty string.
    """
    normalized = lower(trim(coalesce(url, lit(""))))
    host, port, path, query = (
        regexp_extract(normalized, _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(*_DEFAULT_PORTS), "").otherwise(concat(lit(":"), port)),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def build_sorted_runs(df: DataFrame) -> DataFrame:
    """Sort each file's captures into a run with increasing ``run_position``. Each file must be in one partition."""
    return df.sortWithinPartitions(*CAPTURE_ORDER).withColumn(
        "run_position", monotonically_increasing_id()
    )


def merge_runs(runs_df: DataFrame, captures_per_task: int = 250_000) -> DataFrame:
    """Merge stored runs from one or more archives into per-URL capture histories.

    Adds ``index_position``, the 0-based position in the global index, and ``capture_no``, the 1-based row number within
    the URL key. Ties on key and timestamp are broken by page ID (nulls first), then by file and offset.
    The output partitions follow the same order, so writing the result produces a sorted table.
    """
    spark = runs_df.sparkSession
    columns = runs_df.drop("run_position").columns
    n_ranges = max(
        get_shuffle_partitions(spark), math.ceil(runs_df.count() / captures_per_task)
    )
    schema = runs_df.select(
        *columns,
        *(lit(0).cast("long").alias(name) for name in ("range", "place", "nth")),
    ).schema
    merged_df = checkpoint(
        map_batches(
            runs_df.repartitionByRange(n_ranges, *CAPTURE_ORDER), _merge_range, schema
        )
    )

    offsets_df = create_local_df(
        spark,
        _range_offsets(merged_df, n_ranges),
        "range bigint, before bigint, history_before bigint",
    )
    history_offset = when(
        col("nth") == col("place") + 1, col("history_before")
    ).otherwise(0)
    return merged_df.join(broadcast(offsets_df), "range").select(
        (col("before") + col("place")).alias("index_position"),
        (history_offset + col("nth")).alias("capture_no"),
        *columns,
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with about log2(k) comparisons per item.

    The runs are the leaves of a tournament tree whose internal nodes store the loser of each comparison. When the
    winning run advances, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def sorts_before(i: int, j: int) -> bool:
        return heads[j] is sentinel or (
            heads[i] is not sentinel and heads[i] < heads[j]
        )

    k = len(iterators)
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (k + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Batches) -> Batches:
    """Merge one key range and assign row numbers within the range and within each URL key."""
    if not (input_batches := list(batches)):
        return
    # A shuffle does not guarantee row order, so restore each slice's order from run_position.
    slices = pa.concat_batches(input_batches).sort_by(
        [("file", "ascending"), ("run_position", "ascending")]
    )
    bounds = [*np.flatnonzero(_is_group_start(slices["file"])), len(slices)]
    order = [
        key[-1]
        for key in loser_tree_merge(
            [_iter_sort_keys(slices, start, stop) for start, stop in pairwise(bounds)]
        )
    ]

    merged = slices.drop_columns("run_position").take(order)
    indices = np.arange(len(order))
    group_starts = np.maximum.accumulate(
        np.where(_is_group_start(merged["url_key"]), indices, 0)
    )
    merged = merged.append_column(
        "range", pa.repeat(TaskContext.get().partitionId(), len(merged))
    )
    yield merged.append_column("place", pa.array(indices)).append_column(
        "nth", pa.array(indices - group_starts + 1)
    )


def _iter_sort_keys(batch: pa.RecordBatch, start: int, stop: int) -> Iterator[tuple]:
    """Yield the sort key of each capture in a run, with its row index appended."""
    columns = (batch[name][start:stop].to_pylist() for name in CAPTURE_ORDER)
    for row_index, (key, timestamp, page_id, file, offset) in enumerate(
        zip(*columns), start
    ):
        yield key, timestamp, (
            -math.inf if page_id is None else page_id
        ), file, offset, row_index


def _is_group_start(column: pa.Array) -> np.ndarray:
    return is_run_start(column.dictionary_encode().indices.to_numpy())


def _range_offsets(
    merged_df: DataFrame, n_ranges: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each range's ID, its global row offset, and the number of preceding captures with its first URL key."""
    agg_exprs = (
        md5(min_by("url_key", "place")),
        md5(max_by("url_key", "place")),
        max_by("nth", "place"),
    )
    summaries = collect_bounded(
        merged_df.groupBy("range").agg(count("*"), *agg_exprs), n_ranges, "key ranges"
    )
    row_offset, prev_key, prev_key_count = 0, None, 0
    for range_id, row_count, first_key, last_key, last_key_count in sorted(summaries):
        yield range_id, row_offset, prev_key_count if first_key == prev_key else 0
        prev_key_count = last_key_count + (
            prev_key_count if last_key == prev_key else 0
        )
        row_offset = row_offset + row_count
        prev_key = last_key
