"""Exact distributed ranking, without sending an entire group to one task.

A window partitioned by group sorts each group in a single task. These operators first range-partition the rows into
task-sized *blocks*. Each block is counted and ranked independently, and a row's overall rank is its rank within the
block plus the total size of the preceding blocks.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cohortkit.errors import CohortKitError
from cohortkit.frames import collect_bounded, create_local_df
from cohortkit.functions.columns import ColumnOrName, any_of
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.scratch import checkpoint

BLOCK = "_block"
STRATUM = "_stratum"
MAX_BLOCKS = 2_000_000


def assign_range_blocks(
    df: DataFrame, *order: ColumnOrName, count: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as the block number. Tied rows share a block.

    There are at most ``count`` blocks. If omitted, adaptive query execution chooses the count from the data size.
    Spark resamples the range boundaries each time the plan runs, so checkpoint the result before reusing it.
    """
    partitioned_df = (
        df.repartitionByRange(*order)
        if count is None
        else df.repartitionByRange(count, *order)
    )
    return partitioned_df.withColumn(BLOCK, spark_partition_id())


def exclusive_prefix_sum(weight: ColumnOrName, window: WindowSpec) -> Column:
    """Return the running total of ``weight`` over an ordered window, excluding the current row."""
    return coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    block_col: str,
    order: Sequence[str],
    weight: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows, ordered by ``block_col`` and then ``order``.

    ``df`` is read twice, so materialise it first. Each block (a file, for example) is processed by one task, and
    ``block_col`` must not contain nulls.
    """
    block_totals = sorted(
        collect_bounded(df.groupBy(block_col).agg(F.sum(weight)), MAX_BLOCKS, "blocks")
    )
    offsets = zip(
        (key for key, _ in block_totals),
        accumulate((total for _, total in block_totals), initial=0),
    )
    offsets_df = create_local_df(
        df.sparkSession,
        offsets,
        f"{block_col} {dict(df.dtypes)[block_col]}, {output_col} bigint",
    )
    prefix_sum = col(output_col) + exclusive_prefix_sum(
        weight, Window.partitionBy(block_col).orderBy(*order)
    )
    return df.join(broadcast(offsets_df), block_col).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return an ascending sort expression for each column, with NaN after all numbers and nulls last."""
    return [asc_nulls_last(name) for name in columns]


def get_top_n(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based ``row_no``. No task emits more than ``limit``."""
    top_df = df.orderBy(*nulls_last(order)).limit(limit)
    # A sort followed by a limit produces one sorted partition, so these IDs are consecutive from 0.
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias("row_no"), "*"
    )


def number_rows(
    df: DataFrame,
    group_col: str,
    order: Sequence[str],
    row_number_col: str,
    group_row_number_col: str,
) -> DataFrame:
    """Sort by ``group_col`` and then ``order``, nulls last, and add 1-based global and per-group row numbers.

    Duplicate rows get consecutive numbers, and rows with a null group get a null per-group number. The output
    partitions are in sort order, so writing the result produces a sorted table.
    """
    spark = df.sparkSession
    sort_cols = nulls_last([group_col, *order])
    n_blocks = get_shuffle_partitions(spark)
    # Break ties by source partition so that a heavily duplicated row can span several blocks.
    tagged_df = df.withColumn("_source", spark_partition_id())
    partitioned_df = checkpoint(
        assign_range_blocks(tagged_df, *sort_cols, "_source", count=n_blocks).drop(
            "_source"
        )
    )
    offsets = _block_offsets(partitioned_df, n_blocks, group_col)
    offsets_df = create_local_df(
        spark, offsets, f"{BLOCK} int, _rows_before bigint, _group_rows_before bigint"
    )

    block_window = Window.partitionBy(BLOCK)
    ranked_df = (
        partitioned_df.repartitionById(n_blocks, BLOCK)
        .withColumn("_place", row_number().over(block_window.orderBy(*sort_cols)))
        .withColumn("_group_start", F.rank().over(block_window.orderBy(sort_cols[0])))
        .join(broadcast(offsets_df), BLOCK)
    )
    local_rank = col("_place")
    group_start = col("_group_start")
    group_offset = when(group_start == 1, col("_group_rows_before")).otherwise(0)
    return ranked_df.select(
        (col("_rows_before") + local_rank).alias(row_number_col),
        when(
            col(group_col).isNotNull(), group_offset + local_rank - group_start + 1
        ).alias(group_row_number_col),
        *df.columns,
    )


def _block_offsets(
    partitioned_df: DataFrame, n_blocks: int, group_col: str
) -> list[tuple[int, int, int]]:
    """Return (block number, preceding row count, preceding row count in the block's first group) for each block."""
    group_sizes = partitioned_df.groupBy(BLOCK, group_col).agg(
        F.count("*").alias("_run")
    )
    block_stats_df = group_sizes.groupBy(BLOCK).agg(
        F.sum("_run"), F.min(group_col), F.max(group_col), max_by("_run", group_col)
    )
    block_stats = collect_bounded(block_stats_df, n_blocks, "blocks")

    offsets = []
    row_offset = 0
    current_group = None
    group_offset = 0
    for block, size, first_group, last_group, last_group_size in sorted(block_stats):
        offsets.append(
            (block, row_offset, group_offset if first_group == current_group else 0)
        )
        group_offset = (last_group_size or 0) + (
            group_offset if last_group == current_group else 0
        )
        row_offset = row_offset + size
        current_group = last_group
    return offsets


class RankedStrata:
    """Looks up rows by rank within a few large strata, such as the classes of a label.

    ``df`` must have a ``STRATUM`` column, and a ``BLOCK`` column that increases with ``order`` and is stable across
    reads. Only the blocks that contain a requested rank are sorted.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]):
        self._rows, self._order = df, list(order)
        self._block_sizes: dict[Hashable, dict[int, int]] = defaultdict(dict)
        counts = df.groupBy(STRATUM, BLOCK).count()
        for stratum, block, size in collect_bounded(
            counts, MAX_BLOCKS, "blocks over all classes"
        ):
            self._block_sizes[stratum][block] = size
        if None in self._block_sizes:
            raise CohortKitError(
                "some rows have no class; leave out the rows with a null label first"
            )

    @property
    def sizes(self) -> dict[Hashable, int]:
        """The row count of each stratum, sorted by stratum."""
        return {
            stratum: sum(self._block_sizes[stratum].values())
            for stratum in sorted(self._block_sizes)
        }

    def rows_at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], Row]:
        """Return the ``order`` columns of the row at each (stratum, rank). Ranks are 1-based."""
        ranks_by_location = {
            (stratum, *self._locate(stratum, rank)): (stratum, rank)
            for stratum, rank in ranks
        }
        if not ranks_by_location:
            return {}
        targets = [
            ((col(STRATUM) == stratum) & (col(BLOCK) == block), local_rank)
            for stratum, block, local_rank in ranks_by_location
        ]
        matched_df = (
            self._rows.where(any_of(in_block for in_block, _ in targets))
            .withColumn(
                "_place",
                row_number().over(
                    Window.partitionBy(STRATUM, BLOCK).orderBy(*self._order)
                ),
            )
            .where(
                any_of(
                    in_block & (col("_place") == local_rank)
                    for in_block, local_rank in targets
                )
            )
            .select(STRATUM, BLOCK, "_place", struct(*self._order))
        )
        return {
            ranks_by_location[stratum, block, local_rank]: row
            for stratum, block, local_rank, row in matched_df.collect()
        }

    def _locate(self, stratum: Hashable, rank: int) -> tuple[int, int]:
        local_rank = rank
        for block, size in sorted(self._block_sizes[stratum].items()):
            if 1 <= local_rank <= size:
                return block, local_rank
            local_rank -= size
        raise IndexError(f"stratum {stratum!r} has no row at rank {rank}")
