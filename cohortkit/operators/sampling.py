"""Deterministic sampling for tables without a unique key.

Random values are derived from a row's content, so they cannot distinguish duplicate rows. A window function would
number all duplicates of a row in one task; these operators count the duplicates instead, and explode them as needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from cohortkit.functions.draws import DEFAULT_SEED, SeededRandom
from cohortkit.operators.joins import join_entities
from cohortkit.operators.ranking import BLOCK, exclusive_prefix_sum
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.scratch import materialize

COPY_NO = "copy_no"
_COPIES, _GROUP = "_copies", "_group"
_SAMPLE_BLOCKS = 2**16


def number_duplicates(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Add ``copy_no``, a 1-based sequence number within each set of identical rows.

    The first chunk of a row's duplicates is exploded in the partition that counted them. Only the remaining chunks
    are reshuffled, to distribute them across the cluster. Each chunk holds ``chunk_size`` rows, or more if the number
    of chunks would otherwise exceed ``chunk_size``.
    """
    duplicate_counts = _count_duplicates(df)
    n_copies = col(_COPIES)
    start = col("_start")
    step = greatest(lit(chunk_size), ceil(sqrt(n_copies)))
    remaining_starts = when(n_copies > step, sequence(step + 1, n_copies, step))
    remaining_chunks = duplicate_counts.withColumn("_start", explode(remaining_starts))
    chunks = duplicate_counts.withColumn("_start", lit(1)).unionByName(
        remaining_chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *df.columns, "_start"
        )
    )
    copy_numbers = sequence(start, least(start + step - 1, n_copies))
    return chunks.select(*df.columns, explode(copy_numbers).alias(COPY_NO))


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, or all rows if the group is smaller.

    Adds a 1-based ``draw_no`` and the group size ``n_rows``. Uses systematic sampling: each group is ordered by a
    seeded hash, and rows are selected at regular intervals from a random start. Every row, including each duplicate,
    is equally likely to be selected. Only the few blocks that contain a selected row are shuffled and sorted.
    """
    if sample_size < 1:
        raise ValueError(f"the sample size must be at least 1, got {sample_size}")
    row_hash = SeededRandom(seed, df.columns).bits("sample")
    hashed_df = df.withColumn("_lot", row_hash).withColumn(
        BLOCK, pmod("_lot", _SAMPLE_BLOCKS)
    )
    group_key = struct(*group_cols)
    n_rows = col("n_rows")
    offset = col("_offset")

    def count_sampled_up_to(position: Column) -> Column:
        n_intervals = position.cast("double") * least(n_rows, lit(sample_size)) / n_rows
        return ceil(n_intervals - SeededRandom(seed, [_GROUP]).unit("start")).cast(
            "int"
        )

    group_window = Window.partitionBy(_GROUP)
    block_sizes = (
        hashed_df.groupBy(*group_cols, BLOCK)
        .agg(count("*").alias("_size"))
        .select(group_key.alias(_GROUP), BLOCK, "_size")
    )
    blocks = block_sizes.withColumns(
        {
            "_offset": exclusive_prefix_sum("_size", group_window.orderBy(BLOCK)),
            "n_rows": F.sum("_size").over(group_window),
        }
    )
    selected_blocks = materialize(
        blocks.where(
            count_sampled_up_to(offset) < count_sampled_up_to(offset + col("_size"))
        )
    )

    candidates = _count_duplicates(
        join_entities(
            hashed_df.withColumn(_GROUP, group_key), selected_blocks, [BLOCK, _GROUP]
        )
    )
    n_preceding = offset + exclusive_prefix_sum(
        _COPIES, Window.partitionBy(BLOCK, _GROUP).orderBy("_lot", *df.columns)
    )
    first_draw = count_sampled_up_to(col("_ahead")) + 1
    last_draw = count_sampled_up_to(col("_ahead") + col(_COPIES))
    sampled_df = candidates.withColumn("_ahead", n_preceding).where(
        first_draw <= last_draw
    )
    return sampled_df.select(
        *df.columns, explode(sequence(first_draw, last_draw)).alias("draw_no"), "n_rows"
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(_COPIES))
