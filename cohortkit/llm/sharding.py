"""Two-pass random shuffle of an arbitrarily large table into shards of equal row counts.

The first pass partitions rows into buckets by a seeded hash. The second loads one bucket at a time, permutes it with
Fisher-Yates, and writes it. Concatenating the buckets gives a uniformly random permutation of the whole table without
a global sort, and that permutation is split into shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    zeroifnull,
)

from cohortkit.frames import collect_bounded
from cohortkit.functions.draws import DEFAULT_SEED, SeededRandom
from cohortkit.llm.ragged import sizes_to_offsets
from cohortkit.llm.tasks import (
    BLOCK_ROW_BITS,
    Batches,
    map_batches,
    store_step,
    write_new_table,
)
from cohortkit.operators.sampling import COPY_NO, number_duplicates

_BYTES_PER_VALUE = 8


def write_shards(
    df: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Write the new table ``shards.parquet`` with a subfolder per shard, and return it as stored.

    It has ``shard``, ``slot`` (gapless from 0, the order of the stored rows) and ``record``, a struct of the input row,
    so no column name can clash. Shards differ by at most one row. Nulls and texts of any length are kept as they are,
    repeated rows are scattered independently, and an empty table gives no shards.

    The same rows, ``seed`` and ``bucket_bytes`` give the same shards, however the input is partitioned. A task needs
    about three times ``bucket_bytes`` of memory, so raise it on large executors to get fewer files.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, got {n_shards}")
    keyed_df, keys_df = _assign_shuffle_keys(df, seed)
    n_buckets = max(
        1, math.ceil((keys_df.agg(F.sum("size")).first()[0] or 0) / bucket_bytes)
    )
    bucket = pmod("lot", n_buckets).cast("int")
    counts = dict(
        collect_bounded(keys_df.groupBy(bucket).count(), n_buckets, "buckets")
    )
    bucket_offsets = sizes_to_offsets(
        [counts.get(bucket_id, 0) for bucket_id in range(n_buckets)]
    )
    shard_starts = np.arange(n_shards) * bucket_offsets[-1] // n_shards
    broadcast_offsets = df.sparkSession.sparkContext.broadcast(bucket_offsets)

    def shuffle_bucket(batches: Batches) -> Batches:
        if not (buffered := list(batches)):
            return
        bucket_id = TaskContext.get().partitionId()
        bucket_rows = pa.concat_batches(buffered)
        buffered.clear()
        # Row order after a shuffle is nondeterministic, so sort by shuffle key before applying the permutation.
        order = fisher_yates(
            np.argsort(bucket_rows["lot"].to_numpy()),
            np.random.default_rng([seed % 2**64, bucket_id]),
        )
        for start in range(0, len(order), 2**BLOCK_ROW_BITS):
            records = bucket_rows["record"].take(
                order[start : start + 2**BLOCK_ROW_BITS]
            )
            positions = (
                broadcast_offsets.value[bucket_id] + start + np.arange(len(records))
            )
            shards = shard_starts.searchsorted(positions, "right").astype(np.int32) - 1
            yield pa.record_batch(
                {
                    "shard": shards,
                    "slot": positions - shard_starts[shards],
                    "record": records,
                }
            )

    bucketed_df = keyed_df.select("record", "lot").repartitionById(n_buckets, bucket)
    schema = bucketed_df.select(
        lit(0).alias("shard"), col("lot").alias("slot"), "record"
    ).schema
    shuffled_df = map_batches(bucketed_df, shuffle_bucket, schema).sortWithinPartitions(
        "shard", "slot"
    )
    return write_new_table(shuffled_df, folder, "shards", partition_by=["shard"])


def fisher_yates(items: np.ndarray, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``items`` using the Fisher-Yates shuffle."""
    shuffled = items.tolist()
    for i, j in enumerate(
        rng.integers(np.arange(len(shuffled)), len(shuffled)).tolist()
    ):
        shuffled[i], shuffled[j] = shuffled[j], shuffled[i]
    return shuffled


def _assign_shuffle_keys(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each ``record`` with its shuffle key (``lot``) and ``size``, and a materialized table of just those two.

    The key is a content hash, which on its own would send all duplicates of a row to the same bucket. Numbering
    duplicates requires an extra shuffle, so it is only done when there are any.
    """
    fields = [col("record")[name] for name in df.columns]
    values = [
        field if dtype == "binary" else field.cast("string")
        for field, (_, dtype) in zip(fields, df.dtypes)
    ]
    derived_columns = {
        "lot": SeededRandom(
            seed, [*values, *map(isnull, values), col(COPY_NO).cast("long")]
        ).bits("bucket"),
        "size": sum(
            zeroifnull(octet_length(value)).cast("long") + _BYTES_PER_VALUE
            for value in values
        ),
    }
    records_df = df.select(struct("*").alias("record"))
    keyed_df = records_df.withColumn(COPY_NO, lit(1)).withColumns(derived_columns)
    keys_df = store_step(keyed_df.select(*derived_columns))
    if keys_df.groupBy("lot").count().where(col("count") > 1).isEmpty():
        return keyed_df, keys_df
    keyed_df = store_step(number_duplicates(records_df).withColumns(derived_columns))
    return keyed_df, keyed_df.select(*derived_columns)
