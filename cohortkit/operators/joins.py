"""Skew-aware joins between a large fact table and its entities."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cohortkit.session import get_shuffle_partitions

_SALT = "_salt"
_MAX_HASHED_BYTES_PER_TASK = 16 * 2**20
# On-disk size. This is about a million narrow rows, whose aggregation state can be 100 times larger in memory.
_MAX_SUMMARIZED_BYTES_PER_TASK = 4 * 2**20
_PROFILE_FRACTION = 0.01
_MIN_PROFILE_ROWS = 10
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 8

log = logging.getLogger(__name__)


def join_entities(
    facts: DataFrame,
    entities: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``entities`` to ``facts`` on ``key``. ``how`` is ``inner`` or ``left``; null keys never match.

    ``entities`` is broadcast if it fits the session's broadcast threshold. Otherwise both sides are shuffled, hot
    keys are salted, and only the entities for those keys are replicated. Adaptive query execution (AQE) alone is not
    enough: it does not optimise a skewed join that is followed by an aggregation on the key, or is part of a stream.

    Hot keys are detected from ``profile``, which defaults to ``facts``. Pass a table with the same key distribution
    when ``facts`` is a stream or is expensive to recompute. The profile only affects performance, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    join_keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(entities):
        return facts.join(broadcast(entities), join_keys, how)
    if estimated_bytes(entities) <= _MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        facts.sparkSession
    ):
        # A shuffle hash join avoids sorting the facts, which is half the cost of the join.
        entities = entities.hint("shuffle_hash")

    dtypes = dict(facts.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in join_keys))
    salt_counts = _compute_hot_key_salt_counts(
        facts if profile is None else profile,
        key_hash,
        get_shuffle_partitions(facts.sparkSession),
    )
    if not salt_counts:
        return facts.join(entities, join_keys, how)

    log.info(
        "Spreading %d hot value(s) of %s over %d parts",
        len(salt_counts),
        ", ".join(join_keys),
        sum(salt_counts.values()),
    )
    n_salts = _salt_count(key_hash, salt_counts)
    salted_facts = facts.withColumn(
        _SALT, when(n_salts > 1, pmod(_stable_row_hash(facts), n_salts)).otherwise(0)
    )
    replicated_entities = entities.withColumn(
        _SALT, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_entities, [*join_keys, _SALT], how).drop(_SALT)


def summarize_by_key(
    facts: DataFrame, key: str, summarize: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate a stored table into many small groups, keeping the groups per task bounded as the table grows.

    ``summarize`` receives all rows for a subset of keys, and their ``profile`` for ``join_entities``. Its grouping
    columns must include ``key``. Non-hot keys are repartitioned by ``key``, with a partition count that scales with
    the table size, so joining and grouping them needs no further shuffle. Hot keys stay in their input partitions
    for map-side aggregation.
    """
    if (size_bytes := estimated_bytes(facts)) <= _MAX_SUMMARIZED_BYTES_PER_TASK:
        return summarize(facts, facts)
    n_cores = facts.sparkSession.sparkContext.defaultParallelism
    key_hash = xxhash64(key)
    n_partitions = max(n_cores, math.ceil(size_bytes / _MAX_SUMMARIZED_BYTES_PER_TASK))
    hot_key_hashes = list(_compute_hot_key_salt_counts(facts, key_hash, n_partitions))
    is_hot = key_hash.isin(hot_key_hashes)
    non_hot_summaries = summarize(
        facts.where(~is_hot).repartition(n_partitions, key), facts.limit(0)
    )
    return (
        non_hot_summaries.unionByName(summarize(facts.where(is_hot), facts))
        if hot_key_hashes
        else non_hot_summaries
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimiser's size for these rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _compute_hot_key_salt_counts(
    df: DataFrame, key_hash: Column, n_partitions: int
) -> dict[int, int]:
    """Return the salt count, by key hash, for each key that would fill at least a quarter of a shuffle partition.

    There can be at most four such keys per partition, so the limit on collected keys drops none. The key column is
    sampled across all files, since a key may be concentrated in a few of them.
    """
    sample_df = df.select(key_hash.alias("key")).sample(_PROFILE_FRACTION, seed=0)
    frequent_keys = (
        sample_df.rollup("key").count().where(col("count") >= _MIN_PROFILE_ROWS)
    )
    counts = dict(
        frequent_keys.orderBy(desc("count")).take(
            _HOT_KEYS_PER_PARTITION * n_partitions + 1
        )
    )
    rows_per_partition = counts.pop(None, 0) / n_partitions
    return {
        key: 2
        ** math.ceil(math.log2(_SALTS_PER_PARTITION * count / rows_per_partition))
        for key, count in counts.items()
        if count >= rows_per_partition / _HOT_KEYS_PER_PARTITION
    }


def _stable_row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike a random number, is deterministic across task retries.

    The partition ID separates duplicate rows. Floats are excluded because a recomputed sum can differ slightly.
    """
    exact_types = (StringType, IntegralType, DateType, TimestampType, TimestampNTZType)
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, exact_types)
    ]
    return F.hash(spark_partition_id(), *columns)


def _salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    """Return the salt count for each row's key, or 1 if the key is not hot.

    Counts are powers of two, so each row needs only a few hash set lookups regardless of the number of hot keys.
    """
    keys_by_count = defaultdict(list)
    for key, count in salt_counts.items():
        keys_by_count[count].append(key)
    return coalesce(
        *(when(key_hash.isin(keys), count) for count, keys in keys_by_count.items()),
        lit(1),
    )
