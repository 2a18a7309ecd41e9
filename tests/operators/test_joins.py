import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from cohortkit.operators.joins import join_entities, fits_broadcast
from cohortkit.session import session_settings
from cohortkit.sources.parquet import write_table
from tests.support import assert_same_rows, largest_partition_share, get_physical_plan

N_FACTS = 60_000


def make_skewed_facts(spark, hot_key):
    """Build a skewed fact table in which half of the rows are duplicates with the given hot key."""
    is_hot = col("id") % 2 == 0
    key = when(is_hot, lit(hot_key)).otherwise(col("id") % 1201).cast("int")
    return spark.range(N_FACTS, numPartitions=64).select(
        key.alias("key"), when(~is_hot, col("id")).alias("payload")
    )


@pytest.fixture
def entities(spark):
    return spark.range(1000).select(
        col("id").alias("key"), (col("id") * 2).alias("attribute")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", [7, 5000, None])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, as_if_large, entities, how, hot_key
):
    facts_df = make_skewed_facts(spark, hot_key)
    joined_df = join_entities(facts_df, entities, "key", how)
    assert_same_rows(joined_df, facts_df.join(entities, "key", how))
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.3


def test_inaccurate_skew_profile_does_not_change_result(spark, as_if_large, entities):
    facts_df = make_skewed_facts(spark, 7)
    assert_same_rows(
        join_entities(facts_df, entities, "key", profile=make_skewed_facts(spark, 9)),
        facts_df.join(entities, "key"),
    )


@pytest.mark.parametrize("aggregated", [False, True])
def test_hot_keys_are_detected_in_multi_file_table(
    spark, as_if_large, entities, tmp_path, aggregated
):
    facts_df = write_table(
        make_skewed_facts(spark, 7).withColumn("n", monotonically_increasing_id()),
        tmp_path,
        "facts",
    )
    joined_df = join_entities(
        facts_df.distinct() if aggregated else facts_df, entities, "key"
    )
    assert_same_rows(joined_df, facts_df.join(entities, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_hot_key_concentrated_in_few_files_is_salted(
    spark, as_if_large, entities, tmp_path
):
    spark.range(30_000, numPartitions=300).withColumn(
        "key", col("id") % 1000
    ).write.parquet(str(tmp_path / "facts"))
    spark.range(30_000, numPartitions=2).withColumn(
        "key", lit(7).cast("long")
    ).write.parquet(str(tmp_path / "hot"))
    facts_df = spark.read.parquet(str(tmp_path / "facts"), str(tmp_path / "hot"))
    assert largest_partition_share(join_entities(facts_df, entities, "key")) < 0.3


def test_hundreds_of_hot_keys_are_all_salted(spark, as_if_large, entities):
    facts_df = spark.range(1_500_000).withColumn("key", col("id") % 300)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "256"}):
        joined_df = join_entities(facts_df, entities, "key")
        row_counts = (
            joined_df.groupBy("key", spark_partition_id().alias("task"))
            .count()
            .toPandas()
        )
    assert (
        row_counts["count"].sum() == 1_500_000
        and row_counts.groupby("key").size().min() > 1
    )
    assert row_counts.groupby("task")["count"].sum().max() < 2.5 * 1_500_000 / 256


def test_only_small_entity_tables_are_broadcast(spark, entities):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_entities(make_skewed_facts(spark, 7), entities, "key")
    )
    assert not fits_broadcast(spark.range(10**9))


def test_rejects_join_type_that_would_duplicate_replicated_entities(spark, entities):
    with pytest.raises(ValueError, match="inner"):
        join_entities(make_skewed_facts(spark, 7), entities, "key", "full")
