import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from cohortkit.frames import create_local_df
from cohortkit.sources.versioned import KeyedTable, VersionStore
from tests.support import assert_same_rows

SCHEMA = "note string, key bigint"


def test_upsert_keeps_latest_record_per_key_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, tmp_path, "key", SCHEMA, max_changes=3), {}
    assert not table.exists() and table.read().isEmpty()
    for step in range(8):
        changes = {
            step % 3: f"step {step}",
            10 + step // 2: None if step % 2 else "first",
        }
        table.upsert(
            create_local_df(
                spark, [(note, key) for key, note in changes.items()], SCHEMA
            )
        )
        expected |= changes
        assert_same_rows(table.read(), [(note, key) for key, note in expected.items()])
        versions = VersionStore(spark, tmp_path)
        assert len(versions.current()) <= 3
        assert versions.superseded() + versions.current() == sorted(
            map(str, tmp_path.iterdir())
        )


def test_large_table_is_compacted_only_when_changes_exceed_base_size(spark, tmp_path):
    def make_df(note, n_rows):
        return spark.range(n_rows, numPartitions=1).select(
            lit(note).alias("note"), col("id").alias("key")
        )

    table = KeyedTable(spark, tmp_path, "key", SCHEMA)
    versions = VersionStore(spark, tmp_path)
    table.replace(make_df("old", 50_000))
    for step in range(11):
        table.upsert(make_df(f"step {step}", 11 - step))
    assert not versions.superseded() and table.read().count() == 50_000
    assert_same_rows(
        table.read().where("note <> 'old'"),
        [(f"step {10 - key}", key) for key in range(11)],
    )

    table.upsert(make_df("new", 60_000))
    assert len(versions.current()) == 1
    assert_same_rows(table.read().groupBy("note").count(), [("new", 60_000)])


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key", SCHEMA)
    table.replace(create_local_df(spark, [("old", 1)], SCHEMA))
    failing_expr = when(col("id") == 3, raise_error("stopped")).otherwise("new")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(
            spark.range(4).select(failing_expr.alias("note"), col("id").alias("key"))
        )
    assert_same_rows(table.read(), [("old", 1)])
    table.upsert(create_local_df(spark, [("added", 2)], SCHEMA))
    assert_same_rows(table.read(), [("old", 1), ("added", 2)])


def test_read_provides_snapshot_isolation(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key", SCHEMA)
    table.replace(create_local_df(spark, [("old", 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("note", lit("new")))
    assert_same_rows(snapshot_df, [("old", 1)])
    assert_same_rows(table.read(), [("new", 1)])
