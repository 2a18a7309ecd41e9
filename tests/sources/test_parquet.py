from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortkit.errors import CohortKitError, MissingColumnError, MissingTableError
from cohortkit.session import map_concurrently
from cohortkit.sources.catalog import CONTACTS, LABS, REGISTRY
from cohortkit.sources.parquet import append_rows, read_cohort, read_table, write_table
from cohortkit.sources.scratch import materialize, scratch_scope, get_shared_folder
from cohortkit.streaming.runner import read_stream
from tests.support import add_file, assert_same_rows


def test_missing_table_error_includes_table_name(spark, tmp_path):
    add_file(tmp_path, REGISTRY, [])
    add_file(tmp_path, CONTACTS, [])
    with pytest.raises(
        MissingTableError, match=f"'lab_results' was not found at {tmp_path}"
    ):
        read_cohort(spark, tmp_path)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_missing_column_error_includes_column_name(spark, tiny_dir, tmp_path, read):
    write_table(
        read_table(spark, tiny_dir, LABS).withColumnRenamed("value", "result"),
        tmp_path / "a b",
        LABS.name,
    )
    with pytest.raises(
        MissingColumnError, match="table 'lab_results' has no column 'value'"
    ):
        read(spark, tmp_path / "a b", LABS)


def test_read_table_includes_partition_columns(spark, tiny_dir, tmp_path):
    registry_df = read_table(spark, tiny_dir, REGISTRY)
    registry_df.write.partitionBy("label").parquet(
        str(tmp_path / "cancer_registry.parquet")
    )
    assert_same_rows(read_table(spark, tmp_path, REGISTRY), registry_df)


def test_write_table_creates_directory_and_overwrites_output(spark, tmp_path):
    write_table(spark.range(10), tmp_path / "new", "numbers")
    assert_same_rows(
        write_table(spark.range(2), tmp_path / "new", "numbers"), [(0,), (1,)]
    )


def test_append_rows_does_not_commit_files_from_aborted_write(spark, tmp_path):
    spark.range(100, 105).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202601010000_0001_m_000000")
    )
    append_rows(spark.range(2), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0,), (1,)])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        [outer_df] = map_concurrently(spark, materialize, [spark.range(2)])
        with scratch_scope(spark):
            inner_df = materialize(spark.range(3))
        assert exists(outer_df) and not exists(inner_df)
    assert (
        exists(unscoped_df)
        and not exists(outer_df)
        and exists(materialize(spark.range(4)))
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CohortKitError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
