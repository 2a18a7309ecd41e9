"""Tests that tasks retried after executor loss stay consistent with tasks that ran only once."""

import pytest

from cohortkit.llm import jobs, shingle_sets, token_records, warc
from cohortkit.llm.jaccard import JaccardJoin
from cohortkit.llm.tasks import store_step, write_new_table
from tests.llm.corpus import documents, expected_components
from tests.plans.test_lost_executors import (
    get_shuffle_ids,
    unregister_every_other_map_output,
    get_map_output_tracker,
)
from tests.support import assert_same_rows, collect_sorted_rows


def recompute_after_shuffle_loss(df):
    """Evaluate the DataFrame, unregister half of its shuffle map outputs, and return the recomputed result."""
    tracker = get_map_output_tracker(df.sparkSession)
    existing_shuffle_ids = get_shuffle_ids(tracker)
    df.toArrow()
    new_shuffle_ids = get_shuffle_ids(tracker) - existing_shuffle_ids
    assert new_shuffle_ids
    unregister_every_other_map_output(tracker, new_shuffle_ids)
    return df.sparkSession.createDataFrame(df.toArrow())


def test_jaccard_components_are_correct_after_shuffle_loss(
    spark, as_if_large, tiny_documents, monkeypatch
):
    monkeypatch.setattr(
        shingle_sets,
        "store_step",
        lambda df: store_step(recompute_after_shuffle_loss(df)),
    )
    join = JaccardJoin(documents(spark, tiny_documents).repartition(5))
    assert_same_rows(join.components(), expected_components(tiny_documents, 5, 80))


def test_packing_layout_is_unchanged_after_shuffle_loss(spark, as_if_large, tiny_dir):
    layout_df = jobs.packing_layout(spark, tiny_dir)
    assert_same_rows(recompute_after_shuffle_loss(layout_df.select("*")), layout_df)


@pytest.mark.parametrize(
    ("module", "job", "subfolder"),
    [
        (token_records, jobs.export_token_records, "records"),
        (warc, jobs.archive_pages, "archives"),
    ],
)
def test_task_retry_does_not_duplicate_output_files(
    spark, tiny_dir, tmp_path, monkeypatch, module, job, subfolder
):
    def write_twice(df, folder, name):
        df.write.format("noop").mode("overwrite").save()
        return write_new_table(df, folder, name)

    expected = collect_sorted_rows(job(spark, tiny_dir, tmp_path / "once"))
    monkeypatch.setattr(module, "write_new_table", write_twice)
    assert_same_rows(job(spark, tiny_dir, tmp_path / "twice"), expected)
    baseline_files, retry_files = (
        list((tmp_path / run / subfolder).iterdir()) for run in ("once", "twice")
    )
    assert len(baseline_files) == len(retry_files)
