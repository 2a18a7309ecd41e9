"""Executor loss recomputes only some of a stage's tasks, so shuffle partitioning must be deterministic."""

import pytest

from cohortkit.plans import experiments, exploration, histories, synthesis, trajectories
from tests.support import assert_same_rows, collect_sorted_rows


def get_map_output_tracker(spark):
    return spark.sparkContext._jsc.sc().env().mapOutputTracker()


def get_shuffle_ids(tracker):
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


def unregister_every_other_map_output(tracker, shuffle_ids):
    for shuffle_id in shuffle_ids:
        for map_index, status in enumerate(
            tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
        ):
            if map_index % 2 == 0 and status is not None:
                tracker.unregisterMapOutput(shuffle_id, map_index, status.location())


@pytest.mark.parametrize(
    "job",
    [
        histories.analyte_slopes,
        exploration.lab_box_stats,
        experiments.roc_auc,
        synthesis.synth_labs,
        trajectories.alc_scatter_sample,
    ],
)
def test_result_is_unchanged_after_partial_recomputation(
    spark, awkward_dir, as_if_large, job
):
    result_df = job(spark, awkward_dir)
    tracker = get_map_output_tracker(spark)
    existing_shuffle_ids = get_shuffle_ids(tracker)
    expected = collect_sorted_rows(result_df)
    shuffle_ids = get_shuffle_ids(tracker) - existing_shuffle_ids
    assert shuffle_ids
    unregister_every_other_map_output(tracker, shuffle_ids)
    assert_same_rows(result_df, expected)
