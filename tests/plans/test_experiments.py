from cohortkit.plans.experiments import record_holdout_metrics
from tests.support import assert_matches_sql


def test_record_holdout_metrics_is_idempotent(spark, awkward_dir, tmp_path):
    record_holdout_metrics(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        record_holdout_metrics(spark, awkward_dir, tmp_path),
        record_holdout_metrics,
        awkward_dir,
    )


def test_later_evaluation_preserves_existing_rows_and_increments_step(
    spark, awkward_dir, tmp_path
):
    old_df = record_holdout_metrics(spark, awkward_dir, tmp_path)
    new_df = record_holdout_metrics(
        spark, awkward_dir, tmp_path, evaluated_at="2026-05-01"
    )
    assert old_df.exceptAll(new_df).isEmpty()
    steps = dict(old_df.where("is_new").select("run_id", "step").collect())
    assert dict(new_df.exceptAll(old_df).select("run_id", "step").collect()) == {
        run: steps[run] + 1 for run in steps
    }
