import math

import numpy as np
import pytest
from cohortkit.plans import progression
from cohortkit.plans.clinical import MODEL_INPUTS
from cohortkit.plans.features_sql import (
    FEATURE_MATRIX,
    FIRST_YEAR_FEATURES,
    MISSING_PROFILE,
)
from cohortkit.plans.preparation import (
    prepare_training_sets,
    preprocessed_matrix,
    stratified_split,
)
from cohortkit.sources.catalog import CONTACTS, LABS, REGISTRY
from tests.brute_force import (
    fit_logistic_weights,
    pairwise_auc,
    build_patient_inputs,
    probabilities,
    assign_unshuffled_folds,
)
from tests.support import add_file, to_sorted_pandas, assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_patients_with_split(spark, input_dir, query=FEATURE_MATRIX):
    """Return features sorted by patient ID, with each labelled patient's train/test assignment."""
    features = run_sql(input_dir, f"FROM ({query}) ORDER BY patient_id").to_pandas()
    split_by_patient = dict(
        stratified_split(spark, input_dir).select("patient_id", "split").collect()
    )
    return features.assign(
        split=features.patient_id.map(split_by_patient).fillna("unlabelled")
    )


def compute_reference_scores(patients, is_train):
    inputs = build_patient_inputs(patients, is_train)
    return probabilities(
        inputs,
        fit_logistic_weights(
            inputs[is_train], patients.label[is_train].to_numpy(), c=1
        ),
    )


def compute_reference_metrics(patients, is_train, is_test):
    labels = patients.label[is_test]
    scores = compute_reference_scores(patients, is_train)[is_test]
    return (
        int(is_train.sum()),
        int(is_test.sum()),
        ((scores > 0.5) == labels).mean(),
        pairwise_auc(labels, scores),
    )


def test_train_and_test_sets_are_preprocessed_with_training_statistics(
    spark, folder, tiny_dir, tmp_path
):
    prepare_training_sets(spark, tiny_dir, tmp_path)
    prepared_df = prepare_training_sets(spark, folder, tmp_path)
    patients = load_patients_with_split(spark, folder).query("split != 'unlabelled'")
    inputs = build_patient_inputs(patients, patients.split == "train").tolist()
    expected = [
        (row.patient_id, int(row.label), row.split, *vec)
        for row, vec in zip(patients.itertuples(), inputs)
    ]
    assert_same_rows(prepared_df, expected)

    for table, split in (("training_set", "train"), ("test_set", "test")):
        assert_same_rows(
            run_sql(tmp_path, f"FROM {table}"),
            prepared_df.where(f"split = '{split}'").drop("split"),
        )
    preview_query = "SELECT row_number() OVER (ORDER BY patient_id), * FROM training_set ORDER BY 1 LIMIT 50"
    assert_same_rows(
        run_sql(tmp_path, "FROM training_preview"), run_sql(tmp_path, preview_query)
    )
    assert_same_rows(
        preprocessed_matrix(spark, folder, tmp_path).where("label IN (0, 1)"),
        prepared_df.drop("split"),
    )


def test_empty_cohort_returns_empty_training_sets(spark, tiny_dir, empty_dir):
    empty_df = prepare_training_sets(spark, empty_dir)
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes == prepare_training_sets(spark, tiny_dir).dtypes
    )


def test_logistic_coefficients(spark, folder):
    patients = load_patients_with_split(spark, folder)
    is_labelled = patients.split != "unlabelled"
    weights = fit_logistic_weights(
        build_patient_inputs(patients, is_labelled)[is_labelled],
        patients.label[is_labelled].to_numpy(),
        c=1,
    )
    expected = zip(["intercept", *MODEL_INPUTS], weights)
    assert_same_rows(
        progression.logistic_coefficients(spark, folder), expected, tolerance=2e-4
    )


def test_odds_ratio_matches_odds_change_per_feature_step(spark, sample_dir):
    patients = load_patients_with_split(spark, sample_dir)
    is_labelled = patients.split != "unlabelled"
    patient_index = patients[~is_labelled & patients.n_events.between(5, 15)].index[0]
    ratios = {
        row.feature: row
        for row in progression.logistic_odds_ratios(spark, sample_dir).collect()
    }
    assert set(ratios) == set(MODEL_INPUTS) and ratios["sex_m"].step == 1

    perturbed = patients.assign(
        n_events=patients.n_events + ratios["n_events"].step * ~is_labelled
    )
    before, after = (
        compute_reference_scores(pdf, is_labelled)[patient_index]
        for pdf in (patients, perturbed)
    )
    assert ratios["n_events"].odds_ratio == pytest.approx(
        after / (1 - after) / (before / (1 - before)), rel=1e-3
    )


def test_logistic_patient_scores(spark, folder):
    patients = load_patients_with_split(spark, folder)
    scored = to_sorted_pandas(
        progression.logistic_patient_scores(spark, folder), "patient_id"
    )
    assert scored[["patient_id", "label", "split"]].equals(
        patients[["patient_id", "label", "split"]]
    )
    assert scored.score.to_numpy() == pytest.approx(
        compute_reference_scores(patients, patients.split == "train"), abs=1e-3
    )
    assert (scored.prediction == (scored.score > 0.5)).all()


def test_cross_validation_refits_preprocessing_per_fold(spark, folder):
    patients = load_patients_with_split(spark, folder).query("split != 'unlabelled'")
    folds = assign_unshuffled_folds(patients.label)
    expected = [
        (fold, *compute_reference_metrics(patients, folds != fold, folds == fold))
        for fold in range(5)
    ]
    assert_same_rows(
        progression.cohort_cross_validation(spark, folder), expected, tolerance=1e-3
    )


def test_first_year_model_check(spark, folder):
    feature_sets = {
        "full": load_patients_with_split(spark, folder),
        "first_year": load_patients_with_split(spark, folder, FIRST_YEAR_FEATURES),
    }
    expected = [
        (
            name,
            *compute_reference_metrics(
                patients, patients.split == "train", patients.split == "test"
            ),
        )
        for name, patients in feature_sets.items()
    ]
    assert_same_rows(
        progression.first_year_model_check(spark, folder), expected, tolerance=1e-3
    )


def test_forest_patient_scores_meet_holdout_accuracy_and_auc_thresholds(
    spark, sample_dir
):
    scored = to_sorted_pandas(
        progression.forest_patient_scores(spark, sample_dir), "patient_id"
    )
    assert list(scored.split) == list(load_patients_with_split(spark, sample_dir).split)
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score > 0.5)).all()
    )
    holdout = scored[scored.split == "test"]
    assert (holdout.prediction == holdout.label).mean() >= 0.79 and pairwise_auc(
        holdout.label, holdout.score
    ) >= 0.8


def test_training_reports_metrics_for_both_models(spark, sample_dir):
    patients = load_patients_with_split(spark, sample_dir)
    n_train, n_test, *logistic_metrics = compute_reference_metrics(
        patients, patients.split == "train", patients.split == "test"
    )
    report = to_sorted_pandas(
        progression.train_progression_models(spark, sample_dir), "model", "entry"
    )
    assert list(report.model) == ["forest"] * 4 + ["logistic"] * 4
    assert list(report.entry) == ["0", "1", "macro", "weighted"] * 2
    assert (
        set(report.n_train) == {n_train}
        and report.accuracy.min() >= 0.79
        and report.roc_auc.min() >= 0.75
    )
    weighted = report[report.entry == "weighted"]
    assert set(weighted.support) == {n_test} and list(weighted.recall) == pytest.approx(
        list(weighted.accuracy)
    )
    assert list(weighted.iloc[1][["accuracy", "roc_auc"]]) == pytest.approx(
        logistic_metrics, abs=1e-3
    )


def test_forest_walkthrough_writes_intermediate_tables(spark, sample_dir, tmp_path):
    ranking = to_sorted_pandas(
        progression.forest_walkthrough(spark, sample_dir, tmp_path),
        "importance",
        "feature",
    )
    assert list(ranking.importance_rank) == list(
        range(1, 8)
    ) and ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance[ranking.feature.isin(["age_at_dx", "sex_m"])].sum() < 0.3
    assert ranking.test_auc.min() >= 0.8

    missing_profile = run_sql(sample_dir, MISSING_PROFILE)
    assert_same_rows(run_sql(tmp_path, "FROM missing_cells"), missing_profile)
    missing_counts = (
        missing_profile.to_pandas()
        .set_index("feature")
        .n_missing.rename({"sex": "sex_m"})
    )
    assert list(ranking.n_missing) == list(missing_counts[ranking.feature])
    assert_same_rows(
        run_sql(tmp_path, "FROM feature_matrix"), run_sql(sample_dir, FEATURE_MATRIX)
    )

    patients = load_patients_with_split(spark, sample_dir)
    is_train = patients.split == "train"
    stored = run_sql(tmp_path, "FROM training_matrix ORDER BY patient_id").to_pandas()
    np.testing.assert_allclose(
        stored[list(MODEL_INPUTS)],
        build_patient_inputs(patients, is_train)[is_train],
        atol=1e-9,
    )


def test_both_models_recover_synthetic_signal(spark, sample_dir, tmp_path):
    n_patients = len(load_patients_with_split(spark, sample_dir))
    metrics_df = progression.synthetic_signal_recovery(spark, sample_dir, tmp_path)
    assert {row.model for row in metrics_df.collect()} == {"logistic", "forest"}
    for row in metrics_df.collect():
        assert (row.n_test, row.n_train + row.n_test, row.n_missing) == (
            math.ceil(n_patients / 5),
            n_patients,
            0,
        )
        assert row.accuracy >= 0.95 and row.roc_auc >= 0.98
    assert_same_rows(progression.measure_signal(spark, tmp_path), metrics_df)


@pytest.mark.parametrize("name", progression.__all__)
def test_empty_cohort_returns_empty_result_with_same_schema(
    spark, awkward_dir, empty_dir, name
):
    populated_df, empty_df = (
        getattr(progression, name)(spark, input_dir)
        for input_dir in (awkward_dir, empty_dir)
    )
    assert (
        not populated_df.isEmpty()
        and empty_df.isEmpty()
        and empty_df.dtypes == populated_df.dtypes
    )


def test_patients_are_scored_when_contacts_and_labs_are_empty(spark, tmp_path):
    add_file(
        tmp_path,
        REGISTRY,
        [(f"P{age}", None, age, None, None, int(age > 60)) for age in range(40, 80)],
    )
    add_file(tmp_path, CONTACTS, [])
    add_file(tmp_path, LABS, [])
    assert progression.logistic_coefficients(spark, tmp_path).isEmpty()
    for job in (progression.logistic_patient_scores, progression.forest_patient_scores):
        scored = to_sorted_pandas(job(spark, tmp_path), "patient_id")
        assert len(scored) == 40 and pairwise_auc(scored.label, scored.score) > 0.9
