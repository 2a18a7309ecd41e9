"""Feature tests using a synthetic six-patient cohort whose expected results can be calculated by hand."""

from datetime import datetime, timedelta

import pytest

from cohortkit.errors import MissingTableError, UnmatchedKeyError, UnseenCategoryError
from cohortkit.plans import exploration, features, histories, preparation, trajectories
from cohortkit.sources.catalog import ALC, B2M, CONTACTS, LABS, REGISTRY
from tests.support import add_file, assert_matches_sql, assert_same_rows, run_sql

DIAGNOSIS_DATE = datetime(2020, 1, 1)
PATIENTS = {
    "P1": ("M", 70, 1),
    "P2": ("K", 60, 0),
    "P3": ("M", 80, 0),
    "P4": ("K", 66, 0),
    "P5": ("M", 74, 1),
    "P6": ("K", 55, 0),
}
CONTACT_DAYS = {
    "P1": [0, 100, 200],
    "P2": [10, 110],
    "P3": [30],
    "P5": [100, 100],
    "P6": [5],
}
READINGS = {
    ("P1", ALC): [(0, 10), (100, 13), (200, 16)],
    ("P1", B2M): [(0, 3)],
    ("P2", ALC): [(10, 15), (110, 14)],
    ("P3", ALC): [(30, 12)],
    ("P5", ALC): [(100, 10), (100, 20)],
    ("P6", B2M): [(5, 2.5)],
    ("unregistered", ALC): [(0, 99)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def get_date(day):
        return DIAGNOSIS_DATE + timedelta(days=day)

    path = tmp_path_factory.mktemp("cohort")
    patients = [
        (patient, sex, age, DIAGNOSIS_DATE, "DC911", label)
        for patient, (sex, age, label) in PATIENTS.items()
    ]
    contacts = [
        ("C", patient, get_date(day), "Ambulant", "DC911")
        for patient, days in CONTACT_DAYS.items()
        for day in days
    ]
    labs = [
        (patient, get_date(day), analyte.code, analyte.name, value, analyte.unit)
        for (patient, analyte), readings in READINGS.items()
        for day, value in readings
    ]
    for spec, rows in ((REGISTRY, patients), (CONTACTS, contacts), (LABS, labs)):
        add_file(path, spec, rows)
    return str(path)


def test_feature_matrix(spark, folder):
    expected = [
        ("P1", "M", 70, 1, 16.0, 10.0, 3, 0.03, 3),
        ("P2", "K", 60, 0, 15.0, 14.0, 2, -0.01, 2),
        ("P3", "M", 80, 0, 12.0, 12.0, 1, 0.0, 1),
        ("P4", "K", 66, 0, None, None, 0, None, 0),
        ("P5", "M", 74, 1, 20.0, 10.0, 2, 0.0, 2),
        ("P6", "K", 55, 0, None, None, 0, None, 1),
    ]
    assert_same_rows(features.feature_matrix(spark, folder), expected)


def test_feature_matrix_for_different_analyte_overwrites_output(
    spark, folder, tmp_path
):
    features.feature_matrix(spark, folder, tmp_path)
    features.feature_matrix(spark, folder, tmp_path, code=B2M.code)
    stored = run_sql(
        tmp_path,
        "SELECT patient_id, value_max FROM feature_matrix WHERE n_readings > 0",
    )
    assert_same_rows(stored, [("P1", 3.0), ("P6", 2.5)])


def test_cohort_summary_statistics(spark, folder):
    assert_same_rows(
        exploration.cohort_summary(spark, folder),
        [(6, 67.5, 6, 100 / 3, "67.5 år", "33.3 %")],
    )
    assert_same_rows(
        features.missing_profile(spark, folder).where("feature = 'total'"),
        [("total", 42, 6)],
    )
    visit_stats_df = exploration.visit_box_stats(spark, folder).select(
        "label", "n", "median"
    )
    assert_same_rows(visit_stats_df, [(0, 3, 1.0), (1, 2, 2.5)])
    pooled_trend_df = trajectories.alc_trend(spark, folder).where("scope = 'all'")
    assert_same_rows(
        pooled_trend_df, [("all", 8, 0.020223, 12.106892, 0.159826)], tolerance=1e-6
    )


def test_explorer_report_overwrites_chart_tables(spark, folder, tiny_dir, tmp_path):
    exploration.cohort_explorer_report(spark, folder, tmp_path)
    exploration.cohort_explorer_report(spark, tiny_dir, tmp_path)
    tables = {path.stem: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert_matches_sql(tables["headline"], exploration.cohort_explorer_report, tiny_dir)
    for chart in ("age_histogram", "visit_box_stats", "lab_box_stats", "lab_preview"):
        assert_matches_sql(tables[chart], getattr(exploration, chart), tiny_dir)
    assert (
        tables["registry_preview"].count() == tables["contact_preview"].count() == 100
    )


def test_saved_statistics_apply_to_another_cohort_without_refitting(
    spark, folder, tiny_dir, tmp_path
):
    statistics = {
        row.feature: row
        for row in preparation.preprocessor_statistics(
            spark, tiny_dir, tmp_path
        ).collect()
    }
    same_cohort_df = preparation.preprocessed_matrix(
        spark, tiny_dir, statistics_dir=tmp_path
    )
    assert_matches_sql(same_cohort_df, preparation.preprocessed_matrix, tiny_dir)
    no_history_row = (
        preparation.preprocessed_matrix(spark, folder, tmp_path)
        .where("patient_id = 'P4'")
        .first()
    )
    slope_stats = statistics["slope"]
    assert no_history_row.slope == pytest.approx(
        (slope_stats.fill_value - slope_stats.center) / slope_stats.spread
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.preprocessor_statistics,
        preparation.preprocessed_matrix,
        preparation.impute_mode,
    ],
)
def test_unlabelled_patients_are_excluded_from_fitting(spark, tmp_path, job):
    add_file(
        tmp_path,
        REGISTRY,
        [
            ("P1", None, 70, None, None, 1),
            ("P2", "M", 60, DIAGNOSIS_DATE, "DC911", None),
        ],
    )
    add_file(tmp_path, CONTACTS, [])
    add_file(
        tmp_path, LABS, [("P2", DIAGNOSIS_DATE, ALC.code, ALC.name, 12.0, ALC.unit)]
    )
    assert_matches_sql(job(spark, tmp_path), job, tmp_path)


def test_jobs_raise_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="cancer_registry"):
        features.feature_matrix(spark, tmp_path)


def test_strict_jobs_raise_on_unmatched_keys_and_unseen_categories(spark, awkward_dir):
    with pytest.raises(UnmatchedKeyError, match="message_id"):
        histories.first_record_lookup(spark, awkward_dir, strict=True)
    with pytest.raises(UnseenCategoryError, match="no training row"):
        preparation.one_hot_encode(spark, awkward_dir, strict=True)


def test_contact_timeline_is_written_in_sorted_order(
    spark, awkward_dir, as_if_large, tmp_path
):
    histories.contact_timeline(spark, awkward_dir, tmp_path)
    row_numbers = run_sql(tmp_path, "SELECT row_no FROM contact_timeline")[
        "row_no"
    ].to_pylist()
    assert row_numbers == list(range(1, 4501))
