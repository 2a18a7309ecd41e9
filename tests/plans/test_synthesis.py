from datetime import datetime

import pytest

from cohortkit.errors import InvalidRowsError
from cohortkit.plans import synthesis
from cohortkit.plans.clinical_sql import LINKED_CONTACTS, LINKED_LABS
from cohortkit.sources.catalog import ALC, B2M, REGISTRY
from cohortkit.sources.parquet import read_cohort, read_table, write_tables
from tests.brute_force import is_mean_close
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def assert_contact_distributions(contacts):
    assert contacts.day.between(0, 1799).all() and is_mean_close(contacts.day, 899.5)
    assert contacts.contact_id.str.fullmatch(r"KONT-[1-9]\d{5}").all()
    assert is_mean_close(contacts.contact_id.str[5:].astype(int), 549_999)
    assert set(contacts.contact_type) == {"Ambulant"} and set(contacts.diagnosis) == {
        "DC911"
    }
    for label, (n_min, n_max) in {0: (2, 14), 1: (10, 29)}.items():
        visit_counts = contacts[contacts.label == label].groupby("patient_id").size()
        assert set(visit_counts) == set(range(n_min, n_max + 1)) and is_mean_close(
            visit_counts, (n_min + n_max) / 2
        )


def assert_lab_distributions(labs):
    assert set(zip(labs.code, labs.name, labs.unit)) == {ALC, B2M}
    assert (labs.value == labs.value.round(2)).all()
    for label, mean_slope in {0: 0.0025, 1: 0.03}.items():
        alc, b2m = (
            labs[(labs.label == label) & (labs.code == analyte.code)]
            for analyte in (ALC, B2M)
        )
        assert alc.value.min() >= 1 and is_mean_close(
            alc.value, 15 + mean_slope * alc.day
        )
        assert b2m.value.min() >= 0.5 and is_mean_close(
            b2m.value, 2.5 + 0.05 * (15 + mean_slope * b2m.day)
        )


def with_days_since_diagnosis(spark, input_dir, events_df, time_col):
    events = to_sorted_pandas(
        events_df.join(read_table(spark, input_dir, REGISTRY), "patient_id"),
        "patient_id",
    )
    return events.assign(day=(events[time_col] - events.dx_date).dt.days)


def test_synthetic_cohort_matches_expected_distributions_and_overwrites_output(
    spark, tmp_path
):
    synthesis.write_synthetic_cohort(spark, 20, tmp_path, seed=1)
    patients = to_sorted_pandas(
        synthesis.write_synthetic_cohort(spark, 10_000, tmp_path), "patient_id"
    )
    assert list(patients.patient_id) == [
        f"SYNT-{number:05d}" for number in range(1, 10_001)
    ]
    assert is_mean_close(patients.label, 0.25) and is_mean_close(
        patients.sex == "M", 0.6
    )
    assert patients.age_at_dx.between(40, 95).all() and is_mean_close(
        patients.age_at_dx, 69.5
    )
    assert patients.dx_date.between(datetime(2015, 1, 1), datetime(2023, 12, 30)).all()
    assert (patients.dx_date == patients.dx_date.dt.normalize()).all()
    assert is_mean_close((patients.dx_date - datetime(2015, 1, 1)).dt.days, 3285 / 2)
    assert (patients.n_labs == 2 * patients.n_contacts).all()

    assert_contact_distributions(run_sql(tmp_path, LINKED_CONTACTS).to_pandas())
    assert_lab_distributions(run_sql(tmp_path, LINKED_LABS).to_pandas())
    visits = run_sql(tmp_path, "SELECT patient_id, contact_date FROM hospital_contacts")
    assert visits.equals(
        visits.sort_by([("patient_id", "ascending"), ("contact_date", "ascending")])
    )
    assert_same_rows(
        visits,
        run_sql(
            tmp_path,
            "SELECT patient_id, sample_date FROM lab_results WHERE unit = 'mg/L'",
        ),
    )


def test_validation_failure_aborts_job_before_writing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(synthesis, "OUTPATIENT", "Akut")
    with pytest.raises(InvalidRowsError, match="contact_type:set"):
        synthesis.write_synthetic_cohort(spark, 50, tmp_path)
    assert not any(tmp_path.iterdir())


def test_cohort_size_matches_registry_row_count(spark, tiny_dir, empty_dir):
    size = read_table(spark, tiny_dir, REGISTRY).count()
    assert_same_rows(
        synthesis.build_synthetic_cohort(spark, tiny_dir),
        synthesis.write_synthetic_cohort(spark, size),
    )
    assert synthesis.build_synthetic_cohort(spark, empty_dir).isEmpty()


def test_contacts_are_generated_for_each_patient_with_label_and_diagnosis_date(
    spark, sample_dir
):
    contacts = with_days_since_diagnosis(
        spark, sample_dir, synthesis.synth_contacts(spark, sample_dir), "contact_date"
    )
    eligible = run_sql(
        sample_dir,
        "SELECT patient_id FROM cancer_registry WHERE label IN (0, 1) AND dx_date NOTNULL",
    )
    assert set(contacts.patient_id) == set(eligible["patient_id"].to_pylist())
    assert (contacts.visit_no == contacts.groupby("patient_id").visit_no.rank()).all()
    assert (contacts.contact_date.dt.time == contacts.dx_date.dt.time).all()
    assert_contact_distributions(contacts)


def test_labs_are_generated_for_each_follow_up_contact_including_duplicates(
    spark, awkward_dir, as_if_large
):
    labs_df = synthesis.synth_labs(spark, awkward_dir)
    query = f"SELECT patient_id, contact_date FROM ({LINKED_CONTACTS}) WHERE label IN (0, 1) AND day >= 0"
    assert_same_rows(
        labs_df.select("patient_id", "sample_date"),
        collect_sorted_rows(run_sql(awkward_dir, query)) * 2,
    )
    assert_lab_distributions(
        with_days_since_diagnosis(spark, awkward_dir, labs_df, "sample_date")
    )


@pytest.mark.parametrize("job", [synthesis.synth_contacts, synthesis.synth_labs])
def test_generated_rows_depend_on_seed_not_partitioning(
    spark, awkward_dir, tmp_path, job
):
    repartitioned = {
        name: df.repartition(5)
        for name, df in read_cohort(spark, awkward_dir).by_name().items()
    }
    write_tables(spark, repartitioned, tmp_path)
    baseline_rows = collect_sorted_rows(job(spark, awkward_dir))
    assert collect_sorted_rows(job(spark, tmp_path)) == baseline_rows
    assert collect_sorted_rows(job(spark, awkward_dir, seed=1)) != baseline_rows
