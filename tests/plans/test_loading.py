"""Test that loading jobs are idempotent and reach the same state when rerun after a failure."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortkit.errors import InvalidRowsError, MissingColumnError, MissingTableError
from cohortkit.plans import features, loading, stores, synthesis
from cohortkit.plans.clinical_sql import VALID_LAB, VALID_PATIENT
from cohortkit.plans.quality_sql import CONFORM_CONTACT_FEED
from cohortkit.plans.stores import CohortStore, FeatureStore, RegistryStore
from cohortkit.sources.catalog import CONTACT_FEED, LAB_FEED, REGISTRY, REGISTRY_FEED
from cohortkit.sources.parquet import read_cohort, read_table
from cohortkit.sources.versioned import KeyedTable
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    fail_once,
    run_sql,
)

DANISH_EXTRACT = {
    "cancerregisteret": """
        SELECT patient_id, sex AS koen, age_at_dx AS alder_ved_diagnose, dx_date AS diagnosedato,
               icd10 AS icd10_primær, label AS progression_speed_LATENT
        FROM cancer_registry""",
    "landspatientregisteret": """
        SELECT contact_id AS dw_ek_kontakt, patient_id, contact_date AS dato_ind, contact_type AS kontakttype,
               diagnosis AS p_diagnose
        FROM hospital_contacts""",
    "klinisk_biokemi": """
        SELECT patient_id, sample_date AS proevedato, code AS analyse_kode, name AS analyse_navn, value AS resultat,
               unit AS enhed
        FROM lab_results""",
}


def test_danish_export_overwrites_previous_output(
    spark, as_if_large, tiny_dir, awkward_dir, tmp_path
):
    loading.export_danish_extract(spark, tiny_dir, tmp_path / "new")
    loading.export_danish_extract(spark, awkward_dir, tmp_path / "new")
    for name, query in DANISH_EXTRACT.items():
        stored = run_sql(tmp_path / "new", f"FROM {name}")
        expected = run_sql(awkward_dir, query)
        assert stored.schema == expected.schema
        assert_same_rows(stored, expected)
    contacts_query = "SELECT patient_id, dato_ind FROM landspatientregisteret"
    assert run_sql(tmp_path / "new", contacts_query) == run_sql(
        tmp_path / "new", f"{contacts_query} ORDER BY ALL"
    )


def test_danish_import_raises_on_missing_column(spark, tiny_dir, tmp_path):
    registry = run_sql(tiny_dir, DANISH_EXTRACT["cancerregisteret"])
    pq.write_table(registry.drop_columns("koen"), tmp_path / "cancerregisteret.parquet")
    with pytest.raises(
        MissingColumnError, match="table 'cancerregisteret' has no column 'koen'"
    ):
        loading.import_danish_extract(spark, tmp_path)


@pytest.mark.parametrize("unit", ["us", "ns"])
def test_danish_import_preserves_data(spark, awkward_dir, tmp_path, unit):
    for name, query in DANISH_EXTRACT.items():
        table = run_sql(awkward_dir, query)
        types = [
            pa.timestamp(unit) if pa.types.is_timestamp(dtype) else dtype
            for dtype in table.schema.types
        ]
        pq.write_table(
            table.cast(pa.schema(zip(table.column_names, types))),
            tmp_path / f"{name}.parquet",
        )
    loading.import_danish_extract(spark, tmp_path, tmp_path / "imported")
    for imported_df, original_df in zip(
        read_cohort(spark, tmp_path / "imported"), read_cohort(spark, awkward_dir)
    ):
        assert_same_rows(imported_df, original_df)


@pytest.mark.parametrize(
    "job", [loading.publish_cohort_tables, features.validated_feature_matrix]
)
def test_rerun_overwrites_quarantine(spark, tiny_dir, awkward_dir, tmp_path, job):
    job(spark, tiny_dir, tmp_path)
    assert_matches_sql(job(spark, awkward_dir, tmp_path), job, awkward_dir)
    quarantined = run_sql(
        tmp_path / "quarantine",
        "SELECT * EXCLUDE (errors) FROM lab_results WHERE errors <> ''",
    )
    assert_same_rows(
        quarantined, run_sql(awkward_dir, f"FROM lab_results WHERE NOT ({VALID_LAB})")
    )


@pytest.mark.parametrize(
    "job", [loading.publish_cohort_tables, synthesis.build_synthetic_cohort]
)
def test_overwriting_input_directory_raises(spark, tiny_dir, tmp_path, job):
    loading.publish_cohort_tables(spark, tiny_dir, tmp_path)
    with pytest.raises(ValueError, match="input folder"):
        job(spark, tmp_path, f"file://{tmp_path}/")


def test_load_commits_only_when_valid_and_complete(
    spark, tiny_dir, empty_dir, tmp_path, monkeypatch
):
    clean_dir = tmp_path / "clean"
    store_dir = tmp_path / "store"
    store = CohortStore(spark, store_dir)
    with pytest.raises(MissingTableError):
        store.read()
    loading.publish_cohort_tables(spark, tiny_dir, clean_dir)
    assert all(
        row.accepted
        for row in loading.cohort_load_gate(spark, clean_dir, store_dir).collect()
    )

    with pytest.raises(InvalidRowsError, match="lab_results has .*value:range"):
        loading.load_cohort(spark, tiny_dir, store_dir)
    fail_once(monkeypatch, stores, "write_tables")
    with pytest.raises(Stopped):
        loading.load_cohort(spark, empty_dir, store_dir)
    for stored_df, expected_df in zip(store.read(), read_cohort(spark, clean_dir)):
        assert_same_rows(stored_df, expected_df)

    loading.load_cohort(spark, empty_dir, store_dir)
    assert all(df.isEmpty() for df in store.read())


@pytest.mark.parametrize(
    "job", [loading.registry_upsert, loading.feature_matrix_refresh]
)
@pytest.mark.parametrize(
    "step",
    [(KeyedTable, "replace"), (stores, "append_messages"), (KeyedTable, "upsert")],
)
def test_rerun_after_failure_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch, job, step
):
    fail_once(monkeypatch, *step)
    with pytest.raises(Stopped):
        job(spark, awkward_dir, tmp_path)
    assert_matches_sql(job(spark, awkward_dir, tmp_path), job, awkward_dir)


def test_registry_store_handles_out_of_order_and_duplicate_reports(
    spark, awkward_dir, tmp_path
):
    store = RegistryStore(spark, tmp_path)
    reports_df = read_table(spark, awkward_dir, REGISTRY_FEED)
    store.start_from(read_table(spark, awkward_dir, REGISTRY))
    for month in (2, 3, 1, 2):
        store.apply(reports_df.where(F.month("sent_at") == month))
    assert_matches_sql(store.read(), loading.registry_upsert, awkward_dir)
    invalid = run_sql(
        awkward_dir,
        f"SELECT DISTINCT report_id FROM registry_feed WHERE NOT ({VALID_PATIENT})",
    )
    assert_same_rows(
        run_sql(tmp_path / "quarantine", "SELECT report_id FROM registry_feed"), invalid
    )


def test_overlapping_incremental_batches_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    store = FeatureStore(spark, tmp_path)
    store.start_from(read_cohort(spark, awkward_dir))
    for months in ([3], [1, 3], [2]):
        feeds = (
            read_table(spark, awkward_dir, spec) for spec in (CONTACT_FEED, LAB_FEED)
        )
        store.apply(
            *(feed_df.where(F.month("sent_at").isin(months)) for feed_df in feeds)
        )
    assert_matches_sql(store.read(), loading.feature_matrix_refresh, awkward_dir)
    quarantined = run_sql(
        tmp_path / "quarantine",
        "SELECT message_id, errors FROM hospital_contacts_messages",
    )
    invalid = run_sql(
        awkward_dir,
        f"SELECT message_id, errors FROM ({CONFORM_CONTACT_FEED}) WHERE NOT valid",
    )
    assert_same_rows(quarantined, invalid)
