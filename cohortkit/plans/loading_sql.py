"""DuckDB SQL reference queries for the loading jobs."""

from cohortkit.plans.clinical_sql import (
    PATIENT_FEATURES,
    VALID_CONTACT,
    VALID_LAB,
    VALID_PATIENT,
)
from cohortkit.plans.quality_sql import CONFORM_CONTACT_FEED, CONFORM_LAB_FEED

_VALIDITY_PREDICATES = {
    "cancer_registry": VALID_PATIENT,
    "hospital_contacts": VALID_CONTACT,
    "lab_results": VALID_LAB,
}

_DANISH_COLUMNS = {
    (
        "cancerregisteret",
        "cancer_registry",
    ): """patient_id:patient_id:string koen:sex:string
        alder_ved_diagnose:age_at_dx:bigint diagnosedato:dx_date:timestamp_ntz icd10_primær:icd10:string
        progression_speed_LATENT:label:bigint""",
    (
        "landspatientregisteret",
        "hospital_contacts",
    ): """dw_ek_kontakt:contact_id:string patient_id:patient_id:string
        dato_ind:contact_date:timestamp_ntz kontakttype:contact_type:string p_diagnose:diagnosis:string""",
    (
        "klinisk_biokemi",
        "lab_results",
    ): """patient_id:patient_id:string proevedato:sample_date:timestamp_ntz
        analyse_kode:code:string analyse_navn:name:string resultat:value:double enhed:unit:string""",
}

EXPORT_DANISH_EXTRACT = "UNION ALL".join(
    f"""
    SELECT '{stored_table}' AS table_name, '{stored}' AS column_name, {number} AS column_no, '{dtype}' AS data_type,
        count(*) AS n_rows, count(*) - count({source}) AS n_null, count(DISTINCT {source}) AS n_distinct
    FROM {table}
    """
    for (stored_table, table), columns in _DANISH_COLUMNS.items()
    for number, (stored, source, dtype) in enumerate(
        (column.split(":") for column in columns.split()), start=1
    )
)

PUBLISH_COHORT_TABLES = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_read, count(*) FILTER (valid) AS n_published,
           count(*) FILTER (NOT valid) AS n_quarantined, count(DISTINCT patient_id) FILTER (valid) AS n_patients
    FROM (SELECT patient_id, {predicate} AS valid FROM {table})
    """ for table, predicate in _VALIDITY_PREDICATES.items())

COHORT_LOAD_GATE = f"""
    WITH counts AS (SELECT *, bool_and(n_quarantined = 0) OVER () AS clean FROM ({PUBLISH_COHORT_TABLES}))
    SELECT 1 AS attempt, table_name, n_published AS n_offered, 0::BIGINT AS n_invalid, true AS accepted,
           n_published AS n_stored
    FROM counts
    UNION ALL
    SELECT 2, table_name, n_read, n_quarantined, clean, if(clean, n_read, n_published) FROM counts
"""

REGISTRY_UPSERT = f"""
    WITH winners AS (
        FROM registry_feed WHERE {VALID_PATIENT}
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sent_at DESC, report_id DESC) = 1
    )
    SELECT patient_id, sex, age_at_dx, dx_date, icd10, label, report_id,
           if(patient_id IN (SELECT patient_id FROM cancer_registry), 'updated', 'inserted') AS outcome
    FROM winners
    UNION ALL
    SELECT patient_id, sex, age_at_dx, dx_date, icd10, label, NULL, 'kept'
    FROM cancer_registry ANTI JOIN winners USING (patient_id)
"""

FEATURE_MATRIX_REFRESH = f"""
    WITH new_contacts AS (SELECT * EXCLUDE (message_id, errors, valid) FROM ({CONFORM_CONTACT_FEED}) WHERE valid),
         new_labs AS (SELECT * EXCLUDE (message_id, errors, valid) FROM ({CONFORM_LAB_FEED}) WHERE valid),
         hospital_contacts AS (FROM main.hospital_contacts UNION ALL BY NAME FROM new_contacts),
         lab_results AS (FROM main.lab_results UNION ALL BY NAME FROM new_labs)
    SELECT *, patient_id IN (SELECT patient_id FROM new_contacts
                             UNION SELECT patient_id FROM new_labs WHERE code = 'NPU02636') AS refreshed
    FROM ({PATIENT_FEATURES})
"""
