"""DuckDB SQL reference queries for the history jobs."""

from cohortkit.plans.clinical_sql import LINKED_CONTACTS, LINKED_LABS, SLOPE

LABS_SINCE_DIAGNOSIS = f"""
    SELECT patient_id, sample_date, code, value, sex, label, day AS days_since_dx FROM ({LINKED_LABS})
"""

FOLLOW_UP_CONTACTS = f"""
    SELECT contact_id, patient_id, contact_date, contact_type, diagnosis, day AS days_since_dx
    FROM ({LINKED_CONTACTS}) WHERE day >= 0
"""

LABS_WITH_PROGNOSIS = f"""
    SELECT patient_id, sample_date, value, unit, sex,
           CASE label WHEN 0 THEN 'Stabil (0)' WHEN 1 THEN 'Hurtig (1)' END AS prognosis
    FROM ({LINKED_LABS}) WHERE name = 'Beta-2-mikroglobulin'
"""

FIRST_RECORD_LOOKUP = """
    WITH records AS (
        SELECT patient_id, 'cancer_registry' AS found_in, NULL::BIGINT AS report_id, dx_date, label FROM cancer_registry
        UNION ALL
        SELECT patient_id, 'registry_feed', report_id, dx_date, label
        FROM registry_feed ANTI JOIN cancer_registry USING (patient_id)
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sent_at, report_id) = 1
    )
    SELECT DISTINCT message_id, patient_id, coalesce(found_in, 'unmatched') AS found_in, report_id, dx_date, label
    FROM contact_feed LEFT JOIN records USING (patient_id)
"""

ANALYTE_SUMMARY = """
    SELECT patient_id, code, max(value) FILTER (isfinite(value)) AS value_max,
           min(value) FILTER (isfinite(value)) AS value_min, count(*) FILTER (isfinite(value)) AS n_readings
    FROM lab_results WHERE patient_id IS NOT NULL AND code IS NOT NULL GROUP BY patient_id, code
"""

ANALYTE_SLOPES = f"""
    SELECT patient_id, code, count(*) AS n_points, min(day) AS first_day, max(day) AS last_day, {SLOPE} AS slope
    FROM ({LINKED_LABS}) WHERE code IS NOT NULL AND isfinite(value) AND day IS NOT NULL GROUP BY patient_id, code
"""

CONTACT_COUNTS = """
    SELECT r.patient_id, label, count(c.patient_id) AS n_events,
           count(*) FILTER (contact_type = 'Ambulant') AS n_outpatient,
           count(*) FILTER (contact_type = 'Indlagt') AS n_admitted,
           count(c.patient_id) FILTER ((contact_type IN ('Ambulant', 'Indlagt')) IS NOT TRUE) AS n_other
    FROM cancer_registry r LEFT JOIN hospital_contacts c ON c.patient_id = r.patient_id GROUP BY r.patient_id, label
"""

CONTACT_TIMELINE = """
    WITH numbered AS (
        SELECT row_number() OVER (ORDER BY patient_id, contact_date, contact_id, contact_type, diagnosis) AS row_no, *
        FROM hospital_contacts
    )
    SELECT row_no,
           if(patient_id IS NULL, NULL, row_number() OVER (PARTITION BY patient_id ORDER BY row_no)) AS visit_no,
           * EXCLUDE (row_no)
    FROM numbered
"""

VISIT_LAB_PANEL = """
    WITH visits AS (
        SELECT patient_id, contact_date::DATE AS visit_date, count(*) AS n_contacts
        FROM hospital_contacts WHERE patient_id IS NOT NULL AND contact_date IS NOT NULL GROUP BY ALL
    )
    SELECT v.patient_id, visit_date, n_contacts,
           count(*) FILTER (code = 'NPU02636') AS n_alc, avg(value) FILTER (code = 'NPU02636') AS alc_mean,
           count(*) FILTER (code = 'NPU01358') AS n_b2m, avg(value) FILTER (code = 'NPU01358') AS b2m_mean
    FROM visits v
    LEFT JOIN lab_results l ON l.patient_id = v.patient_id AND sample_date::DATE = visit_date AND isfinite(value)
    GROUP BY ALL
"""
