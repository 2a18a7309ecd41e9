"""DuckDB SQL reference queries for the data quality jobs."""

from cohortkit.plans.clinical_sql import NUMBER_PATTERN

_TIMESTAMP_PATTERN = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'"
)

SCHEMA_CHECK = """
    WITH declared(tables, columns) AS (VALUES
        (['cancer_registry', 'registry_feed'], ['patient_id', 'sex', 'age_at_dx', 'dx_date', 'icd10', 'label']),
        (['hospital_contacts', 'contact_feed'],
         ['contact_id', 'patient_id', 'contact_date', 'contact_type', 'diagnosis']),
        (['lab_results', 'lab_feed'], ['patient_id', 'sample_date', 'code', 'name', 'value', 'unit'])
    ),
    expected AS (
        SELECT table_name, unnest(columns) AS column_name
        FROM (SELECT unnest(tables) AS table_name, columns FROM declared)
    )
    SELECT table_name, column_name,
           CASE WHEN column_name IN ('age_at_dx', 'label') THEN 'bigint' WHEN column_name = 'value' THEN 'double'
                WHEN suffix(column_name, '_date') THEN 'timestamp' ELSE 'string' END AS expected_type,
           replace(lower(data_type), 'varchar', 'string') AS actual_type,
           actual_type IS NOT DISTINCT FROM expected_type AS ok
    FROM expected LEFT JOIN information_schema.columns USING (table_name, column_name)
"""

CONFORM_LAB_FEED = f"""
    WITH parsed AS (
        SELECT DISTINCT message_id, patient_id, sample_date, code, name, value, unit,
               CASE WHEN regexp_full_match(sample_date, {_TIMESTAMP_PATTERN}) AND sample_date >= '0001'
                    THEN TRY_CAST(sample_date AS TIMESTAMP) END AS moment,
               CASE WHEN regexp_full_match(trim(value, ' '), {NUMBER_PATTERN}) AND isfinite(TRY_CAST(value AS DOUBLE))
                    THEN TRY_CAST(value AS DOUBLE) END AS number
        FROM lab_feed
    )
    SELECT message_id, patient_id, moment AS sample_date, code, name, number AS value, unit,
           concat_ws(',',
               if(code IS NULL, 'code:required', NULL),
               if(name IS NULL, 'name:required', NULL),
               if(patient_id IS NULL, 'patient_id:required', NULL),
               CASE WHEN sample_date IS NULL THEN 'sample_date:required'
                    WHEN moment IS NULL THEN 'sample_date:type' END,
               if(unit IS NULL, 'unit:required', NULL),
               CASE WHEN value IS NULL THEN 'value:required' WHEN number IS NULL THEN 'value:type'
                    WHEN number < 0 THEN 'value:range' END) AS errors,
           errors = '' AS valid
    FROM parsed
"""

CONFORM_CONTACT_FEED = f"""
    WITH parsed AS (
        SELECT DISTINCT message_id, contact_id, patient_id, contact_date, contact_type, diagnosis,
               CASE WHEN regexp_full_match(contact_date, {_TIMESTAMP_PATTERN}) AND contact_date >= '0001'
                    THEN TRY_CAST(contact_date AS TIMESTAMP) END AS moment
        FROM contact_feed
    )
    SELECT message_id, contact_id, patient_id, moment AS contact_date, contact_type, diagnosis,
           concat_ws(',',
               CASE WHEN contact_date IS NULL THEN 'contact_date:required'
                    WHEN moment IS NULL THEN 'contact_date:type' END,
               if(contact_id IS NULL, 'contact_id:required', NULL),
               CASE WHEN contact_type IS NULL THEN 'contact_type:required'
                    WHEN contact_type NOT IN ('Ambulant', 'Indlagt') THEN 'contact_type:set' END,
               if(diagnosis IS NULL, 'diagnosis:required', NULL),
               if(patient_id IS NULL, 'patient_id:required', NULL)) AS errors,
           errors = '' AS valid
    FROM parsed
"""

REGISTRY_VIOLATIONS = """
    WITH cells AS (
        SELECT patient_id, unnest(['sex', 'age_at_dx', 'dx_date', 'icd10', 'label']) AS column_name,
               unnest([sex, age_at_dx::VARCHAR, dx_date::VARCHAR, icd10, label::VARCHAR]) AS found,
               unnest([if(sex IN ('M', 'K'), NULL, 'set'), if(age_at_dx BETWEEN 18 AND 120, NULL, 'range'),
                       NULL, NULL, if(label IN (0, 1), NULL, 'set')]) AS fault
        FROM cancer_registry
    )
    SELECT patient_id, column_name, if(found IS NULL, 'required', fault) AS rule, found
    FROM cells WHERE found IS NULL OR fault IS NOT NULL
"""

_HISTORY_RULES = [
    *(
        ("hospital_contacts", column, "required", f"{column} IS NULL")
        for column in (
            "contact_id",
            "patient_id",
            "contact_date",
            "contact_type",
            "diagnosis",
        )
    ),
    (
        "hospital_contacts",
        "contact_type",
        "set",
        "contact_type NOT IN ('Ambulant', 'Indlagt')",
    ),
    *(
        ("lab_results", column, "required", f"{column} IS NULL")
        for column in ("patient_id", "sample_date", "code", "name", "value", "unit")
    ),
    ("lab_results", "value", "range", "value < 0 OR isnan(value)"),
]
HISTORY_VIOLATION_COUNTS = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS n_rows,
           count(*) FILTER ({is_invalid}) AS n_failed, count(DISTINCT patient_id) FILTER ({is_invalid}) AS n_patients
    FROM {table}
    """ for table, column, rule, is_invalid in _HISTORY_RULES)

LINKAGE_AUDIT = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (fate = 1) AS n_no_id,
           count(*) FILTER (fate = 2) AS n_unregistered, count(*) FILTER (fate = 3) AS n_undated,
           count(*) FILTER (fate = 4) AS n_before_dx, count(*) FILTER (fate = 5) AS n_follow_up,
           count(DISTINCT patient_id) FILTER (fate = 2) AS n_unregistered_ids,
           (SELECT count(*) FROM cancer_registry ANTI JOIN {table} USING (patient_id)) AS n_patients_without
    FROM (
        SELECT h.patient_id,
               CASE WHEN h.patient_id IS NULL THEN 1 WHEN r.patient_id IS NULL THEN 2
                    WHEN {time_col} IS NULL OR dx_date IS NULL THEN 3 WHEN {time_col} < dx_date THEN 4 ELSE 5 END AS fate
        FROM {table} h LEFT JOIN cancer_registry r ON r.patient_id = h.patient_id
    )
    """
    for table, time_col in (
        ("hospital_contacts", "contact_date"),
        ("lab_results", "sample_date"),
    )
)

CONTACT_ID_REUSE = """
    SELECT contact_id, count(*) AS n_rows,
           count(DISTINCT (patient_id, contact_date, contact_type, diagnosis)) AS n_versions,
           count(DISTINCT patient_id) AS n_patients, if(n_versions = 1, 'repeat', 'collision') AS kind
    FROM hospital_contacts WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1
"""
