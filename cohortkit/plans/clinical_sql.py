"""DuckDB SQL fragments shared by the reference queries."""

VALID_PATIENT = """
    (patient_id IS NOT NULL AND dx_date IS NOT NULL AND icd10 IS NOT NULL
     AND sex IN ('M', 'K') AND age_at_dx BETWEEN 18 AND 120 AND label IN (0, 1)) IS TRUE
"""
VALID_CONTACT = """
    (contact_id IS NOT NULL AND patient_id IS NOT NULL AND contact_date IS NOT NULL AND diagnosis IS NOT NULL
     AND contact_type IN ('Ambulant', 'Indlagt')) IS TRUE
"""
VALID_LAB = """
    (patient_id IS NOT NULL AND sample_date IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL
     AND unit IS NOT NULL AND value >= 0 AND NOT isnan(value)) IS TRUE
"""

LINKED_LABS = """
    SELECT l.*, r.sex, r.label, floor((epoch_us(sample_date) - epoch_us(dx_date)) / 86400e6)::BIGINT AS day
    FROM lab_results l JOIN cancer_registry r USING (patient_id)
"""
LINKED_CONTACTS = """
    SELECT c.*, r.label, floor((epoch_us(contact_date) - epoch_us(dx_date)) / 86400e6)::BIGINT AS day
    FROM hospital_contacts c JOIN cancer_registry r USING (patient_id)
"""
ALC_READINGS = (
    f"SELECT * FROM ({LINKED_LABS}) WHERE code = 'NPU02636' AND isfinite(value)"
)
ALC_POINTS = f"{ALC_READINGS} AND day IS NOT NULL"

SLOPE = "CASE WHEN min(day) = max(day) THEN 0 ELSE regr_slope(value, day) END"

# The enclosing query must define the ``readings`` and ``events`` relations.
SELECT_HISTORY_FEATURES = f"""
    SELECT patient_id, sex, age_at_dx, label, value_max, value_min, coalesce(n_readings, 0) AS n_readings, slope,
           coalesce(n_events, 0) AS n_events
    FROM cancer_registry
    LEFT JOIN (
        SELECT patient_id, max(value) AS value_max, min(value) AS value_min, count(*) AS n_readings, {SLOPE} AS slope
        FROM readings GROUP BY patient_id
    ) USING (patient_id)
    LEFT JOIN (SELECT patient_id, count(*) AS n_events FROM events GROUP BY patient_id) USING (patient_id)
"""
PATIENT_FEATURES = f"WITH readings AS ({ALC_READINGS}), events AS (FROM hospital_contacts) {SELECT_HISTORY_FEATURES}"

MODEL_INPUTS_LONG = f"""
    SELECT patient_id, sex, label,
           unnest(['age_at_dx', 'value_max', 'value_min', 'n_readings', 'slope', 'n_events', 'sex_m']) AS feature,
           unnest([age_at_dx, value_max, value_min, n_readings, slope, n_events,
                   CASE sex WHEN 'M' THEN 1 WHEN 'K' THEN 0 END]::DOUBLE[]) AS x
    FROM ({PATIENT_FEATURES})
"""

# Aggregate expressions for the quartiles of ``value``, interpolated at position n*p + 0.5 of the sorted values.
_POSITION = "least(greatest(count(*) * {p}::DOUBLE + 0.5, 1), count(*))"
_LOWER_VALUE = f"list_sort(list(value::DOUBLE))[floor({_POSITION})::BIGINT]"
_UPPER_VALUE = f"list_sort(list(value::DOUBLE))[ceil({_POSITION})::BIGINT]"
_QUANTILE = f"{_LOWER_VALUE} + ({_UPPER_VALUE} - {_LOWER_VALUE}) * ({_POSITION} - floor({_POSITION}))"
QUARTILES = f"{_QUANTILE.format(p=0.25)} AS q1, {_QUANTILE.format(p=0.5)} AS median, {_QUANTILE.format(p=0.75)} AS q3"

COHORT_AGGREGATES = """
    count(*) AS n_patients, avg(age_at_dx) AS mean_age, 100 * avg(label) FILTER (label IN (0, 1)) AS pct_fast
"""

NUMBER_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
