"""DuckDB reference queries for the exploration jobs."""

from cohortkit.plans.clinical_sql import (
    ALC_POINTS,
    COHORT_AGGREGATES,
    LINKED_CONTACTS,
    LINKED_LABS,
    QUARTILES,
)

_VISIT_COUNTS = f"SELECT label, count(*) AS value FROM ({LINKED_CONTACTS}) GROUP BY patient_id, label"

_LABS_WITH_BOX_STATS = f"""
    WITH results AS (
        FROM ({LINKED_LABS}) WHERE name IS NOT NULL AND isfinite(value) AND sex IS NOT NULL AND label IN (0, 1)
    )
    SELECT *, CASE WHEN (q1 - 1.5 * (q3 - q1)) - value > 1e-9 THEN 'low'
                   WHEN value - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS side
    FROM results
    JOIN (SELECT name, sex, label, {QUARTILES} FROM results GROUP BY name, sex, label) USING (name, sex, label)
"""

COHORT_EXPLORER_REPORT = f"""
    WITH visits AS ({_VISIT_COUNTS}), points AS ({ALC_POINTS})
    SELECT {COHORT_AGGREGATES},
           (SELECT median(value) FROM visits WHERE label = 0) AS median_visits_stable,
           (SELECT median(value) FROM visits WHERE label = 1) AS median_visits_fast,
           (SELECT count(DISTINCT name) FROM ({LINKED_LABS})) AS n_analyte_names,
           (SELECT count(*) FROM points) AS n_points,
           (SELECT regr_slope(value, day) FROM points HAVING min(day) < max(day)) AS trend_slope,
           (SELECT regr_intercept(value, day) FROM points HAVING min(day) < max(day)) AS trend_intercept
    FROM cancer_registry
"""

ANALYTE_COMPARISON_REPORT = """
    WITH ranked AS (
        SELECT sex, label, value,
            rank() OVER (PARTITION BY sex ORDER BY value) + (count(*) OVER (PARTITION BY sex, value) - 1) / 2 AS place
        FROM lab_results JOIN cancer_registry USING (patient_id)
        WHERE name = 'Lymfocytter [ALC]' AND isfinite(value) AND sex IS NOT NULL AND label IN (0, 1)
    )
    SELECT sex, count(*) FILTER (label = 0) AS n_stable, count(*) FILTER (label = 1) AS n_fast,
        median(value) FILTER (label = 0) AS median_stable, median(value) FILTER (label = 1) AS median_fast,
        (sum(place) FILTER (label = 1) - n_fast * (n_fast + 1) / 2) / nullif(n_fast * n_stable, 0) AS share_fast_higher
    FROM ranked GROUP BY sex
"""

COHORT_SUMMARY = f"""
    SELECT n_patients, mean_age, n_labelled, pct_fast,
           printf('%.1f år', mean_age) AS mean_age_text, printf('%.1f %%', pct_fast) AS pct_fast_text
    FROM (SELECT {COHORT_AGGREGATES}, count(*) FILTER (label IN (0, 1)) AS n_labelled FROM cancer_registry)
"""

AGE_HISTOGRAM = """
    SELECT sex, bin_start, bin_start + 5 AS bin_end, count(*) AS n_patients
    FROM (SELECT sex, 5 * floor(age_at_dx / 5)::BIGINT AS bin_start FROM cancer_registry)
    WHERE sex IS NOT NULL AND bin_start IS NOT NULL GROUP BY sex, bin_start
"""

VISIT_BOX_STATS = f"""
    WITH visits AS ({_VISIT_COUNTS}),
    boxed AS (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM visits JOIN (SELECT label, {QUARTILES} FROM visits GROUP BY label) USING (label)
    )
    SELECT label, count(*) AS n, q1, median, q3, min(value::DOUBLE) FILTER (inside) AS whisker_low,
           max(value::DOUBLE) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM boxed GROUP BY ALL
"""

ANALYTE_CATALOG = f"""
    SELECT name, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
    FROM ({LINKED_LABS}) WHERE name IS NOT NULL GROUP BY name
"""

LAB_BOX_STATS = f"""
    SELECT name, sex, if(label = 0, 'Stabil (0)', 'Hurtig (1)') AS prognosis, count(*) AS n, q1, median, q3,
           min(value) FILTER (side IS NULL) AS whisker_low, max(value) FILTER (side IS NULL) AS whisker_high,
           count(side) AS n_outliers
    FROM ({_LABS_WITH_BOX_STATS}) GROUP BY ALL
"""

LAB_OUTLIERS = f"""
    SELECT patient_id, sample_date, name, value, sex, label, side FROM ({_LABS_WITH_BOX_STATS}) WHERE side IS NOT NULL
"""

REGISTRY_PREVIEW = """
    SELECT (row_number() OVER (ORDER BY patient_id))::INTEGER AS row_no, * FROM cancer_registry QUALIFY row_no <= 100
"""

CONTACT_PREVIEW = """
    SELECT (row_number() OVER (ORDER BY patient_id, contact_date, contact_id, contact_type, diagnosis))::INTEGER
           AS row_no, *
    FROM hospital_contacts QUALIFY row_no <= 100
"""

LAB_PREVIEW = """
    SELECT (row_number() OVER (ORDER BY patient_id, sample_date, code, name, value, unit))::INTEGER AS row_no, *
    FROM lab_results QUALIFY row_no <= 100
"""
