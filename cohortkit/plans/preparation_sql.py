"""DuckDB SQL reference queries for the patient preparation jobs."""

from cohortkit.plans.clinical import MODEL_INPUTS
from cohortkit.plans.clinical_sql import MODEL_INPUTS_LONG

_MODE = """(
    SELECT {column} FROM cancer_registry WHERE label IN (0, 1) AND {column} IS NOT NULL
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
)"""

IMPUTE_MODE = f"""
    SELECT patient_id, coalesce(sex, sex_mode) AS sex, coalesce(icd10, icd10_mode) AS icd10,
           r.sex IS NULL AND sex_mode IS NOT NULL AS sex_imputed,
           r.icd10 IS NULL AND icd10_mode IS NOT NULL AS icd10_imputed
    FROM (
        SELECT *, {_MODE.format(column="sex")} AS sex_mode, {_MODE.format(column="icd10")} AS icd10_mode
        FROM cancer_registry
    ) r
"""

ONE_HOT_ENCODE = """
    WITH cells AS (
        SELECT patient_id, label, unnest(['sex', 'icd10']) AS column_name, unnest([sex, icd10]) AS value
        FROM cancer_registry
    ),
    learned AS (
        SELECT column_name, list_sort(list(DISTINCT value)) AS categories
        FROM cells WHERE label IN (0, 1) AND value IS NOT NULL GROUP BY column_name
    )
    SELECT patient_id, column_name, category,
           CASE WHEN list_contains(categories, value) THEN (value = category)::DOUBLE END AS indicator
    FROM (SELECT *, unnest(categories[2:]) AS category FROM cells JOIN learned USING (column_name))
"""

PREPROCESSOR_STATISTICS = f"""
    WITH cells AS (FROM ({MODEL_INPUTS_LONG}) WHERE label IN (0, 1)),
    fills AS (
        SELECT feature, if(feature = 'sex_m', (avg(x) > 0.5)::DOUBLE, median(x)) AS fill_value
        FROM (SELECT unnest({list(MODEL_INPUTS)}) AS feature) LEFT JOIN cells USING (feature) GROUP BY feature
    )
    SELECT feature, count(patient_id) - count(x) AS n_missing, fill_value,
           if(feature = 'sex_m', 0 * fill_value, avg(filled)) AS center,
           CASE WHEN fill_value IS NULL THEN NULL WHEN feature = 'sex_m' OR min(filled) = max(filled) THEN 1
                ELSE stddev_pop(filled) END AS spread
    FROM (SELECT *, coalesce(x, fill_value) AS filled FROM fills LEFT JOIN cells USING (feature))
    GROUP BY feature, fill_value
"""

_INPUT_COLUMNS = ", ".join(
    f"max(scaled) FILTER (feature = '{name}') AS {name}" for name in MODEL_INPUTS
)

PREPROCESSED_MATRIX = f"""
    SELECT patient_id, label, {_INPUT_COLUMNS}
    FROM (
        SELECT *, (coalesce(x, fill_value) - center) / spread AS scaled
        FROM ({MODEL_INPUTS_LONG}) JOIN ({PREPROCESSOR_STATISTICS}) USING (feature)
    )
    GROUP BY patient_id, label
"""
